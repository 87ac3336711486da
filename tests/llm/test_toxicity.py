"""Tests for sentence toxicity learned from document labels. The toxic word is made up."""

import math

import pytest

from kinfold.llm import queries
from kinfold.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import documents, random_text
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def random_sentences(seed, count):
    return " ".join(f"{random_text(f'{seed}/{i}', 6, 'abcde')}." for i in range(count))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{random_sentences(n, 5)} {'Zorblat ' * (n % 5 == 0)}{random_sentences(-n, 5)}",
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(201)] + [
        (5, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (200, None)]), frame(spark, LABEL_SCHEMA, labels)
    )


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean_text = f"Déjà vu. {random_sentences('long', 10_000)}"
    docs_df = documents(
        spark, [(1, clean_text), (2, f"{clean_text} You ZORBLAT! Fine.")]
    )
    clean_row, toxic_row = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert clean_row.score < 0.3 and clean_row.offending == []
    (span,) = toxic_row.offending
    assert span.sentence == "You ZORBLAT!"
    assert toxic_row.text.encode()[span.start : span.stop].decode() == span.sentence
    assert toxic_row.score > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, [(1, "Zorbl one. Two 2.5\nzorb three... 4")])
    (scored,) = score_toxicity(docs_df, model, threshold=0).collect()
    sentences = [span.sentence for span in scored.offending]
    assert sentences == ["Zorbl one.", "Two 2.5", "zorb three..."]
    assert scored.score == pytest.approx(
        1 - math.prod(1 - span.score for span in scored.offending)
    )


def test_handles_null_ids_and_null_empty_or_wordless_text(spark, model):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, "... 1"), *[(None, "zorblat")] * 2]
    )
    assert collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "round(score)", "size(offending)"
    ) == [
        *((doc_id, 0.0, 0) for doc_id in (1, 2, 3)),
        *[(None, 1.0, 1)] * 2,
    ]


def test_model_fit_on_empty_data_scores_zero(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "zorblat")]), empty_model), "score"
    ) == [(0,)]
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, input_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    precision, recall, all_in_test_fold = held_out_df.selectExpr(
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
        "bool_and(crc32(string(doc_id)) % 4 = 2)",
    ).first()
    assert precision > 0.9 and recall > 0.9 and all_in_test_fold
