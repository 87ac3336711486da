"""Test language identification on held-out documents and synthetic languages."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinfold.llm import queries
from kinfold.llm.language_id import (
    decoding_losses,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from kinfold.llm.sampling import collect_training_sample
from tests.llm.support import documents, random_text
from tests.support import frame, collect_sorted_rows

ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzабвгде"[4 * n : 4 * n + 5] for n in range(8)
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on eight languages, where one has about 100x the documents of any other."""
    rows = [
        (random_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(random_text(n, 80, ALPHABETS["l0"]), "l0") for n in range(2000)]
    rows += [(None, "l1"), ("unlabelled", None), ("123", "digits")]
    return fit_language_model(frame(spark, LABELLED_SCHEMA, rows), max_texts=150)


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_codewords_correct_single_bit_errors(languages):
    codewords = make_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    for bit in range(codewords.shape[1]):
        scores = 3.0 * codewords
        scores[:, bit] *= -1
        decoded = decoding_losses(scores, codewords, np.ones(codewords.shape)).argmin(
            axis=1
        )
        assert decoded.tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    scores = np.array([[1.0, -3.0]])
    assert decoding_losses(scores, codewords, np.full((2, 2), 0.5)).argmin() == 1
    assert decoding_losses(scores, codewords, np.array([[0.9, 0.1]] * 2)).argmin() == 0


def test_identifies_rare_languages_and_scores_full_text(spark, model):
    texts = [random_text(99, 30, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        f"{random_text(1, 5_000, ALPHABETS['l1'])} {random_text(2, 60_000, ALPHABETS['l5'])}"
    )
    result = identify_languages(documents(spark, enumerate(texts)), model)
    expected = [(doc_id, lang, False) for doc_id, lang in enumerate([*ALPHABETS, "l5"])]
    assert collect_sorted_rows(result, "doc_id", "lang_pred", "ambiguous") == expected
    assert model.languages == tuple(ALPHABETS)


def test_text_without_letters_is_undetermined_and_unseen_script_is_ambiguous(
    spark, model
):
    rows = [(1, None), (None, ""), *[(2, "12 + ́ 3 😀")] * 2, (3, "中")]
    result = identify_languages(documents(spark, rows), model)
    select_exprs = ["lang_pred = 'und'", "score = 0", "ambiguous", "row"]
    assert (
        collect_sorted_rows(result, *select_exprs)
        == [(False, False, True, "mine")] + [(True,) * 3 + ("mine",)] * 4
    )
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0, True)), ([("one", "xx")], ("xx", 1.0, False))],
)
def test_handles_zero_or_one_training_language(spark, examples, expected):
    fitted_model = fit_language_model(frame(spark, LABELLED_SCHEMA, examples))
    result = identify_languages(documents(spark, [(1, "words")]), fitted_model)
    assert collect_sorted_rows(result, "lang_pred", "score", "ambiguous") == [expected]


def test_training_sample_is_bounded_distinct_and_deterministic(spark):
    rows = (
        [(f"{n:010}", "a") for n in range(100)]
        + [("0" * 10, "a")] * 500
        + [("x" * 999, "a")]
    )
    examples = frame(spark, "text string, label string", rows)
    byte_limited_sample = collect_training_sample(examples, max_texts=50, max_bytes=305)
    assert len(byte_limited_sample) == len(byte_limited_sample["text"].unique()) == 30
    assert (
        collect_training_sample(examples.repartition(7), max_texts=30, max_bytes=900)
        == byte_limited_sample
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = (
        queries.language_predictions(spark, corpus_dir).join(docs, "doc_id").cache()
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    assert result.where(
        (F.col("held_out") != is_held_out) | ~F.col("score").between(0, 1)
    ).isEmpty()
    assert (
        result.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )
