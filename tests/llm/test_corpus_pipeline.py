"""Test that each pipeline stage handles its injected dirty records and preserves clean ones."""

import pytest

import corpus_pipeline
from kinfold.scratch import stash
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ALPHABETS = {"aa": "abcdefghé", "zz": "rstuvwxyz"}
CLEAN_DOCUMENTS = [
    (random_text(n, 200, alphabet), lang)
    for n in range(15)
    for lang, alphabet in ALPHABETS.items()
]
UNIQUE_TEXT = random_text("own", 200, ALPHABETS["aa"]) + "."
DIRTY_TEXTS = {
    100: None,
    101: "12345 ...",
    102: CLEAN_DOCUMENTS[1][0].upper(),
    103: CLEAN_DOCUMENTS[2][0] + " added",
    104: UNIQUE_TEXT + CLEAN_DOCUMENTS[4][0][:400],
    105: CLEAN_DOCUMENTS[6][0][:400],
    None: random_text("no id", 20_000, ALPHABETS["zz"]),
}


@pytest.fixture(scope="module")
def results(spark):
    """Return the input and each stage's output by name. The first input document is duplicated."""
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in enumerate(CLEAN_DOCUMENTS)
    ]
    rows += [
        rows[0],
        *((doc_id, text, None, None, None) for doc_id, text in DIRTY_TEXTS.items()),
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    results_by_stage = {"input": docs}
    for stage_name, stage in corpus_pipeline.STAGES:
        docs = results_by_stage[stage_name] = stash(stage(spark, docs, "unused"))
    return results_by_stage


def test_each_stage_drops_only_expected_rows_and_preserves_columns(results):
    remaining_ids = [*range(len(CLEAN_DOCUMENTS)), 0, *DIRTY_TEXTS]
    dropped_ids_by_stage = {
        "language_id": [100, 101],
        "exact_dedup": [0, 1],
        "minhash_dedup": [103],
        "suffix_array_dedup": [105],
    }
    for stage_name, doc_ids in dropped_ids_by_stage.items():
        for doc_id in doc_ids:
            remaining_ids.remove(doc_id)
        output_rows = results[stage_name].collect()
        assert sorted((row.doc_id for row in output_rows), key=repr) == sorted(
            remaining_ids, key=repr
        )
        assert results[stage_name].dtypes == results["input"].dtypes
        assert {value for row in output_rows for value in row[5:]} == {"mine"}


def test_duplicate_substrings_are_removed_before_packing(results, library_ids):
    docs_by_id = {row.doc_id: row for row in results["suffix_array_dedup"].collect()}
    assert (docs_by_id[104].text, docs_by_id[104].n_chars) == (
        UNIQUE_TEXT,
        len(UNIQUE_TEXT),
    )
    assert docs_by_id[4].text == CLEAN_DOCUMENTS[4][0]
    packed_lengths = (
        results["best_fit_packing"].groupBy("doc_id").sum("length").collect()
    )
    assert dict(packed_lengths) == {
        doc_id: len(library_ids(doc.text)) + 1 for doc_id, doc in docs_by_id.items()
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    frame(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
