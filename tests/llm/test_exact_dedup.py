"""Test exact deduplication within a corpus and against a persisted index."""

import re

from kinfold.llm import queries
from kinfold.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, run_reference_query
from tests.support import to_multiset, collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
LONG_TEXT = "é" + "long text " * 100_000
EDGE_CASE_ROWS = [
    *enumerate([None, "", "Même", "mêME", "MÊME", LONG_TEXT, LONG_TEXT + "!"]),
    *[(7, "repeated")] * 2,
    (None, "Repeated"),
    (None, "no id"),
]


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    assert to_multiset(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
        .select(*RESULT_COLUMNS)
        .collect()
    ) == to_multiset(
        [(0, 1, 2, False), (1, 1, 2, True), (2, 3, 2, False), (3, 3, 2, True)]
        + [(doc_id, doc_id, 1, True) for doc_id in (4, 5, 6, None)]
        + [(7, 7, 3, True), (7, 7, 3, False), (None, 7, 3, False)]
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "digest") == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 7, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_reopened_index_retains_entries_and_is_not_shuffled(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.admit(documents(spark, [(1, "old")]))
    index.close()

    index = DigestIndex(spark, str(tmp_path), buckets=99)
    batch = documents(spark, [(2, "OLD"), (3, "new"), (4, "new")])
    for _ in range(2):
        result = collect_sorted_rows(index.admit(batch), *RESULT_COLUMNS)
        assert result == [(2, 1, 1, False), (3, 4, 2, False), (4, 4, 2, True)]
    assert collect_sorted_rows(index.entries(), "keep_id") == [(1,), (4,)]

    index.unseen(compute_digests(batch)).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "3 out of 3" in plan
    assert "Exchange" not in plan.rpartition("+- Sort [")[2]


def test_corpus_results_match_reference_sql_without_python_udfs(
    spark, corpus_dir, capsys
):
    result = queries.exact_dedup(spark, corpus_dir)
    assert to_multiset(result.collect()) == to_multiset(
        run_reference_query(queries.EXACT_DUPLICATES_SQL, corpus_dir)
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
