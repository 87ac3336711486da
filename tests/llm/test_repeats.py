"""Test suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import queries
from kinfold.llm.repeats.dedup import remove_repeats
from kinfold.llm.repeats.difference_cover import build_suffix_array
from tests.llm.support import (
    documents,
    random_text,
    duplicate_byte_mask,
    remove_masked_bytes,
)
from tests.support import to_multiset, collect_sorted_rows


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def assert_matches_brute_force(result, rows, window):
    expected = {
        doc_id: (mask_to_spans(mask), remove_masked_bytes(text, mask))
        for (doc_id, text), mask in zip(
            rows, duplicate_byte_mask(rows, window), strict=True
        )
    }
    assert {
        row.doc_id: (row.removed, row.kept_bytes) for row in result.collect()
    } == expected


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_suffix_array_matches_naive_sort(pattern, num_repeats):
    symbols = pattern * num_repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(("window", "shard_bytes"), [(1, 1000), (12, 64)])
def test_random_repeats_match_brute_force_when_buckets_are_repartitioned(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(-30, 30)
    ]
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows), window, shard_bytes), rows, window
    )


def test_handles_window_boundaries_and_long_texts(spark):
    passage = random_text(1, 40)
    long_text = random_text(2, 40_000)
    texts = [
        None,
        "",
        passage,
        f"[{passage[:99]}]",
        f"[{passage[5:105]}]",
        passage[:100] * 2,
    ]
    split_passage = random_text(3, 30)
    texts += [
        split_passage[:60],
        split_passage[60:],
        split_passage,
        "a" * 100,
        "b" * 101,
        "xyz" * 20_000,
    ]
    texts += [long_text + long_text[1000:90_000], "start " + long_text[200_000:]]
    rows = list(enumerate(texts))
    assert_matches_brute_force(remove_repeats(documents(spark, rows)), rows, 100)


def test_handles_duplicate_rows_null_ids_and_partial_utf8_characters(spark):
    """Both accented letters share a leading UTF-8 byte, which is removed with the passage."""
    passage = random_text(4, 40)
    other_passage = random_text(5, 40)
    rows = [*[(1, passage + "é")] * 2, (2, passage + "è!"), (None, passage)]
    result = remove_repeats(
        documents(spark, [*rows, (3, other_passage + "1"), (3, other_passage + "2")])
    ).cache()
    assert collect_sorted_rows(
        result.where("NOT doc_id <=> 3"), "doc_id", "kept_text"
    ) == [
        *[(1, passage + "é")] * 2,
        (2, "!"),
        (None, passage),
    ]
    duplicate_id_rows = collect_sorted_rows(
        result.where("doc_id = 3"), "length(kept_text)", "version", "`odd.name`"
    )
    assert sorted(duplicate_id_rows) == [
        (1, "mine", "mine"),
        (len(other_passage) + 1, "mine", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_corpus_results_match_brute_force(spark, corpus_dir, corpus):
    rows = sorted(corpus.items())
    expected = [
        (doc_id, len(mask), sum(mask), len(mask_to_spans(mask)))
        + (hashlib.sha256(remove_masked_bytes(text, mask)).hexdigest(),)
        for (doc_id, text), mask in zip(
            rows, duplicate_byte_mask(rows, 100), strict=True
        )
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, corpus_dir).collect()
    ) == to_multiset(expected)
