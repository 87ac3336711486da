"""Test SuperMinHash, union-find and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import near_dedup, queries, superminhash
from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from kinfold.llm.superminhash import shingle_hashes, shingles, compute_signatures
from kinfold.llm.union_find import connected_components
from tests.llm.support import documents, random_text, run_reference_query
from tests.support import (
    to_multiset,
    frame,
    find_connected_components,
    collect_sorted_rows,
)

UNIGRAM_SIMILARITY = SimilarityConfig(shingle_words=1)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c\xa0"), max_size=4), st.integers(1, 5))
def test_produces_one_hash_per_distinct_shingle(texts, shingle_size):
    hashes, offsets = shingle_hashes(pa.array(texts, pa.string()), shingle_size)
    shingle_sets = [shingles(text.encode(), shingle_size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    assert len(set(hashes)) == len(set().union(*shingle_sets))


def test_early_termination_matches_full_permutation_signatures():
    set_sizes, num_slots = [1, 0, 2, 7, 300], 16
    elements = np.random.default_rng(1).integers(
        2**64, size=sum(set_sizes), dtype=np.uint64
    )
    expected = np.full((len(set_sizes), num_slots), 2**64 - 1, np.uint64)
    for set_index, element in zip(
        np.repeat(range(len(set_sizes)), set_sizes), elements[:, None], strict=True
    ):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            (swap_index,), (value,) = superminhash.draw_positions_and_ranks(
                element, rank, num_slots
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], value
            )
    assert (
        compute_signatures(elements, lengths_to_offsets(set_sizes), num_slots)
        == expected
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 128
    elements = np.random.default_rng(2).integers(
        2**64, size=(num_pairs, 40), dtype=np.uint64
    )
    offsets = lengths_to_offsets([30] * num_pairs)
    left, right = (
        compute_signatures(subsets.ravel(), offsets, num_slots)
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * (0.5 * 0.5 / num_slots)


def test_union_find_merges_components_across_forests(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (-5, leaf) for leaf in range(400, 600)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(300)
    ]
    labels = connected_components(
        frame(spark, "node bigint, neighbour bigint", edges), links_per_forest=100
    )
    assert dict(collect_sorted_rows(labels)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("strip", [5, 500])
def test_components_near_threshold_match_all_pairs_comparison(
    spark, monkeypatch, strip
):
    """Variants of one text share LSH buckets, but only some pairs meet the Jaccard threshold."""
    monkeypatch.setattr(near_dedup, "STRIP_DOCUMENTS", strip)
    rng = random.Random(4)
    words = random_text(4, 60).split()
    word_sets = {doc_id: set(rng.sample(words, 46)) for doc_id in range(250)}
    edges = [
        (a, b)
        for a, b in combinations(word_sets, 2)
        if 100 * len(word_sets[a] & word_sets[b])
        >= 80 * len(word_sets[a] | word_sets[b])
    ]
    docs = documents(
        spark, [(doc_id, " ".join(word_set)) for doc_id, word_set in word_sets.items()]
    )
    component_ids = dict(
        collect_sorted_rows(
            find_near_duplicates(docs, UNIGRAM_SIMILARITY), "doc_id", "component_id"
        )
    )
    assert component_ids == find_connected_components(word_sets, edges)
    assert 1 < len(set(component_ids.values())) < len(word_sets)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(5, 50_000)
    num_shingles = len(set(long_text.split()))
    rows = [
        *enumerate(
            [
                None,
                "",
                " \n",
                "a b c d e",
                "A b c d",
                "v w x y z",
                "v w x y q",
                long_text,
            ]
        )
    ]
    rows += [
        (8, long_text + " 1"),
        (None, "a b c d e"),
        *[(9, "repeated")] * 2,
        (10, "É"),
        (11, "é"),
    ]
    assert to_multiset(
        find_near_duplicates(documents(spark, rows), UNIGRAM_SIMILARITY).collect()
    ) == to_multiset(
        [(doc_id, 0, doc_id, True) for doc_id in range(3)]
        + [(3, 5, 3, True), (4, 4, 3, False), (5, 5, 5, True), (6, 5, 6, True)]
        + [
            (7, num_shingles, 7, True),
            (8, num_shingles + 1, 7, False),
            (None, 5, None, True),
        ]
        + [(doc_id, 1, doc_id, True) for doc_id in (9, 9, 10, 11)]
    )


def test_large_cluster_is_verified_with_minimal_row_replication(spark, monkeypatch):
    original_verified_links = near_dedup.verified_links
    row_counts = []

    def count_and_verify(tiles, *args):
        row_counts.append(tiles.count())
        return original_verified_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "verified_links", count_and_verify)
    text = random_text(6, 100)
    docs = documents(
        spark, [(doc_id, f"{text} {doc_id // 2}") for doc_id in range(6000)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [(0, "mine")]
    assert sum(row_counts) < 1.1 * 3000


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_results_match_reference_sql(spark, corpus_dir):
    result = queries.minhash_dedup(spark, corpus_dir).collect()
    assert to_multiset(result) == to_multiset(
        run_reference_query(queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
    )
    assert not all(row.kept for row in result)
