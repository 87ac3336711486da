"""Test IVF embedding deduplication against all-pairs comparison on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kinfold.llm import queries
from kinfold.llm.embedding_dedup import IvfConfig, find_embedding_duplicates
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, find_connected_components


def create_embeddings_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    """Compute the expected rows from all-pairs cosine similarity, using row indices as IDs."""
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return to_multiset(
        (i, is_similar[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, num_pairs = np.random.default_rng(1), 3000
    vectors = l2_normalize(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.resize([0.9001, 0.8999], (num_pairs, 1))
    paired_vectors = cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal
    rows = enumerate(np.concatenate([vectors, 7 * paired_vectors]).tolist())
    duplicates = (
        find_embedding_duplicates(create_embeddings_df(spark, rows))
        .where("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - num_pairs and row.n_links == 1
        for row in duplicates
    )
    assert all(row.component_id % 2 == 0 for row in duplicates)
    assert len(duplicates) / (num_pairs / 2) >= 0.98


def test_edges_are_counted_once_across_tiles_and_probed_cells(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(300, 16))
    vectors = np.concatenate(
        [cluster, cluster[:40], cluster[:5], rng.normal(size=(200, 16))]
    )
    ivf_config = IvfConfig(cells=5, probes=3, tile_side=60)
    result = find_embedding_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), index=ivf_config
    )
    assert to_multiset(result.collect()) == brute_force_dedup(vectors)


def test_indexes_vectors_outside_training_sample(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16))
    vectors = np.concatenate([vectors, vectors + 0.01 * rng.normal(size=vectors.shape)])
    ivf_config = IvfConfig(sample_values=16 * 40)
    result = find_embedding_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), index=ivf_config
    )
    assert to_multiset(result.collect()) == brute_force_dedup(vectors)


def test_edge_case_vectors_produce_no_false_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0, 0.0]),
        (21, [-1.0, -1.0]),
    ]
    rows += [*[(30, [1e300, 1e300])] * 2, (31, [1e-300, 1e-300])]
    unmatched_ids = [*range(len(invalid_vectors)), None, 20, 21]
    assert to_multiset(
        find_embedding_duplicates(create_embeddings_df(spark, rows)).collect()
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in unmatched_ids),
            *[(30, 2, 30, True)] * 2,
            (31, 2, 30, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_corpus_results_match_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert to_multiset(
        queries.embedding_dedup(spark, corpus_dir).collect()
    ) == brute_force_dedup(vectors)
