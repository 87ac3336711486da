"""Semantic deduplication using spherical k-means cells and cosine similarity within each cell.

Each vector is assigned to several nearest cells, so pairs near a cell boundary are still compared.
Identical vectors are deduplicated first, and large cells are split into tiles. Each tile emits only
a match count and a component per vector, so the full list of pairs is never materialized.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    flatten_lists,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from kinfold.llm.runtime import map_groups, materialize, with_arrow_columns
from kinfold.llm.union_find import connected_components, union_pairs
from kinfold.operators.joins import aggregate, lookup_join

THRESHOLD = 0.9

_PRODUCTS_PER_BATCH = 1_000_000
# Oversample by this many vectors so that a small sample does not come out empty.
_EXTRA_SAMPLES = 64
_IS_VALID_VECTOR = """vec_id IS NOT NULL
    AND forall(embedding, x -> ifnull(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""
_DIGEST = (
    "concat(hex(xxhash64(embedding)), '-', hex(xxhash64(size(embedding), embedding)))"
)


@dataclass(frozen=True)
class IvfConfig:
    """Configuration for the inverted file (IVF) index that partitions vectors into cells.

    Attributes:
        cells: Number of cells. Defaults to the square root of the distinct vector count, and is
            capped so that there are at least four sampled vectors per cell.
        probes: Number of cells each vector is assigned to. Higher values improve recall near
            cell boundaries.
        sample_values: Maximum number of scalar values collected to fit the centroids. All vectors
            are indexed regardless of the sample size.
        passes: Number of k-means iterations.
        tile_side: Number of vectors on each side of a tile, which bounds the work per task.
    """

    cells: int | None = None
    probes: int = 4
    sample_values: int = 8_000_000
    passes: int = 8
    tile_side: int = 4096


DEFAULT_IVF_CONFIG = IvfConfig()


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = THRESHOLD,
    index: IvfConfig = DEFAULT_IVF_CONFIG,
) -> DataFrame:
    """Cluster rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Similarities are exact, in double precision; a pair is missed only if it shares no cell. A vector
    never matches if it is null, empty or zero, contains a null or non-finite value, or has a null
    id. Vectors of different dimensions never match each other. Rows that share a ``vec_id`` are one
    node in a component but count as separate links. Other columns are ignored, and empty input
    returns no rows.

    Returns:
        ``(vec_id, n_links, component_id, kept)`` for each row. The lowest id in each component is
        used as its ``component_id`` and is kept.
    """
    hashed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    ).selectExpr(
        "vec_id AS node",
        "embedding",
        f"if({_IS_VALID_VECTOR}, {_DIGEST}, NULL) AS digest",
    )
    distinct_df = materialize(
        aggregate(
            hashed_df.where("digest IS NOT NULL"),
            ["digest"],
            "min(node) AS neighbour",
            "count(*) AS copies",
            "first(embedding) AS embedding",
        )
    )
    tiles_df = _assign_tiles(distinct_df, fit_centroids(distinct_df, index), index)
    matches_df = materialize(
        map_groups(
            tiles_df,
            ["cell", "dimensions", "low_strip", "high_strip"],
            partial(_compare_tile, threshold=threshold),
            "digest string, links bigint, node bigint, neighbour bigint",
        )
    )
    totals_df = aggregate(
        distinct_df.selectExpr("digest", "copies - 1 AS links", "neighbour").union(
            matches_df.select("digest", "links", "node")
        ),
        ["digest"],
        "sum(links) AS links",
        "min(neighbour) AS neighbour",
    )
    nodes_df = materialize(
        lookup_join(hashed_df.drop("embedding"), totals_df, ["digest"], "left").drop(
            "digest"
        )
    )
    components_df = connected_components(
        nodes_df.unionByName(matches_df.drop("digest"))
    )
    return lookup_join(nodes_df, components_df, ["node"], "left").selectExpr(
        "node AS vec_id",
        "ifnull(links, 0) AS n_links",
        "ifnull(component_id, node) AS component_id",
        "ifnull(component_id = node, true) AS kept",
    )


def fit_centroids(distinct_df: DataFrame, index: IvfConfig) -> np.ndarray:
    """Fit unit-norm centroids by spherical k-means on sampled vectors of the most common dimension."""
    dimension_counts_df = distinct_df.groupBy(
        F.size("embedding").alias("dimensions")
    ).count()
    dimensions, count = dimension_counts_df.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    if not count:
        return np.ones((1, 1), np.float32)
    sample_size = max(1, index.sample_values // dimensions)
    # Pre-filter by hash; otherwise every partition sends a full sample to the single sort task.
    is_sampled = (
        F.pmod(F.xxhash64("digest"), F.lit(count)) < sample_size + _EXTRA_SAMPLES
    )
    candidates_df = distinct_df.where(is_sampled & (F.size("embedding") == dimensions))
    sample_df = candidates_df.orderBy("digest").limit(sample_size)
    embeddings = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    vectors = _normalize_embeddings(embeddings, dimensions).astype(np.float32)
    centroids = vectors[
        : min(index.cells or math.isqrt(count), len(vectors) // 4) or 1
    ].copy()
    for _ in range(index.passes):
        cell_sums = np.zeros_like(centroids)
        np.add.at(cell_sums, _nearest_cells(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(cell_sums, axis=1, keepdims=True)
        np.divide(cell_sums, norms, out=centroids, where=norms > 0)
    return centroids


def _normalize_embeddings(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad embeddings to ``dimensions`` and return them as L2-normalized rows."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    if (lengths == dimensions).all():
        matrix = values.reshape(-1, dimensions).astype(np.float64)
    else:
        matrix = np.zeros((len(lengths), dimensions))
        columns = concat_ranges(np.zeros_like(lengths), lengths)
        in_bounds = columns < dimensions
        matrix[offsets_to_segment_ids(offsets)[in_bounds], columns[in_bounds]] = values[
            in_bounds
        ]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, num_probes: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), num_probes), np.int32)
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ centroids.T
        for probe in range(num_probes):
            nearest[start : start + batch_size, probe] = best = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest


def _assign_tiles(
    distinct_df: DataFrame, centroids: np.ndarray, index: IvfConfig
) -> DataFrame:
    """Return one row per vector and tile. A tile pairs two strips (hash buckets) of a cell."""
    num_probes = min(index.probes, len(centroids))

    def assign_cells(embeddings: pa.Array) -> list[pa.Array]:
        nearest = _nearest_cells(
            _normalize_embeddings(embeddings, centroids.shape[1]), centroids, num_probes
        )
        return [
            build_list_array(nearest.ravel(), np.arange(len(nearest) + 1) * num_probes)
        ]

    assigned_df = materialize(
        with_arrow_columns(
            distinct_df, [F.col("embedding")], assign_cells, "cells array<int>"
        )
    )
    members_df = assigned_df.selectExpr("*", "explode(cells) AS cell")
    strip_counts_df = aggregate(
        members_df, ["cell"], f"int(ceil(count(*) / {index.tile_side})) AS strips"
    )
    # Safe to broadcast: there is one row per cell, and the sample size bounds the cell count.
    paired_df = members_df.join(F.broadcast(strip_counts_df), "cell").selectExpr(
        "*",
        "pmod(hash(digest), strips) AS strip",
        "explode(sequence(0, strips - 1)) AS partner",
    )
    return paired_df.selectExpr(
        *members_df.columns,
        "strip",
        "size(embedding) AS dimensions",
        "least(strip, partner) AS low_strip",
        "greatest(strip, partner) AS high_strip",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> list:
    """Return the digest, link count, id and component root id of each matched vector in a tile."""
    cell, dimensions, low_strip, high_strip = (
        tile[name][0].as_py()
        for name in ("cell", "dimensions", "low_strip", "high_strip")
    )
    vectors = _normalize_embeddings(tile["embedding"].combine_chunks(), dimensions)
    cells = flatten_lists(tile["cells"].combine_chunks())[0].reshape(len(vectors), -1)
    copies = tile["copies"].to_numpy()
    strips = tile["strip"].to_numpy()
    left_indices = np.flatnonzero(strips == low_strip)
    right_indices = np.flatnonzero(strips == high_strip)
    right_vectors = vectors[right_indices]
    link_counts = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(vectors))
    for start in range(0, len(left_indices), batch_size):
        batch = left_indices[start : start + batch_size]
        is_match = vectors[batch] @ right_vectors.T >= threshold
        rows, columns = np.nonzero(
            np.triu(is_match, start + 1) if low_strip == high_strip else is_match
        )
        left, right = batch[rows], right_indices[columns]
        # Count each pair only in its lowest shared cell to avoid double counting.
        lower_cells = np.where(cells[left] < cell, cells[left], -1)
        is_lowest_shared_cell = ~(
            lower_cells[:, :, None] == cells[right][:, None, :]
        ).any(axis=(1, 2))
        left = left[is_lowest_shared_cell]
        right = right[is_lowest_shared_cell]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_pairs(roots, left, right)
    matched = np.flatnonzero(link_counts)
    ids = tile["neighbour"].to_numpy()
    digests = tile["digest"].combine_chunks().take(matched)
    return [digests, link_counts[matched], ids[matched], ids[roots[matched]]]
