"""Distributed union-find for clustering linked documents without collecting all links."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm.runtime import map_batches, materialize
from kinfold.operators.joins import aggregate, lookup_join

# Maximum number of links used to build one in-memory union-find forest.
LINKS_PER_FOREST = 2_000_000

_LABEL_SCHEMA = "node bigint, component_id bigint"


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union all pairs. Both ``roots`` and the result map each node to its set's minimum index."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(
    links: DataFrame, links_per_forest: int = LINKS_PER_FOREST
) -> DataFrame:
    """Return ``(node, component_id)``, labelling each linked node with its component's minimum id.

    Each task builds union-find forests from its partition of ``(node, neighbour)`` links. When a
    node appears in several trees, their roots are linked, giving a smaller graph for the next pass.
    This repeats until the links fit in one forest. The result is independent of partitioning.
    """
    build_forests = partial(_iter_forests, max_links=links_per_forest)
    root_mappings = []
    for salt in count():
        links = materialize(
            links.where("node != neighbour").select("node", "neighbour")
        )
        if links.count() <= links_per_forest:
            break
        # Partition by the smaller endpoint hash. Rebalancing handles skew from high-degree nodes.
        partition_key = (
            f"least(xxhash64(node, {salt}), xxhash64(neighbour, {salt})) AS meeting"
        )
        partitioned = links.selectExpr("*", partition_key).hint("rebalance", "meeting")
        trees = materialize(
            map_batches(
                partitioned.sortWithinPartitions("meeting"),
                build_forests,
                _LABEL_SCHEMA,
            )
        )
        min_roots = materialize(aggregate(trees, ["node"], "min(component_id) AS root"))
        root_mappings.append(min_roots)
        root_links = lookup_join(trees, min_roots, ["node"])
        links = root_links.selectExpr(
            "component_id AS node", "root AS neighbour"
        ).distinct()

    labels = map_batches(links.coalesce(1), build_forests, _LABEL_SCHEMA)
    for min_roots in reversed(root_mappings):
        labels = lookup_join(
            min_roots, labels.withColumnRenamed("node", "root"), ["root"], "left"
        )
        labels = labels.selectExpr("node", "ifnull(component_id, root) AS component_id")
    return materialize(labels)


def _iter_forests(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[list[np.ndarray]]:
    buffer, link_count = [], 0
    for batch in batches:
        edges = np.column_stack([batch["node"], batch["neighbour"]])
        for chunk in np.array_split(edges, math.ceil(len(edges) / max_links)):
            if link_count + len(chunk) > max_links:
                yield _build_forest(np.concatenate(buffer))
                buffer, link_count = [], 0
            buffer.append(chunk)
            link_count += len(chunk)
    if buffer:
        yield _build_forest(np.concatenate(buffer))


def _build_forest(edges: np.ndarray) -> list[np.ndarray]:
    nodes, indices = np.unique(edges.ravel(), return_inverse=True)
    return [
        nodes,
        nodes[union_pairs(np.arange(len(nodes)), indices[0::2], indices[1::2])],
    ]
