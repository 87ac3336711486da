"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Documents whose signatures match in an entire band share a bucket. Buckets with the same leader
(their most central member) are merged into a candidate group, so a text is shuffled once rather
than once per band. A task verifies a group with one matrix product and emits a component label for
each member, without materializing candidate pairs.

A group too large for one task is split into partitions (strips), each including the leader. Each
pair of strips to compare is a tile. After strips are verified internally, only members outside the
group's largest component need comparing with other strips. The result is therefore independent of
strip size, and a large cluster of near duplicates is processed in linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from kinfold.llm.arrays import to_binary_array, build_list_array
from kinfold.llm.runtime import map_batches, map_groups, materialize
from kinfold.llm.superminhash import (
    band_hashes,
    shingle_hashes,
    shingles,
    compute_signatures,
)
from kinfold.llm.union_find import connected_components, union_pairs
from kinfold.operators.joins import aggregate, lookup_join

# Target strip size in shingles, or in documents when the documents are short.
STRIP_SHINGLES = 200_000
STRIP_DOCUMENTS = 500

_SHINGLES_PER_PRODUCT = 4096
_TILE_KEY = ["leader", "low_strip", "high_strip"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        bands: Number of LSH bands, each with ``band_slots`` signature slots. The defaults give a
            false negative rate of about three in a million at 80% similarity. A lower ``percent``
            needs fewer slots per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_slots: int = 6


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their full texts.

    Words are split on ASCII whitespace. Rows with a null id, a null text or no words never match.
    Rows that share an id are treated as one document, which can match on any of their texts. Other
    columns are ignored, and empty input produces an empty result.

    Returns:
        ``(doc_id, n_shingles, component_id, kept)`` for each row. The lowest id in a component is
        used as its ``component_id`` and is marked as kept.
    """
    texts = docs.selectExpr("bigint(doc_id) AS node", "string(text) AS text")
    schema = "node bigint, size bigint, set_digest binary, buckets array<bigint>"
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, similarity=similarity), schema)
    )
    valid_sketches = sketches.where("size > 0 AND node IS NOT NULL")
    representatives = aggregate(
        valid_sketches, ["set_digest"], "min(node) AS neighbour"
    )
    exact_edges = lookup_join(valid_sketches, representatives, ["set_digest"]).select(
        "node", "neighbour"
    )

    candidate_groups = materialize(_build_candidate_groups(valid_sketches))
    candidates = materialize(
        texts.join(candidate_groups.select("node").distinct(), "node", "semi")
    )
    labels = connected_components(
        verified_links(
            _build_diagonal_tiles(candidate_groups), candidates, similarity
        ).union(exact_edges)
    )
    split_groups = candidate_groups.where("strips > 1")
    if not split_groups.isEmpty():
        edges = verified_links(
            _build_cross_tiles(split_groups, labels), candidates, similarity
        )
        labels = connected_components(edges.union(labels))
    return lookup_join(sketches, labels, ["node"], "left").selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "ifnull(component_id, node) AS component_id",
        "ifnull(component_id = node, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[list]:
    num_bands = similarity.bands
    for batch in batches:
        hashes, offsets = shingle_hashes(batch["text"], similarity.shingle_words)
        digests = [
            xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        buckets = band_hashes(
            compute_signatures(hashes, offsets, num_bands * similarity.band_slots),
            num_bands,
        )
        bucket_lists = build_list_array(
            buckets.ravel(), np.arange(len(offsets)) * num_bands
        )
        yield [batch["node"], np.diff(offsets), digests, bucket_lists]


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return candidate group members with their cost (``load``) and group's number of ``strips``.

    Identical shingle sets are deduplicated first. A set's centrality is the total size of the
    buckets it shares with other sets.
    """
    load_expr = f"greatest(max(size), {STRIP_SHINGLES // STRIP_DOCUMENTS}) AS load"
    distinct_sets = aggregate(
        sketches,
        ["set_digest"],
        "min(node) AS node",
        load_expr,
        "max(buckets) AS buckets",
    )
    bucket_members = distinct_sets.selectExpr(
        "explode(buckets) AS bucket", "node", "load"
    )
    bucket_sizes = aggregate(bucket_members, ["bucket"], "count(*) AS members").where(
        "members > 1"
    )
    bucket_members = materialize(lookup_join(bucket_members, bucket_sizes, ["bucket"]))
    with_centrality = lookup_join(
        bucket_members,
        aggregate(bucket_members, ["node"], "sum(members) AS centrality"),
        ["node"],
    )
    leaders = aggregate(
        with_centrality, ["bucket"], "max(struct(centrality, node)).node AS leader"
    )
    members = (
        lookup_join(bucket_members, leaders, ["bucket"])
        .select("leader", "node", "load")
        .distinct()
    )
    members = materialize(members)
    strip_counts = aggregate(
        members, ["leader"], f"ceil(sum(load) / {STRIP_SHINGLES}) AS strips"
    )
    return lookup_join(members, strip_counts, ["leader"])


def _build_diagonal_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Build one tile per strip, replicating the leader to connect components across strips."""
    strips_expr = "if(node = leader, sequence(0, strips - 1), array(pmod(xxhash64(node), strips)))"
    assignments = candidate_groups.selectExpr(
        "leader", "node", f"explode({strips_expr}) AS low_strip"
    )
    return assignments.selectExpr("*", "low_strip AS high_strip")


def _build_cross_tiles(candidate_groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles comparing members outside a group's largest component with all other members."""
    labeled = lookup_join(candidate_groups, labels, ["node"], "left").selectExpr(
        "leader", "node", "load", "ifnull(component_id, node) AS own_group"
    )
    component_loads = aggregate(labeled, ["leader", "own_group"], "sum(load) AS load")
    layouts = aggregate(
        component_loads,
        ["leader"],
        "max(struct(load, own_group)).own_group AS main_group",
        f"ceil((sum(load) - max(load)) / {STRIP_SHINGLES}) AS outer_strips",
        f"ceil(max(load) / {STRIP_SHINGLES}) AS inner_strips",
    )
    assignments = lookup_join(
        labeled, materialize(layouts.where("outer_strips > 0")), ["leader"]
    ).selectExpr(
        "leader",
        "node",
        """if(own_group = main_group, outer_strips + pmod(xxhash64(node), inner_strips),
            pmod(xxhash64(node), outer_strips)) AS strip""",
        """explode(sequence(0, outer_strips + if(own_group = main_group, 0, inner_strips) - 1))
            AS partner""",
    )
    return assignments.selectExpr(
        "leader",
        "node",
        "least(strip, partner) AS low_strip",
        "greatest(strip, partner) AS high_strip",
    )


def verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges spanning each tile's components, using exact Jaccard on unhashed shingles."""

    def find_components(tile: pa.Table) -> list[np.ndarray]:
        tile_texts = to_binary_array(tile["text"].combine_chunks()).to_pylist()
        sizes, overlaps = _count_shingle_overlaps(tile_texts, similarity.shingle_words)
        union_sizes = sizes[:, None] + sizes - overlaps
        is_match = (100 * overlaps >= similarity.percent * union_sizes) & (overlaps > 0)
        nodes = tile["node"].to_numpy()
        return [nodes, nodes[union_pairs(np.arange(len(nodes)), *np.nonzero(is_match))]]

    return map_groups(
        tiles.join(texts, "node"),
        _TILE_KEY,
        find_components,
        "node bigint, neighbour bigint",
    )


def _count_shingle_overlaps(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and the intersection size of each pair of different texts."""
    shingle_to_id: dict[tuple[bytes, ...], int] = {}
    ids_by_text = [
        [
            shingle_to_id.setdefault(shingle, len(shingle_to_id))
            for shingle in shingles(text, shingle_words)
        ]
        for text in texts
    ]
    sizes = np.array(list(map(len, ids_by_text)))
    rows = np.repeat(np.arange(len(ids_by_text)), sizes)
    columns = np.concatenate(ids_by_text).astype(np.intp)
    is_shared = np.bincount(columns) > 1
    shared_mask = is_shared[columns]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_mask]]
    blocks, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    overlaps = np.zeros((len(ids_by_text), len(ids_by_text)), np.int64)
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        incidence = np.zeros(
            (len(ids_by_text), columns[in_block].max() + 1), np.float32
        )
        incidence[rows[in_block], columns[in_block]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return sizes, overlaps
