"""Exact substring deduplication: remove bytes covered by a long string seen earlier in the corpus.

Only suffixes with a common prefix need to be compared, so the corpus's suffix array is built in
independent shards:

1. Suffixes are bucketed by anchor. Those alone in a bucket are first occurrences.
2. The rest are shuffled to their bucket. Identical runs are deduplicated, keeping the earliest, and
   buckets that are still oversized are repartitioned by a longer anchor.
3. Each shard of buckets is sorted by the difference-cover algorithm. Comparing adjacent prefixes
   gives the first occurrence of each string.
4. Every window that is not a first occurrence is a duplicate and is removed from its document.

Hashes are only used for bucketing. Equality is checked on the raw bytes, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    to_binary_array,
    bounded_slices,
    build_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from kinfold.llm.repeats.anchors import iter_anchor_runs
from kinfold.llm.repeats.difference_cover import find_first_occurrences
from kinfold.llm.runtime import map_batches, materialize, with_arrow_columns
from kinfold.operators.joins import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    union_by_name,
)

WINDOW = 100

# Maximum bytes of text in a bucket, or in a shard of buckets.
SHARD_BYTES = 128 * 1024

# Anchor length as a fraction of the window, for each bucketing pass. After the last pass, a bucket
# holds a single string.
ANCHOR_FRACTIONS = (1 / 3, 2 / 3, 0.9, 1)

_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id bigint, version int, start int"
_WINDOW_RANGE_SCHEMA = f"{_POSITION_SCHEMA}, stop int"


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the bytes of each ``text`` covered by a ``window``-byte substring seen earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one; the
    two occurrences may overlap. Null text is treated as empty. Different texts with the same id are
    ordered by hash, duplicate rows count as one document and get the same result, and rows with a
    null id are excluded from comparison. Empty input returns an empty result.

    Returns:
        The input rows with these columns added or replaced: ``removed``, the maximal removed spans
        of UTF-8 bytes as ``(start, stop)``; ``kept_bytes``, the remaining bytes; and ``kept_text``,
        the remaining text without any partially removed characters.
    """
    if not 0 < window <= shard_bytes // 2:
        raise ValueError("A window must be at least one byte and at most half a shard")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(F.col("text").cast("string")).alias("version"),
    )
    text = F.col("row.text").cast("string")
    texts = keyed_docs.where("doc_id IS NOT NULL").select(
        *_DOCUMENT_KEY, text.alias("text")
    )

    unique_ranges = materialize(_find_unique_anchor_windows(texts, window))
    candidates = _with_range_bounds(texts, unique_ranges).selectExpr("*", "0 AS start")
    first_ranges = materialize(
        unique_ranges.union(_find_first_windows(candidates, window, shard_bytes))
    )
    deduplicated = with_arrow_columns(
        _with_range_bounds(keyed_docs, first_ranges),
        [text, F.col("limits"), F.col("doc_id").isNotNull()],
        partial(_remove_duplicate_spans, window=window),
        "removed array<struct<start int, stop int>>, kept_bytes binary, kept_text string",
    )
    row = F.col("row")
    for name in ("removed", "kept_bytes", "kept_text"):
        row = row.withField(name, F.col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def _anchor_bytes(window: int, fraction: float) -> int:
    return max(1, round(window * fraction))


def _find_unique_anchor_windows(texts: DataFrame, window: int) -> DataFrame:
    """Find the window ranges whose anchor occurs only once, without shuffling any text."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        anchor_bytes = _anchor_bytes(window, ANCHOR_FRACTIONS[0])
        for batch in batches:
            for runs in iter_anchor_runs(
                *flatten_bytes(batch["text"]), window, anchor_bytes
            ):
                doc_keys = batch.select(_DOCUMENT_KEY).take(runs.text).columns
                yield [*doc_keys, runs.start, runs.stop, runs.anchor]

    buckets = aggregate(
        map_batches(texts, extract_runs, f"{_WINDOW_RANGE_SCHEMA}, anchor bigint"),
        ["anchor"],
        *(f"max({name}) AS {name}" for name in (*_DOCUMENT_KEY, "start", "stop")),
        "count(*) AS runs",
    )
    unique_ranges = buckets.where("runs = 1").drop("anchor", "runs")
    sorted_ranges = unique_ranges.hint("rebalance", "doc_id").sortWithinPartitions(
        *_DOCUMENT_KEY, "start"
    )
    return map_batches(
        sorted_ranges, partial(map, _merge_adjacent_ranges), _WINDOW_RANGE_SCHEMA
    )


def _merge_adjacent_ranges(
    stretches: pa.RecordBatch | Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Merge adjacent window ranges within each document. The input must be sorted."""
    doc_id, version, start, stop = (
        np.asarray(stretches[column]) for column in range(4)
    )
    is_first = run_start_mask(doc_id) | run_start_mask(version)
    is_first[1:] |= start[1:] != stop[:-1]
    return [
        doc_id[is_first],
        version[is_first],
        start[is_first],
        stop[np.roll(is_first, -1)],
    ]


def _with_range_bounds(df: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add ``limits``: the start and stop of each of a document's ranges, in ascending order."""
    limits_expr = "sort_array(flatten(collect_list(array(start, stop)))) AS limits"
    return lookup_join(
        df, aggregate(stretches, _DOCUMENT_KEY, limits_expr), _DOCUMENT_KEY, "left"
    )


def _find_gap_spans(
    size: int, limits: list[int] | None, window: int
) -> list[tuple[int, int]]:
    """Return the byte spans covered by windows outside the ``limits`` ranges. Spans may overlap."""
    bounds = [0, *(limits or ()), size - window + 1]
    gaps = zip(bounds[0::2], bounds[1::2], strict=True)
    return [(start, stop + window - 1) for start, stop in gaps if start < stop]


def _extract_passages(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, document offset and bytes of each gap between the ``limits`` ranges."""
    texts = to_binary_array(batch["text"]).to_pylist()
    limits = batch["limits"].to_pylist()
    spans = [
        (row, *span)
        for row, text in enumerate(texts)
        for span in _find_gap_spans(len(text), limits[row], window)
    ]
    passages = pa.array(
        [texts[row][start:stop] for row, start, stop in spans], pa.large_binary()
    )
    rows, starts, _ = np.array(spans, np.int64).reshape(-1, 3).T
    return rows, batch["start"].to_numpy()[rows] + starts, passages


def _find_first_windows(
    passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Find the ranges of first-occurrence windows among those outside the ``limits`` ranges."""
    bucketed_runs = []
    for fraction in ANCHOR_FRACTIONS:
        runs = materialize(
            _deduplicate_runs(passages, window, _anchor_bytes(window, fraction))
        )
        bucket_sizes = aggregate(runs, ["anchor"], "sum(size) AS size")
        oversized = broadcast_if_small(
            bucket_sizes.where(f"size > {shard_bytes}").select("anchor")
        )
        if fraction == 1 or oversized.isEmpty():
            bucketed_runs.append(runs)
            break
        bucketed_runs.append(runs.join(oversized, "anchor", "anti"))
        passages = runs.join(oversized, "anchor", "semi").selectExpr(
            "*", "array(0, 0) AS limits"
        )

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            _find_first_windows_in_shard(shard, window)
            for shard in _iter_shards(batches, shard_bytes)
        )

    buckets = (
        union_by_name(bucketed_runs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(buckets, process_shards, _WINDOW_RANGE_SCHEMA)


def _deduplicate_runs(passages: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split passages into runs and deduplicate them by content, keeping the earliest."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows, starts, texts = _extract_passages(batch, window)
            data, offsets = flatten_bytes(texts)
            for runs in iter_anchor_runs(data, offsets, window, anchor_bytes):
                sizes = runs.stop - runs.start + window - 1
                for chunk in bounded_slices(sizes, 4 * SHARD_BYTES):
                    text_ids = runs.text[chunk]
                    start = runs.start[chunk]
                    size = sizes[chunk]
                    yield [
                        *batch.select(_DOCUMENT_KEY).take(rows[text_ids]).columns,
                        starts[text_ids] + start,
                        build_binary_array(
                            data[concat_ranges(offsets[text_ids] + start, size)],
                            lengths_to_offsets(size),
                        ),
                        runs.anchor[chunk],
                    ]

    earliest = aggregate(
        map_batches(
            passages, extract_runs, f"{_POSITION_SCHEMA}, text binary, anchor bigint"
        ),
        ["anchor", "text"],
        "min(struct(doc_id, version, start)) AS place",
    )
    return earliest.selectExpr(
        "anchor", "place.*", "text", "octet_length(text) AS size"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by anchor into shards, without splitting any bucket."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        bucket_offsets = np.append(
            np.flatnonzero(run_start_mask(runs["anchor"].to_numpy())), len(runs)
        )
        chunks = bounded_slices(
            segment_sums(runs["size"].to_numpy(), bucket_offsets), shard_bytes
        )
        *complete, last = (
            runs[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            for chunk in chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_first_windows_in_shard(runs: pa.RecordBatch, window: int) -> list[np.ndarray]:
    # Sort in corpus order so the first occurrence in the shard is also the first in the corpus.
    runs = runs.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    data, offsets = flatten_bytes(runs["text"])
    positions = find_first_occurrences(data, offsets, window)
    run_ids = np.repeat(
        np.arange(len(runs)), np.diff(np.searchsorted(positions, offsets))
    )
    doc_id, version, start = (
        runs[name].to_numpy()[run_ids] for name in (*_DOCUMENT_KEY, "start")
    )
    start = start + positions - offsets[run_ids]
    return _merge_adjacent_ranges([doc_id, version, start, start + 1])


def _remove_duplicate_spans(
    texts: pa.Array, limits: pa.Array, is_compared: pa.Array, window: int
) -> list[list]:
    removed, kept_bytes, kept_texts = [], [], []
    sizes = pc.if_else(
        is_compared, pc.binary_length(to_binary_array(texts)), 0
    ).to_pylist()
    for text, size, doc_limits in zip(
        to_binary_array(texts).to_pylist(), sizes, limits.to_pylist(), strict=True
    ):
        spans = []
        for start, stop in _find_gap_spans(size, doc_limits, window):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop))
        span_pairs = pairwise([(0, 0), *spans, (len(text), len(text))])
        kept_parts = [text[before[1] : after[0]] for before, after in span_pairs]
        removed.append(spans)
        kept_bytes.append(b"".join(kept_parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in kept_parts))
    return [removed, kept_bytes, kept_texts]
