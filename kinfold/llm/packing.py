"""Pack tokenized documents into fixed-size sequences with the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum bitset over the available
lengths then finds the combination that minimizes unused capacity, and those pieces are removed
from the pool (Gupta and Ho, 1999; Fleszar and Hindi, 2002).
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    build_binary_array,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from kinfold.llm.bpe.codec import Codec
from kinfold.llm.runtime import map_batches, map_groups, materialize

SEQUENCE_LENGTH = 2048

# Target shard size. Pieces are hash-partitioned into shards, which are packed in parallel.
PIECES_PER_SHARD = 200_000

# Salt the slot partition key to mitigate skew: most of a shard's pieces may have the same length.
_SALT_BUCKETS = 16

_SLOT_PARTITION_KEY = ["shard", "length", "lane"]
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"
_SLOT_SCHEMA = (
    "shard bigint, length bigint, lane int, turn int, sequence_id bigint, offset bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    codec: Codec,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    binary: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    The first piece holds the remainder, and all others are full. A null or empty text produces one
    piece containing ``end_id``. Duplicate rows and rows with a null id are processed as usual.

    Returns:
        ``(doc_id, piece, start, length, ids)``; ``start`` is the token offset in the document. With
        ``binary``, the ids are little-endian unsigned 32-bit integers instead of an array.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ids, offsets = flatten_lists(codec.ids_of(batch["text"]))
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            stop = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            ids = np.insert(ids, offsets[1:], end_id)
            piece_offsets = lengths_to_offsets(stop - start)
            pieces = (
                build_binary_array(ids.astype("<u4"), 4 * piece_offsets)
                if binary
                else build_list_array(ids, piece_offsets)
            )
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                start,
                stop - start,
                pieces,
            ]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(
        texts,
        split_batches,
        f"{_PIECE_SCHEMA}, ids {'binary' if binary else 'array<int>'}",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Only each shard's length histogram is sent to Python, which allocates slots that are then joined
    to the pieces. Pieces of equal length are distributed over slots by a hash of their id and
    position. Every row gets its own slot, including duplicates. Input columns pass through, but are
    overwritten if they share a name with an output column. Empty input produces an empty result,
    and a length outside 1 to ``capacity`` fails the job.
    """
    pieces = materialize(pieces.select(F.struct("*").alias("row")))
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    # The row index in the materialized file is stable across retries and distinguishes duplicates.
    sharded = pieces.selectExpr(
        "row",
        "bigint(row.length) AS length",
        "struct(_metadata.row_index, xxhash64(_metadata.file_name) AS file) AS place",
        f"pmod(xxhash64(row.doc_id, row.piece, _metadata.row_index), {num_shards}) AS shard",
        f"pmod(hash(row.doc_id, row.piece, _metadata.row_index), {_SALT_BUCKETS}) AS lane",
    )
    piece_counts = sharded.groupBy(*_SLOT_PARTITION_KEY).count()
    slots = map_groups(
        piece_counts,
        ["shard"],
        partial(_allocate_slots, capacity=capacity),
        _SLOT_SCHEMA,
    )
    slot_window = Window.partitionBy(*_SLOT_PARTITION_KEY).orderBy(
        "row.doc_id", "row.piece", "place"
    )
    numbered = sharded.withColumn("turn", F.row_number().over(slot_window))
    # Force a sort-merge join: Spark estimates the slots' size from the much smaller counts table
    # and would otherwise broadcast them.
    assigned = numbered.join(slots.hint("merge"), [*_SLOT_PARTITION_KEY, "turn"])
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into ``(sequence_id, ids, offsets)``, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
    )


def _allocate_slots(stock: pa.Table, capacity: int) -> list[np.ndarray]:
    """Allocate one slot per piece, given a shard's piece counts in ``stock``.

    ``turn`` is the 1-based row number within each length and salt bucket (``lane``).
    """
    shard = stock["shard"][0].as_py()
    totals = stock.group_by("length").aggregate([("count", "sum")]).to_pydict()
    length_counts = dict(zip(totals["length"], totals["count_sum"], strict=True))
    lengths, offsets = [], []
    for combination, num_bins in plan_bins(length_counts, capacity):
        lengths.append(np.tile(combination, num_bins))
        offsets.append(np.tile(lengths_to_offsets(combination)[:-1], num_bins))
    lengths = np.concatenate(lengths)
    offsets = np.concatenate(offsets)
    sequence_ids = (shard << 32) + np.cumsum(offsets == 0) - 1
    length_order = np.argsort(lengths, kind="stable")
    stock = stock.sort_by([("length", "ascending"), ("lane", "ascending")])
    piece_counts = stock["count"].to_numpy()
    key_columns = (
        np.repeat(stock[name].to_numpy(), piece_counts) for name in _SLOT_PARTITION_KEY
    )
    row_numbers = concat_ranges(np.ones_like(piece_counts), piece_counts)
    return [
        *key_columns,
        row_numbers,
        sequence_ids[length_order],
        offsets[length_order],
    ]


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack a length histogram into bins, yielding each combination of lengths and its bin count."""
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    remaining = Counter(length_counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = [
            longest,
            *find_best_fit_subset(lengths, remaining, capacity - longest),
        ]
        remaining[longest] += 1
        # Removing pieces cannot create a better combination, so reuse this one as often as possible.
        required = Counter(combination)
        num_bins = min(remaining[length] // count for length, count in required.items())
        for length, count in required.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                lengths.remove(length)
        yield combination, num_bins


def find_best_fit_subset(
    lengths: list[int], stock: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available piece lengths with the largest sum that fits in ``capacity``.

    ``lengths`` must be ascending, and ``stock`` maps each length to its available count. Long
    pieces are tried first, which saves the short ones to fill gaps in later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(stock[length], capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
