"""Fuzzy matching of names and addresses using edit distance and MinHash LSH."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.functions.cleaning import normalize_alphanumeric
from kinfold.functions.sql import case_when, literal
from kinfold.model import (
    AUTO_MATCH,
    RECORD_KEY,
    NO_MATCH,
    PAIR_KEY,
    SUSPECT,
    SYSTEM_PAIR,
)
from kinfold.operators.blocking import cross_source_pairs
from kinfold.operators.joins import lookup_join, prefix_columns, tiled_join
from kinfold.scratch import materialize

# Minimum name scores for auto-matching a pair and for sending it to review.
FUZZY_AUTO_MIN = 90
FUZZY_SUSPECT_MIN = 70

# Maximum false negative rate for a pair exactly at the similarity threshold.
MAX_MISS_RATE = 0.01

# Hashes per MinHash band. Each extra hash cuts false positive candidates about sevenfold but
# requires more bands. It is never derived from the data, so unrelated records can't affect which
# pairs are found.
BAND_WIDTH = 5


def fuzzy_match(
    current_records: DataFrame,
    block_cols: Sequence[str],
    systems: Sequence[str],
    suspect_min: int = FUZZY_SUSPECT_MIN,
    auto_match_min: int | None = None,
) -> DataFrame:
    """Score names from 0 to 100 by edit distance, for records that match on all ``block_cols``.

    Records with a null or empty name or blocking value are excluded. Without ``auto_match_min``,
    even a perfect score only sends the pair to review.
    """
    all_non_empty = " AND ".join(
        f"string({name}) != ''" for name in ["name_norm", *block_cols]
    )
    members = materialize(
        current_records.where(all_non_empty).selectExpr(
            *block_cols, *RECORD_KEY, "name_norm AS name"
        )
    )
    distances = cross_source_pairs(members, members, systems, block_cols).selectExpr(
        *PAIR_KEY,
        "if(left_name = right_name, 0, levenshtein(left_name, right_name)) AS edit_distance",
        "greatest(length(left_name), length(right_name)) AS longest",
    )
    status_cases = {
        f"name_score >= {literal(auto_match_min)}": literal(AUTO_MATCH),
        f"name_score >= {literal(suspect_min)}": literal(SUSPECT),
    }
    return distances.selectExpr(
        *PAIR_KEY,
        "edit_distance",
        "int(100L * (longest - edit_distance) DIV longest) AS name_score",
    ).selectExpr("*", f"{case_when(status_cases, literal(NO_MATCH))} AS match_status")


def compute_band_count(threshold: float, band_width: int) -> int:
    """Return the MinHash band count that keeps the false negative rate within ``MAX_MISS_RATE``."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"The similarity threshold must lie between 0 and 1, got {threshold}"
        )
    return math.ceil(math.log(MAX_MISS_RATE) / math.log1p(-(threshold**band_width)))


def find_similar_texts(
    current_records: DataFrame,
    text_expr: str,
    systems: Sequence[str],
    threshold: float,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find cross-source pairs with a trigram Jaccard ``similarity`` of at least ``threshold``.

    ``text_expr`` is normalized to lowercase ASCII letters and digits, then deduplicated per source.
    Candidates come from MinHash LSH bands and are verified exactly, so there are no false positives
    and the false negative rate is at most ``MAX_MISS_RATE``. Identical texts are always found.
    """
    normalized_expr = f"{normalize_alphanumeric(text_expr)} AS text"
    record_texts = materialize(
        current_records.selectExpr(*RECORD_KEY, normalized_expr)
    ).where("length(text) >= 3")
    dedup_cols = ["source_system", "text"]
    texts = record_texts.selectExpr(*dedup_cols).distinct()
    texts = materialize(
        texts.selectExpr("*", "monotonically_increasing_id() AS text_id")
    )

    hasher = _make_band_hasher(compute_band_count(threshold, band_width), band_width)
    signatures = texts.mapInArrow(
        hasher, "source_system string, text_id bigint, bands array<bigint>"
    )
    band_keys = materialize(signatures).selectExpr(
        "source_system", "text_id", "explode(bands) AS band"
    )
    candidates = cross_source_pairs(band_keys, band_keys, systems, ["band"])
    candidates = candidates.selectExpr("left_text_id", "right_text_id").distinct()

    for prefix in ("left_", "right_"):
        candidates = lookup_join(
            candidates, prefix_columns(texts, prefix), [f"{prefix}text_id"]
        )
    left, right = (
        f"regexp_extract_all({side}_text, '(?=(...))', 1)" for side in ("left", "right")
    )
    similarity = (
        f"size(array_intersect({left}, {right})) / size(array_union({left}, {right}))"
    )
    matches = candidates.selectExpr(
        *SYSTEM_PAIR, "left_text", "right_text", f"{similarity} AS similarity"
    ).where(f"similarity >= {literal(threshold)}")

    left_matches = lookup_join(
        prefix_columns(record_texts, "left_"),
        matches,
        ["left_source_system", "left_text"],
    )
    right_records = prefix_columns(record_texts, "right_")
    pairs = tiled_join(
        materialize(left_matches), right_records, ["right_source_system", "right_text"]
    )
    return pairs.selectExpr(*PAIR_KEY, "similarity")


def _make_band_hasher(num_bands: int, band_width: int) -> Callable:
    """Return a self-contained ``mapInArrow`` closure that computes MinHash band keys per text."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_width), dtype=np.uint64
        )
        | 1
    )

    def mix_bits(values: np.ndarray) -> np.ndarray:
        for multiplier in multipliers[0]:
            values = (values ^ (values >> 29)) * multiplier
        return values ^ (values >> 32)

    def compute_band_keys(texts: list[str]) -> pa.Array:
        char_codes = np.frombuffer("".join(texts).encode(), np.uint8).astype(np.uint64)
        ends = np.cumsum([len(text) for text in texts])
        trigrams = char_codes[:-2] << 16 | char_codes[1:-1] << 8 | char_codes[2:]
        cross_boundary_indices = np.concatenate([ends[:-1] - 2, ends[:-1] - 1])
        trigrams = mix_bits(np.delete(trigrams, cross_boundary_indices))
        starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))

        keys = np.zeros((num_bands, len(texts)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[band] += np.minimum.reduceat(trigrams * multiplier, starts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = compute_band_keys(batch["text"].to_pylist())
                yield batch.select(["source_system", "text_id"]).append_column(
                    "bands", keys
                )

    return hash_batches
