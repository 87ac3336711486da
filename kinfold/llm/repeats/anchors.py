"""Partition suffixes so that those with the same prefix always share a bucket.

A window is a fixed-length prefix of a suffix. Its anchor is the minimum hash over its substrings of
a given shorter length (winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal
anchors. Adjacent windows usually share an anchor, so they are shuffled together as a single run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kinfold.llm.arrays import MULTIPLIERS, run_start_mask

# Limit the windows processed per pass so that the working arrays fit in the CPU cache.
_WINDOWS_PER_PASS = 2**15
_PASSES_PER_RESULT = 16
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with window starts in ``[start, stop)``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover each window exactly once. Windows never cross a text boundary."""
    boundaries = np.unique(np.concatenate([offsets, offsets[1:] - window + 1]))
    pass_offsets = range(0, len(data) - window + 1, _WINDOWS_PER_PASS)
    for first_pass in range(0, len(pass_offsets), _PASSES_PER_RESULT):
        runs = [
            _compute_runs(data, base, boundaries, window, anchor_bytes)
            for base in pass_offsets[first_pass : first_pass + _PASSES_PER_RESULT]
        ]
        start, stop, anchor = map(np.concatenate, zip(*runs, strict=True))
        text_idx = np.searchsorted(offsets, start, "right") - 1
        valid_idx = np.flatnonzero(start + window <= offsets[text_idx + 1])
        text_start = offsets[text_idx[valid_idx]]
        yield AnchorRuns(
            text_idx[valid_idx],
            start[valid_idx] - text_start,
            stop[valid_idx] - text_start,
            anchor[valid_idx],
        )


def _compute_runs(
    data: np.ndarray, base: int, boundaries: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = _substring_hashes(
        data[base : base + _WINDOWS_PER_PASS + window - 1], anchor_bytes
    )
    # Pack the position into the low bits so the minimum also gives the argmin (leftmost on ties).
    keys = hashes & ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    min_keys = _sliding_minimum(keys, window - anchor_bytes + 1)
    is_start = run_start_mask(min_keys)
    first, last = np.searchsorted(boundaries, [base, base + len(min_keys)])
    is_start[boundaries[first:last] - base] = True
    starts = np.flatnonzero(is_start)
    anchors = hashes[min_keys[starts] & _POSITION_MASK].view(np.int64)
    return base + starts, base + np.append(starts[1:], len(min_keys)), anchors


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position using prefix doubling."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1) * MULTIPLIERS[0]
    )
    while span < length:
        step = min(span, length - span)
        hashes ^= hashes >> 29
        combined = hashes[:-step] * MULTIPLIERS[1]
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
