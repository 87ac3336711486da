"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinfold.llm.arrays import run_start_mask, concat_ranges

# Three symbols or ranks are packed into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = 2**_BITS - 4

_COMPARED_BYTES = 2**20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if max(size, symbols.max(initial=0)) > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold {MAX_SYMBOLS} symbols at most")
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_suffixes(text, size, _sort_sample_suffixes(text, size))


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes that start at 1 or 2 modulo 3.

    Their leading triples are sorted and ranked. Ties are resolved by recursing on the string of
    ranks, which is a third shorter and whose suffixes have the same order as the sample.
    """
    # The first half must end in padding so that comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    is_group_start = run_start_mask(triples[order])
    if not is_group_start.all():
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(is_group_start)
        order = build_suffix_array(ranks)
    sorted_sample = sample[order]
    return sorted_sample[1:] if sorted_sample[0] == size else sorted_sample


def _merge_suffixes(text: np.ndarray, size: int, sample: np.ndarray) -> np.ndarray:
    """Sort the non-sample suffixes and merge them into the sorted sample.

    After one or two symbols, both suffixes being compared reach sampled positions, whose ranks
    break the tie.
    """
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def pair_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_keys(text[starts], ranks[starts + 1])

    def triple_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_keys(text[starts], text[starts + 1], ranks[starts + 2])

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(pair_keys(non_sample))]
    is_mod1 = sample % 3 == 1
    positions = (
        np.arange(len(non_sample))
        + np.searchsorted(pair_keys(sample.compress(is_mod1)), pair_keys(non_sample))
        + np.searchsorted(
            triple_keys(sample.compress(~is_mod1)), triple_keys(non_sample)
        )
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _pack_sort_keys(keys: np.ndarray, *components: np.ndarray) -> np.ndarray:
    for component in components:
        keys = keys << _BITS | component
    return keys


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the first position of each distinct ``window``-byte substring, in ascending order.

    Substrings never cross text boundaries. Suffixes with a common prefix are adjacent in the suffix
    array, so comparing each with its predecessor finds every group of equal substrings.
    """
    text_ids = np.arange(len(offsets) - 1)
    # End each text with a unique sentinel, so recursion depth depends only on individual texts.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 257 + text_ids)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    byte_positions = np.full(len(symbols), -1)
    byte_positions[concat_ranges(offsets[:-1] + text_ids, window_counts)] = (
        concat_ranges(offsets[:-1], window_counts)
    )
    positions = byte_positions[build_suffix_array(symbols)]
    positions = positions.compress(positions >= 0)
    if not len(positions):
        return positions

    prefixes = sliding_window_view(data, window)
    is_group_start = np.ones(len(positions), bool)
    step = max(1, _COMPARED_BYTES // window)
    for start in range(1, len(positions), step):
        adjacent = prefixes[positions[start - 1 : start + step]]
        is_group_start[start : start + step] = (adjacent[1:] != adjacent[:-1]).any(
            axis=1
        )
    return np.sort(np.minimum.reduceat(positions, np.flatnonzero(is_group_start)))
