"""Word shingles and their SuperMinHash signatures (Ertl, 2017).

In plain MinHash every slot ranks the elements independently, so one element may be the minimum in
many slots. Here each element assigns the ranks 0, 1, 2... to the slots using its own random
permutation. This spreads the minima evenly, which lowers the variance. It also allows early
termination once every slot of a set has a rank, because all later ranks are higher.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from kinfold.llm.arrays import (
    INCREMENT,
    bounded_slices,
    run_start_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from kinfold.llm.words import Words

_EMPTY_SLOT = np.iinfo(np.uint64).max
# The low bits of a random draw select a slot; the remaining bits break ties between equal ranks.
_PICK_BITS = 20
_PERMUTATION_ENTRIES = 24_000_000


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return ASCII-lowercased ``width``-word n-grams, or a single n-gram if the text is shorter."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingles``, and their offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    words = Words.where(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets, ~is_space
    )
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )
    hashes = word_hashes = vocab_hashes[words.codes]
    counts = np.diff(words.offsets)
    remaining = np.repeat(words.offsets[1:], counts) - np.arange(len(hashes))
    for shift in range(1, width):
        hashes = np.where(
            remaining > shift, mix64(hashes) + np.roll(word_hashes, -shift), hashes
        )
    widths = np.clip(counts, 1, width)
    hashes = hashes[remaining >= np.repeat(widths, counts)]

    offsets = lengths_to_offsets(counts - widths + 1)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.append(run_start_mask(hashes), True)
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute one signature of ``n_slots`` values per set.

    The probability that two signatures match in a slot is the Jaccard similarity of their sets.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    for chunk in bounded_slices(np.diff(offsets), _PERMUTATION_ENTRIES // n_slots):
        bounds = offsets[chunk.start : chunk.stop + 1]
        _assign_ranks(
            elements[bounds[0] : bounds[-1]],
            offsets_to_segment_ids(bounds),
            signatures[chunk],
        )
    return signatures


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands, and hash each band together with its position."""
    n_sets, n_slots = signatures.shape
    slot_hashes = mix64(signatures + np.arange(n_slots, dtype=np.uint64) * INCREMENT)
    return (
        slot_hashes.reshape(n_sets, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _assign_ranks(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Fill ``signatures`` in place, one rank per step, using a Fisher-Yates shuffle per element."""
    n_slots = signatures.shape[1]
    positions, values = draw_positions_and_ranks(elements, 0, n_slots)
    np.minimum.at(signatures.reshape(-1), set_ids * n_slots + positions, values)
    # Large sets are already complete, so their permutations never need to be allocated.
    pending = _find_pending_elements(set_ids, signatures)
    elements = elements[pending]
    set_ids = set_ids[pending]
    rows = np.arange(len(pending))
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), (len(rows), 1)
    )
    permutations[rows, positions[pending]] = 0
    rank = 1
    while len(rows):
        positions, values = draw_positions_and_ranks(elements, rank, n_slots)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * n_slots + permutations[rows, positions],
            values,
        )
        permutations[rows, positions] = permutations[rows, rank]
        pending = _find_pending_elements(set_ids, signatures)
        elements = elements[pending]
        set_ids = set_ids[pending]
        rows = rows[pending]
        rank += 1


def draw_positions_and_ranks(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each element, draw a position in ``[rank, n_slots)`` and ``rank`` plus a random fraction."""
    bits = mix64(elements + (rank + 1) * int(INCREMENT) % 2**64)
    slot_offsets = ((bits & (2**_PICK_BITS - 1)) * (n_slots - rank)) >> _PICK_BITS
    return rank + slot_offsets.view(np.int64), (rank << (64 - _PICK_BITS)) | (
        bits >> _PICK_BITS
    )


def _find_pending_elements(set_ids: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Return the indices of the elements whose set still has an empty signature slot."""
    set_starts = np.flatnonzero(run_start_mask(set_ids))
    has_empty_slot = signatures[set_ids[set_starts]].max(axis=1) == _EMPTY_SLOT
    return np.flatnonzero(
        np.repeat(has_empty_slot, np.diff(set_starts, append=len(set_ids)))
    )
