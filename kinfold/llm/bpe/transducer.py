"""A word-to-token-ids lexicon stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Words with a common prefix share arcs. Each id is emitted on the earliest arc that determines it,
and equivalent states are then merged, so words share suffixes too. The file is a memory-mapped
Arrow table of arcs, so all workers on a machine share one copy.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from kinfold.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# An arc's label is a byte or the end-of-word marker. Its key is state * LABELS + label.
END = 256
LABELS = 257

type Ids = tuple[int, ...]
type Arc = tuple[int, int, Ids]


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile distinct, short words and their token ids into a serialized transducer."""
    states: dict[tuple[Arc, ...], int] = {(): 0}

    def build_state(words: list[tuple[Ids, Ids]], depth: int) -> tuple[int, Ids]:
        """Return the state accepting the suffixes at ``depth`` and their common output prefix."""
        if len(words) == 1:
            (labels, ids), state = words[0], 0
            for label in reversed(labels[depth:]):
                state = states.setdefault(((label, state, ()),), len(states))
            return state, ids
        arcs = build_arcs(words, depth)
        output_prefix = commonprefix([ids for _, _, ids in arcs])
        signature = tuple(
            (label, target, ids[len(output_prefix) :]) for label, target, ids in arcs
        )
        return states.setdefault(signature, len(states)), output_prefix

    def build_arcs(words: list[tuple[Ids, Ids]], depth: int) -> list[Arc]:
        branches = groupby(words, lambda word: word[0][depth])
        return [
            (label, *build_state(list(branch), depth + 1)) for label, branch in branches
        ]

    start_arcs = build_arcs(
        sorted(((*word, END), tuple(ids)) for word, ids in entries), 0
    )
    arcs = [
        (state * LABELS + label, target, ids)
        for state, outgoing_arcs in enumerate([*states, start_arcs])
        for label, target, ids in outgoing_arcs
    ]
    # A final sentinel row stores the start state and keeps binary search results in bounds.
    arc_keys, targets, outputs = zip(*arcs, (2**62, len(states), ()), strict=True)
    batch = pa.record_batch(
        {
            "arc": arc_keys,
            "target": targets,
            "output": pa.array(outputs, pa.list_(pa.int32())),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """Token id lookup backed by a memory-mapped transducer file."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._arcs = batch["arc"].to_numpy()
        self._targets = batch["target"].to_numpy()
        self._outputs = batch["output"]

    @property
    def state_count(self) -> int:
        """Number of states, including the start and final states."""
        return int(self._targets[-1]) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words, returning a mask of known words and their token ids."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        traversed_arcs = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(positions), self._targets[-1])
        while len(positions):
            arc_keys = states * LABELS + labels[positions]
            arcs = np.searchsorted(self._arcs, arc_keys)
            has_arc = self._arcs[arcs] == arc_keys
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            traversed_arcs[positions] = arcs
            has_next = labels[positions] != END
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        is_known = traversed_arcs[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)[is_known]
        paths = traversed_arcs[concat_ranges(offsets[:-1][is_known], path_lengths)]
        ids, arc_offsets = flatten_lists(self._outputs.take(paths))
        return is_known, build_list_array(
            ids, arc_offsets[lengths_to_offsets(path_lengths)]
        )
