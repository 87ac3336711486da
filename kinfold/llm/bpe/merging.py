"""Byte-level BPE vocabulary and an exact implementation of its merge rules."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.llm.arrays import (
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Words up to this length use vectorized merging, one merge per iteration. Longer words use a heap.
SHORT_WORD_BYTES = 64

# Bytes that map to their own code point in a vocabulary file. The rest map to 256 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer config uses options this implementation cannot reproduce."""


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id and merge rules by rank. Rank ``len(merged_ids)`` means no merge."""

    tokens: pa.Array
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable = [value for value in range(256) if value not in _PRINTABLE]
        byte_decoder = {value: value for value in _PRINTABLE} | dict(
            enumerate(non_printable, 256)
        )
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {id_: token for token, id_ in special_tokens.items()}
        for token, id_ in vocab.items():
            if id_ not in tokens:
                tokens[id_] = token.translate(byte_decoder).encode("latin-1")
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        # Append a sentinel larger than any pair to keep binary search results in bounds.
        pairs = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in rules), 2**62]
        )
        ranks = np.argsort(pairs)
        return cls(
            pa.array(
                [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)],
                pa.large_binary(),
            ),
            special_tokens,
            np.array(
                [
                    vocab[chr(code)]
                    for code in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            pairs[ranks],
            ranks.astype(np.int32),
            np.array([vocab[left + right] for left, right in rules], np.int32),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words, merging the lowest-ranked pair first (leftmost on ties)."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        needs_fallback = lengths > SHORT_WORD_BYTES
        for special_token in self.specials:
            needs_fallback |= pc.equal(
                words, pa.scalar(special_token, words.type)
            ).to_numpy(False)
        short_idx = np.flatnonzero(~needs_fallback)
        fallback_idx = np.flatnonzero(needs_fallback)

        # A word never has more tokens than bytes, so its ids can be written at its byte offset.
        output_ids = np.full(len(data), -1, np.int32)
        self._merge_short(data, offsets[short_idx], lengths[short_idx], output_ids)
        for start, word in zip(
            offsets[fallback_idx], words.take(fallback_idx).to_pylist(), strict=True
        ):
            ids = (
                [self.specials[word]]
                if word in self.specials
                else self._merge_long(word)
            )
            output_ids[start : start + len(ids)] = ids
        positions = np.flatnonzero(output_ids >= 0)
        return build_list_array(
            output_ids[positions], np.searchsorted(positions, offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self.sorted_pairs, unique_pairs)
        found = self.sorted_pairs[idx] == unique_pairs
        return np.where(found, self.pair_ranks[idx], len(self.merged_ids))[
            pairs.indices.to_numpy()
        ]

    def _merge_short(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        no_merge_rank = len(self.merged_ids)
        symbols = self.byte_ids[data[concat_ranges(starts, lengths)]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            is_done = min_keys >> 32 == no_merge_rank
            done_idx = concat_ranges(offsets[:-1][is_done], lengths[is_done])
            output_ids[concat_ranges(starts[is_done], lengths[is_done])] = symbols[
                done_idx
            ]

            min_keys = min_keys[~is_done]
            starts = starts[~is_done]
            lengths = lengths[~is_done] - 1
            merge_idx = min_keys & 0xFFFFFFFF
            symbols[merge_idx] = self.merged_ids[min_keys >> 32]
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_idx] = keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            merge_idx += lengths_to_offsets(lengths)[:-1] - offsets[:-1][~is_done]
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[stale_idx] = self._ranks(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(
            zip(self.sorted_pairs.tolist(), self.pair_ranks.tolist(), strict=True)
        )

    def _merge_long(self, word: bytes) -> list[int]:
        # Symbols form a doubly linked list; -1 marks removed symbols and the sentinel at both ends.
        symbols = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        next_idx = [*range(1, len(word) + 1), len(word)]
        prev_idx = list(range(-1, len(word)))

        def get_rank(idx: int) -> int | None:
            return self._rank_of_pair.get(symbols[idx] << 32 | symbols[next_idx[idx]])

        heap = [
            (rank, idx)
            for idx in range(len(word))
            if (rank := get_rank(idx)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, idx = heapq.heappop(heap)
            if get_rank(idx) == rank:
                removed_idx = next_idx[idx]
                symbols[idx], symbols[removed_idx] = int(self.merged_ids[rank]), -1
                next_idx[idx] = next_idx[removed_idx]
                prev_idx[next_idx[idx]] = idx
                for stale_idx in (prev_idx[idx], idx):
                    if (rank := get_rank(stale_idx)) is not None:
                        heapq.heappush(heap, (rank, stale_idx))
        return [symbol for symbol in symbols if symbol >= 0]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise UnsupportedTokenizerError("Only plain byte-level BPE is supported")
