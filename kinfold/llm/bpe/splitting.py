r"""Pre-tokenization: split text into the words that byte-level BPE encodes independently.

Implements the standard GPT-2 pattern, vectorized over the bytes of an entire batch:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from kinfold.llm.arrays import build_binary_array, flatten_bytes
from kinfold.llm.words import classify_bytes

LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of words and each text's offsets into that array.

    Each special token becomes a single word, and the text on either side is split independently.
    """
    data, offsets = flatten_bytes(texts)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[special_spans.ravel()] = True

    char_classes = classify_bytes(data, _classify_char)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    _split_last_spaces(data, char_classes == SPACE, is_boundary, is_word_start)
    _join_contractions(data, is_boundary, is_word_start)
    for start, stop in special_spans.tolist():
        is_word_start[start + 1 : stop] = False
    word_offsets = np.flatnonzero(is_word_start)
    return build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


@cache
def _classify_char(character: bytes) -> int:
    """Classify a character by probing ``tokenizers``, to avoid Unicode version mismatches."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if (
            len(
                pre_tokenizer.pre_tokenize_str(
                    example + character.decode(errors="replace")
                )
            )
            == 1
        ):
            return char_class
    return SPACE


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    texts = build_binary_array(data, offsets)
    matching_rows = {
        row
        for token in special_tokens
        for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(False))
    }
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = [
        match.span()
        for row in matching_rows
        for match in pattern.finditer(data.data, offsets[row], offsets[row + 1])
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _split_last_spaces(
    data: np.ndarray,
    is_space: np.ndarray,
    is_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. An ASCII space prefixes the word."""
    space_idx = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_word_start[space_idx[data[space_idx] == ord(" ")] + 1] = False
    while (
        is_continuation := ((data[space_idx] & 0xC0) == 0x80) & ~is_boundary[space_idx]
    ).any():
        space_idx -= is_continuation
    is_word_start[space_idx] = True


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Join a word-initial apostrophe to its contraction suffix, and end the word there."""
    apostrophe_idx = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        match_idx = apostrophe_idx
        for offset, letter in enumerate(contraction, 1):
            match_idx = match_idx[~is_boundary[match_idx + offset]]
            match_idx = match_idx[data[match_idx + offset] == letter]
        is_word_start[match_idx + 1] = False
        is_word_start[match_idx + 1 + len(contraction)] = True
