"""Vectorized word tokenization for batches of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.llm.arrays import build_binary_array


@dataclass(frozen=True)
class Words:
    """A batch's words in order, dictionary-encoded so each distinct word is processed once.

    Attributes:
        distinct: The dictionary of word values.
        codes: Each word's index into ``distinct``.
        starts: Each word's starting byte offset in the concatenated texts.
        offsets: The index of each text's first word.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Tokenize each text into maximal runs of bytes selected by ``word_mask``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(word_mask[boundaries[:-1]])
        words = (
            build_binary_array(data, boundaries).take(word_indices).dictionary_encode()
        )
        starts = boundaries[word_indices]
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            starts,
            starts.searchsorted(offsets),
        )

    @classmethod
    def of_letters(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Tokenize each text into lowercased runs of Unicode letters and combining marks."""
        words = cls.where(data, offsets, classify_bytes(data, _is_letter).view(bool))
        return replace(
            words, distinct=pc.utf8_lower(words.distinct.cast(pa.large_string()))
        )


def classify_bytes(data: np.ndarray, classifier: Callable[[bytes], int]) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_classes = bytes(classifier(bytes([value])) for value in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    if len(non_ascii_indices):
        non_ascii = data[non_ascii_indices]
        offsets = np.concatenate(
            [[0], np.flatnonzero(non_ascii[1:] >= 0xC0) + 1, [len(non_ascii)]]
        )
        chars = build_binary_array(non_ascii, offsets).dictionary_encode()
        char_classes = np.array(
            [classifier(char) for char in chars.dictionary.to_pylist()], np.uint8
        )
        classes[non_ascii_indices] = np.repeat(
            char_classes[chars.indices.to_numpy()], np.diff(offsets)
        )
    return classes


@cache
def _is_letter(character: bytes) -> bool:
    text = character.decode(errors="replace")
    return len(text) == 1 and unicodedata.category(text)[0] in "LM"
