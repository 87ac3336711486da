"""Count SentencePiece tokens without encoding the full corpus.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span, so a text's piece
count is exactly the sum over its pre-tokens. Each distinct pre-token in the corpus is encoded once,
and its piece count is joined to its per-document frequencies.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinfold.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from kinfold.llm.bpe.merging import UnsupportedTokenizerError
from kinfold.llm.frequent import collect_most_frequent
from kinfold.llm.runtime import map_batches, materialize
from kinfold.operators.joins import aggregate, repeat_rows

# Maximum number and byte length of the frequent pre-tokens that are broadcast to avoid a shuffle.
FREQUENT_PRE_TOKENS = 250_000
FREQUENT_PRE_TOKEN_BYTES = 48

# The protobuf message "normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}".
# Appending it to a serialized model overrides these two settings.
_PRESERVE_WHITESPACE_PROTO = bytes([0x1A, 4, 0x18, 0, 0x20, 0])
_TERM_SCHEMA = (
    "doc_id bigint, version bigint, pre_token binary, amount bigint, n_bytes bigint"
)


class PieceCounter:
    """Splits texts into pre-tokens and counts their pieces for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._inner = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_PROTO
        )
        ids = list(range(self._whole.get_piece_size()))
        is_byte = self._whole.is_byte(ids)
        if not any(is_byte):
            raise UnsupportedTokenizerError(
                "Without byte fallback, unknown pieces span pre-tokens"
            )
        pieces = pa.array(self._whole.id_to_piece(ids)).filter(np.logical_not(is_byte))
        data, offsets = flatten_bytes(pieces)
        is_same_piece = np.diff(offsets_to_segment_ids(offsets)) == 0
        # For each byte pair, whether a text may be split there. Never split a UTF-8 character.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[data[:-1][is_same_piece], data[1:][is_same_piece]] = False
        self._is_cut[:, 0x80:0xC0] = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offset into them."""
        normalized = [
            self._whole.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def count(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of pieces in each pre-token."""
        texts = pre_tokens.cast(pa.large_string()).to_pylist()
        return [len(pieces) for pieces in self._inner.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def _get_piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(
    docs: DataFrame, model_path: str, frequent_pre_tokens: int = FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Count the tokens in each full ``text``, excluding BOS and EOS tokens.

    The most frequent pre-tokens, which would be hot join keys, are broadcast and summed map-side.
    The rest use a shuffle join. ``frequent_pre_tokens`` limits the broadcast size and has no effect
    on the counts.

    Returns:
        ``(doc_id, n_bytes, n_tokens)`` for each row, even if its id is null or duplicated. Null or
        empty text counts as zero. Other columns are ignored. Empty input returns an empty result.
    """
    model = Path(model_path).read_bytes()
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "ifnull(string(text), '') AS text"
    )
    counts = materialize(count_pre_token_pieces(texts, model))
    short_pre_tokens = counts.where(
        F.octet_length("pre_token") <= FREQUENT_PRE_TOKEN_BYTES
    )
    frequent = collect_most_frequent(
        short_pre_tokens.where("occurrences > 1"), frequent_pre_tokens
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        frequent.select(["pre_token", "n_pieces"])
    )
    versioned = texts.selectExpr("*", "xxhash64(text) AS version")
    terms = map_batches(
        versioned,
        partial(_iter_count_terms, model=model, frequent=frequent_bc),
        _TERM_SCHEMA,
    )

    # Subtotal rows have a null pre-token. Salt them so they don't skew the join as one hot key.
    salted = terms.selectExpr(
        "*", "if(pre_token IS NULL, hash(doc_id, version), 0) AS salt"
    )
    piece_counts = counts.selectExpr(
        "pre_token", "n_pieces", "least(n_pieces, 0) AS salt"
    )
    totals = aggregate(
        salted.join(piece_counts, ["pre_token", "salt"], "left"),
        ["doc_id", "version"],
        "max(n_bytes) AS n_bytes",
        "sum(amount * ifnull(n_pieces, 1)) DIV count(n_bytes) AS n_tokens",
        "count(n_bytes) AS copies",
    )
    return repeat_rows(materialize(totals.drop("version")))


def count_pre_token_pieces(texts: DataFrame, model: bytes) -> DataFrame:
    """Return ``(pre_token, occurrences, n_pieces)`` for each distinct pre-token in ``text``."""

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield _get_piece_counter(model).split(batch["text"])[
                0
            ].value_counts().flatten()

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, _get_piece_counter(model).count(batch["pre_token"])]

    batch_counts = map_batches(
        texts.select("text"), count_occurrences, "pre_token binary, occurrences bigint"
    )
    totals = aggregate(batch_counts, ["pre_token"], "sum(occurrences) AS occurrences")
    return map_batches(
        totals, count_pieces, "pre_token binary, occurrences bigint, n_pieces int"
    )


def _iter_count_terms(
    batches: Iterator[pa.RecordBatch], model: bytes, frequent: Broadcast
) -> Iterator[list]:
    """Yield each document's piece subtotal for frequent pre-tokens, and frequencies of the rest."""
    lookup = frequent.value
    for batch in batches:
        keys = batch.select(["doc_id", "version"])
        pre_tokens, offsets = _get_piece_counter(model).split(batch["text"])
        pre_tokens = pre_tokens.dictionary_encode()
        vocab = pre_tokens.dictionary
        codes = pre_tokens.indices.to_numpy()
        matched = lookup["n_pieces"].take(pc.index_in(vocab, lookup["pre_token"]))
        piece_counts = matched.fill_null(0).to_numpy().astype(np.int64)[codes]
        n_bytes = pc.binary_length(batch["text"])
        yield [
            *keys.columns,
            pa.nulls(len(batch)),
            segment_sums(piece_counts, offsets),
            n_bytes,
        ]

        rare_indices = np.flatnonzero(piece_counts == 0)
        packed_keys = (
            np.searchsorted(offsets, rare_indices, "right") - 1
        ) << 32 | codes[rare_indices]
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        doc_keys = keys.take(packed_keys >> 32).columns
        yield [
            *doc_keys,
            vocab.take(packed_keys & 0xFFFFFFFF),
            frequencies,
            pa.nulls(len(packed_keys)),
        ]
