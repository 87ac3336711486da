"""Byte-level BPE corpus encoding and decoding, matching the ``tokenizers`` library's output."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
)
from kinfold.llm.bpe.merging import SHORT_WORD_BYTES, Vocabulary
from kinfold.llm.bpe.splitting import split_words
from kinfold.llm.bpe.transducer import Lexicon, compile_lexicon
from kinfold.llm.frequent import collect_most_frequent
from kinfold.llm.runtime import (
    map_batches,
    write_shared_file,
    materialize,
    with_arrow_columns,
)

LEXICON_WORDS = 100_000


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder with an optional lexicon file distributed to the executors.

    Encoding and decoding require no shuffle. Duplicate rows are preserved, and empty input yields
    empty output. Input columns pass through, but one with the output column's name is overwritten.
    """

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    @classmethod
    def read(cls, tokenizer_path: str) -> "Codec":
        """Load a codec with no lexicon. The tokenizer file is only needed on the driver."""
        return cls(Vocabulary.read(tokenizer_path))

    def with_lexicon(self, docs: DataFrame, max_words: int = LEXICON_WORDS) -> "Codec":
        """Return a codec that looks up precomputed token ids for the most frequent words.

        Words are counted over the full corpus. ``max_words`` limits how many are collected and
        distributed to the executors; it only affects performance, never the token ids.
        """
        counts_df = self.word_counts(docs).where(
            F.octet_length("word") <= SHORT_WORD_BYTES
        )
        top_words = collect_most_frequent(
            materialize(counts_df.where("occurrences > 1")), max_words
        )
        words = top_words["word"].combine_chunks()
        entries = zip(
            words.to_pylist(), self.vocabulary.merge(words).to_pylist(), strict=True
        )
        filename = f"lexicon-{uuid.uuid4().hex}.arrow"
        spark = docs.sparkSession
        spark.sparkContext.addFile(
            write_shared_file(spark, filename, compile_lexicon(entries))
        )
        return replace(self, lexicon_file=filename)

    def word_counts(self, docs: DataFrame) -> DataFrame:
        """Count words in the ``text`` column, returning ``(word, occurrences)`` rows."""
        special_tokens = self.vocabulary.specials

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
            for batch in batches:
                yield split_words(batch["text"], special_tokens)[
                    0
                ].value_counts().flatten()

        texts_df = docs.select(F.col("text").cast("string").alias("text"))
        partial_counts_df = map_batches(
            texts_df, count_words, "word binary, occurrences bigint"
        )
        return partial_counts_df.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into an ``ids`` column, which is empty for null or empty text.

        Text is not truncated. No special tokens are added, but any in the text map to their ids.
        """
        text = F.col("text").cast("string")
        return with_arrow_columns(
            docs, [text], lambda texts: [self.ids_of(texts)], "ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = F.col("ids").cast("array<int>")
        return with_arrow_columns(
            encoded_df,
            [ids],
            lambda id_lists: [self.texts_of(id_lists)],
            "decoded string",
        )

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, tokenizing each distinct word only once."""
        words, text_offsets = split_words(texts, self.vocabulary.specials)
        words = words.dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return build_list_array(ids, word_offsets[text_offsets])

    def texts_of(self, id_lists: pa.Array) -> list[str]:
        """Decode a batch of token id lists."""
        tokens = self.vocabulary.tokens
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, token_offsets = flatten_bytes(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        )
        offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.decode(errors="replace")
            for text in build_binary_array(data, offsets).to_pylist()
        ]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if self.lexicon_file is None:
            return self.vocabulary.merge(words)
        is_known, known_ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(words)
        merged_ids = self.vocabulary.merge(words.filter(~is_known))
        indices = (
            np.where(
                is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
            )
            - 1
        )
        return pa.concat_arrays([known_ids, merged_ids]).take(indices)
