"""Queries that run each text operator on a full stored table and return per-row summaries."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.arrays import flatten_lists
from kinfold.llm.bpe.codec import Codec
from kinfold.llm.embedding_dedup import find_embedding_duplicates
from kinfold.llm.exact_dedup import find_exact_duplicates
from kinfold.llm.html_extraction import extract_main_text
from kinfold.llm.inputs import read_corpus, tokenizer_path
from kinfold.llm.language_id import fit_language_model, identify_languages
from kinfold.llm.near_dedup import SimilarityConfig, find_near_duplicates
from kinfold.llm.packing import tokenize_and_split, pack_pieces
from kinfold.llm.repeats.dedup import remove_repeats
from kinfold.llm.runtime import with_arrow_columns
from kinfold.llm.token_counts import count_tokens
from kinfold.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0
TOKEN_LIMIT = 4096

# DuckDB reference query for ``exact_dedup``. Assumes doc_id is unique.
EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""

# DuckDB reference query for ``minhash_dedup``. Assumes doc_id is unique and compares all pairs.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        if(len(words) < 2, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    ) AS shingle
    FROM worded),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT own, other FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON own = member)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document and extract its toxic sentences, holding out 25% of the labels."""
    docs = read_corpus(spark, input_dir).select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_corpus(spark, input_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join("offending.sentence", "\n").alias("offending_sentences"),
    )


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    pages = extract_main_text(read_corpus(spark, input_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_corpus(spark, input_dir).select("doc_id", "text")
    codec = Codec.read(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)).with_lexicon(docs)

    def compute_digests(id_lists: pa.Array) -> list[list[str]]:
        return [
            [hashlib.sha256(ids).hexdigest() for ids in _serialize_ids(id_lists)],
            [
                hashlib.sha256(text.encode()).hexdigest()
                for text in codec.texts_of(id_lists)
            ],
        ]

    encoded = codec.encode(docs).drop("text")
    hashed = with_arrow_columns(
        encoded,
        [F.col("ids")],
        compute_digests,
        "ids_sha256 string, decoded_sha256 string",
    )
    return hashed.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids_sha256", "decoded_sha256"
    )


def minhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_corpus(spark, input_dir), SimilarityConfig(shingle_words=2)
    )


def best_fit_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into training sequences and return each piece's position."""
    return build_packing_layout(read_corpus(spark, input_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    codec = Codec.read(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    pieces = tokenize_and_split(docs, codec, END_OF_DOCUMENT_ID, binary=True)
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9 and keep one per cluster."""
    return find_embedding_duplicates(read_corpus(spark, input_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate substrings; return per-document removal counts and a digest of the kept text."""
    return remove_repeats(
        read_corpus(spark, input_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(ifnull(octet_length(text), 0)) AS n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of the documents from training."""
    docs = read_corpus(spark, input_dir)
    held_out = _in_fold(0, of=5)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the highest id among documents with the same text."""
    return find_exact_duplicates(read_corpus(spark, input_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    model_path = tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus(spark, input_dir), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _serialize_ids(id_lists: pa.Array) -> list[np.ndarray]:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<u4")
    return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]
