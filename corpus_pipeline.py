"""Pipeline from raw documents to packed training sequences, built on ``kinfold.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
Each operator documents how it handles nulls, ties and duplicates. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.exact_dedup import drop_exact_duplicates
from kinfold.llm.inputs import read_corpus
from kinfold.llm.language_id import fit_language_model, identify_languages
from kinfold.llm.near_dedup import drop_near_duplicates
from kinfold.llm.queries import build_packing_layout
from kinfold.llm.repeats.dedup import remove_repeats
from kinfold.llm.runtime import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of undetermined or ambiguous language, using a model fit on their labels."""
    predictions_df = identify_languages(_wrap_rows(docs), fit_language_model(docs))
    return predictions_df.where("NOT ambiguous").select("original.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and drop documents left blank."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("original")
    deduped_df = remove_repeats(docs.select(metadata, "doc_id", "text"))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    updated = F.col("original").withField("text", text)
    updated = updated.withField("n_chars", F.char_length(text).cast("long"))
    should_keep = (F.size("removed") == 0) | F.col("kept_text").rlike(r"\S")
    return (
        deduped_df.where(should_keep)
        .select(updated.alias("updated"))
        .select("updated.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_distinct),
    ("minhash_dedup", keep_dissimilar),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so operators can't overwrite input columns."""
    return docs.select(F.struct("*").alias("original"), "text")
