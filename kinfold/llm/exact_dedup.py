"""Exact deduplication against a persistent digest index, implemented entirely in Spark SQL.

Texts are duplicates if they are identical after lowercasing A-Z. Null is treated as empty.
"""

import hashlib
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.joins import aggregate, lookup_join, repeat_rows
from kinfold.scratch import new_scratch_dir, stash
from kinfold.session import enable_skew_splitting
from kinfold.sources.filesystem import HadoopPath

# Target number of texts per bucket when sizing a new index.
TEXTS_PER_BUCKET = 2_000_000

_LAYOUT_FILE = "_buckets"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.char_length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.unhex(F.sha2(lowercased, 256))


def compute_digests(docs_df: DataFrame) -> DataFrame:
    """Hash each text once and materialize the result as ``(doc_id, digest)``."""
    digest = text_digest(F.col("text")).alias("digest")
    return stash(docs_df.select(F.col("doc_id").cast("long"), digest))


class DigestIndex:
    """Index of all texts seen, stored as ``(digest, keep_id)`` in Parquet.

    The table is bucketed and sorted by digest, so joins shuffle only new data. The directory at
    ``path`` persists across sessions, and ``buckets`` applies only when the index is first created.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self._spark = enable_skew_splitting(spark)
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        index_dir = HadoopPath(spark, path)
        if not index_dir.exists(_LAYOUT_FILE):
            index_dir.create(_LAYOUT_FILE, str(buckets))
        self.buckets = int(index_dir.read(_LAYOUT_FILE))
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {{path}}""",
            path=index_dir.uri(),
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the digests missing from the index, each with its largest ``doc_id``."""
        distinct_df = aggregate(digests_df, ["digest"], "max(doc_id) AS keep_id")
        repartitioned_df = distinct_df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.entries().hint("merge"), "digest", "anti")

    def append(self, digests_df: DataFrame) -> None:
        """Insert digests that are not yet indexed. Idempotent, so safe to retry after a failure."""
        self.unseen(digests_df).write.insertInto(self._table)

    def verdicts(self, digests_df: DataFrame) -> DataFrame:
        """Map each row to the canonical document for its text. The digests must already be indexed.

        Returns:
            ``(doc_id, keep_id, group_size, kept, digest)``. ``group_size`` is the number of input
            rows with that text. At most one copy of a duplicate row is kept. A null ``doc_id`` has
            the lowest priority.
        """
        counts_df = stash(
            aggregate(digests_df, ["digest", "doc_id"], "count(*) AS copies")
        )
        group_sizes_df = aggregate(counts_df, ["digest"], "sum(copies) AS group_size")
        groups_df = group_sizes_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        first_rows_df = counts_df.selectExpr("digest", "doc_id", "true AS is_first")
        duplicates_df = counts_df.where("copies > 1").selectExpr(
            "digest", "doc_id", "false AS is_first", "copies - 1 AS copies"
        )
        return lookup_join(
            first_rows_df.union(repeat_rows(duplicates_df)), groups_df, ["digest"]
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "is_first AND doc_id <=> keep_id AS kept",
            "digest",
        )

    def admit(self, docs_df: DataFrame) -> DataFrame:
        """Deduplicate new documents within the batch and against the index, and index them.

        Returns their ``verdicts``. A text that is already indexed retains its existing ``keep_id``.
        """
        digests_df = compute_digests(docs_df)
        self.append(digests_df)
        return self.verdicts(digests_df)

    def close(self) -> None:
        """Drop the index table from the catalog. Its files and earlier results remain valid."""
        self._spark.sql(f"DROP TABLE {self._table}")


def find_exact_duplicates(
    docs_df: DataFrame, index_path: str | None = None
) -> DataFrame:
    """Backfill an index from a full corpus and return ``DigestIndex.verdicts`` for every row.

    The corpus is loaded in two halves, so each append shuffles only half of it. The higher ids are
    loaded first, so the largest ``doc_id`` among duplicates is kept. Only ``doc_id`` and ``text``
    are read, and empty input returns no rows. If ``index_path`` is omitted, the index is written to
    a scratch directory.
    """
    spark = docs_df.sparkSession
    digests_df = compute_digests(docs_df)
    row_count, midpoint = digests_df.selectExpr(
        "count(*)", "min(doc_id) DIV 2 + max(doc_id) DIV 2"
    ).first()
    buckets = max(spark.sparkContext.defaultParallelism, row_count // TEXTS_PER_BUCKET)
    index = DigestIndex(spark, index_path or new_scratch_dir(spark), buckets)
    is_upper_half = F.coalesce(F.col("doc_id") > F.lit(midpoint), F.lit(False))
    index.append(digests_df.where(is_upper_half))
    index.append(digests_df.where(~is_upper_half))
    result_df = index.verdicts(digests_df)
    index.close()
    return result_df


def drop_exact_duplicates(
    docs_df: DataFrame, index_path: str | None = None
) -> DataFrame:
    """Return one row per distinct text, preserving all columns. Ties are broken arbitrarily."""
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("id"), F.col("digest")
    ).alias("key")
    canonical_keys_df = (
        find_exact_duplicates(docs_df, index_path).where("kept").select(join_key)
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), "doc_id", text_digest(F.col("text")).alias("digest")
    ).select(join_key, "row")
    # Including the id in the join key spreads duplicate texts across tasks, avoiding skew. The
    # join reuses the shuffle from dropDuplicates.
    return (
        keyed_df.dropDuplicates(["key"])
        .join(canonical_keys_df, "key", "semi")
        .select("row.*")
    )
