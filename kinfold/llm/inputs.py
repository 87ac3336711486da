"""Read corpus tables and resolve tokenizer file paths."""

import math
import os

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources.filesystem import HadoopPath
from kinfold.sources.inputs import get_table_path

# Text processing is expensive per byte, so even this much input justifies a dedicated core.
BYTES_PER_CORE = 512 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning it if it is too small for Spark to split across cores."""
    path = get_table_path(input_dir, table)
    df = spark.read.parquet(path)
    size_bytes = HadoopPath(spark, path).size()
    num_cores = spark.sparkContext.defaultParallelism
    if BYTES_PER_CORE < size_bytes < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(num_cores, math.ceil(size_bytes / BYTES_PER_CORE)))
    return df


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Pass the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)
