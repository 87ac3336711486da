"""Spark helpers for the text operators: code distribution, materialization and Arrow UDFs."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.scratch import new_scratch_dir, stash
from kinfold.session import enable_skew_splitting
from kinfold.sources.filesystem import HadoopPath

# A task's working memory is a small multiple of one batch, or of one row if that is larger.
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_PACKAGE_SHIPPED_TO = WeakSet()
_PACKAGE_SHIP_LOCK = threading.Lock()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size unless already set."""
    enable_skew_splitting(spark)
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, BATCH_BYTES)
    with _PACKAGE_SHIP_LOCK:
        # A package imported from an archive has already been shipped with the application.
        if spark.sparkContext not in _PACKAGE_SHIPPED_TO and _PACKAGE_DIR.is_dir():
            spark.sparkContext.addPyFile(
                write_shared_file(spark, "kinfold-tasks.zip", _zip_package())
            )
            _PACKAGE_SHIPPED_TO.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to shared storage so that executors started later can also read it."""
    scratch_dir = new_scratch_dir(spark)
    HadoopPath(spark, scratch_dir).create(name, content)
    return f"{scratch_dir}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files.

    Those files are no longer needed, but Spark would otherwise keep them until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_OPTION)
    conf.set(_CLEANUP_OPTION, True)
    try:
        return stash(df)
    finally:
        conf.set(_CLEANUP_OPTION, previous_value)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, replacing existing columns with the same names.

    ``func`` takes one Arrow array per input and returns one sequence per result column. Only
    the input columns are serialized to the Python workers.
    """
    prepare(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(func(*columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or filtering on a result column would evaluate it twice.
    udf = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()
    temp_column = temp_column_name()
    result_columns = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, udf(*inputs))
        .withColumns(result_columns)
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields one sequence per column of ``schema``."""
    prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)
        # Workers are reused across tasks, and Arrow's allocator would retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow``. The caller is responsible for bounding the size of each group."""
    prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
