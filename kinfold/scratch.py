"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kinfold.session import is_local

# IDs and fingerprints are hex strings, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

_STEPS_PER_STASH = 4
_CHECKPOINT_COUNTER = itertools.count()
_SETUP_LOCK = threading.Lock()
_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="kinfold-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/scratch-{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for DataFrames created in this context."""
    with _SETUP_LOCK:
        previous_value = spark.conf.get(_CLEANUP_OPTION)
        spark.conf.set(_CLEANUP_OPTION, True)
        try:
            yield
        finally:
            spark.conf.set(_CLEANUP_OPTION, previous_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it without recomputation.

    Upstream shuffle files are removed, as Spark would otherwise keep them until garbage collection.
    """
    get_checkpoint_root(frame.sparkSession)
    # A checkpoint can inherit constraints on columns that it doesn't have, and Spark then fails to
    # plan a union directly over it. Unique column names force a projection between the two.
    checkpoint_id = next(_CHECKPOINT_COUNTER)
    with _shuffle_cleanup(frame.sparkSession):
        renamed = frame.toDF(*(f"{name}_{checkpoint_id}" for name in frame.columns))
    return renamed.checkpoint().toDF(*frame.columns)


def stash(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory as Parquet and read it back.

    This costs more than ``materialize`` but gives accurate size statistics, whereas a checkpoint
    inherits its plan's estimate. If the result is small, Spark can then broadcast it in a join
    instead of shuffling the large table.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_dir(spark)
    frame.write.parquet(scratch_dir, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def checkpoint_iteration(frame: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the state of an iterative algorithm.

    Each self-join squares the plan's size estimate, so ``stash`` resets it every few iterations.
    """
    return (
        stash(frame) if (iteration + 1) % _STEPS_PER_STASH == 0 else materialize(frame)
    )
