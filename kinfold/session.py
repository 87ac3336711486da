"""SparkSession setup and helpers for running independent Spark actions concurrently."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins on a hot key rely on AQE to split skewed partitions, even at the cost of an extra shuffle.
# AQE measures compressed size and rows with the same key compress well, so lower its thresholds.
SKEW_OPTIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
}

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Inputs are small in local mode, so Spark's default memory pages take longer to allocate
# than to fill, and its default partition size leaves most cores idle.
LOCAL_OPTIONS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.shuffle.partitions": "8",
}

CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for mastering jobs. ``options`` override the defaults."""
    builder = SparkSession.builder.appName("kinfold").config(map=SESSION_OPTIONS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_OPTIONS if is_local(master) else {}
        )
    return enable_skew_splitting(builder.config(map=options or {}).getOrCreate())


def is_local(master: str) -> bool:
    """Return whether the master URL runs Spark in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def enable_skew_splitting(spark: SparkSession) -> SparkSession:
    """Apply ``SKEW_OPTIONS`` to a session without overriding options that are already set."""
    for key, value in SKEW_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent actions concurrently and return their results in input order."""
    return map_in_parallel(spark, lambda action: action(), actions)
