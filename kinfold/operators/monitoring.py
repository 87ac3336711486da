"""Ingestion monitoring. The aggregations support both streaming and batch DataFrames."""

from pyspark.sql import DataFrame

from kinfold.functions.temporal import seconds_between
from kinfold.operators.joins import aggregate
from kinfold.operators.staging import LACKS_ID

SOURCE_DAY = ["source_system", "window_start"]
SOURCE_DAY_FILE = [*SOURCE_DAY, "file_id"]

_SECONDS_PER_HOUR = 3600


def compute_file_counts(staged: DataFrame, late_after_hours: int) -> DataFrame:
    """Compute volume and data quality counts per source, ingestion date and file."""
    lag_seconds = seconds_between("source_updated_ts", "ingestion_ts")
    return aggregate(
        staged.selectExpr(
            "*", "CAST(date(ingestion_ts) AS TIMESTAMP_NTZ) AS window_start"
        ),
        SOURCE_DAY_FILE,
        "count(*) AS row_count",
        f"count_if({LACKS_ID}) AS missing_ids",
        "count_if(source_updated_ts IS NULL) AS undated_rows",
        f"count_if({lag_seconds} > {late_after_hours * _SECONDS_PER_HOUR}) AS late_rows",
    )


def compute_daily_counts(file_counts: DataFrame) -> DataFrame:
    """Sum ``compute_file_counts`` output per source and day, and add an exact file count."""
    return aggregate(
        file_counts,
        SOURCE_DAY,
        "sum(row_count) AS row_count",
        "count(*) AS file_count",
        *(
            f"sum({name}) AS {name}"
            for name in ("missing_ids", "undated_rows", "late_rows")
        ),
    )


def compute_load_periods(staged: DataFrame, hours: int) -> DataFrame:
    """Return each source's first and last load time per tumbling window of length ``hours``."""
    epoch_seconds = "bigint(ingestion_ts - TIMESTAMP_NTZ'1970-01-01')"
    return aggregate(
        staged,
        [
            "source_system",
            f"floor({epoch_seconds} / {hours * _SECONDS_PER_HOUR}) AS period",
        ],
        "min(ingestion_ts) AS first_load_ts",
        "max(ingestion_ts) AS last_load_ts",
    )


def silences(periods: DataFrame, hours: int) -> DataFrame:
    """Find ingestion gaps longer than ``hours``.

    ``periods`` must come from ``compute_load_periods`` with the same ``hours``, so that no such gap
    fits inside a period. A gap ends at the source's next load or, if there is none, at the latest
    load of any source.
    """
    next_load = "lead(first_load_ts) OVER (PARTITION BY source_system ORDER BY period)"
    latest_load = periods.selectExpr("max(last_load_ts)").scalar()
    gaps = periods.withColumn("latest_ts", latest_load).selectExpr(
        "*", f"{next_load} AS resumed_ts"
    )
    gap_seconds = seconds_between("last_load_ts", "coalesce(resumed_ts, latest_ts)")
    return gaps.where(f"{gap_seconds} > {hours * _SECONDS_PER_HOUR}").selectExpr(
        "source_system",
        "last_load_ts",
        "resumed_ts",
        f"{gap_seconds} / {_SECONDS_PER_HOUR} AS silent_hours",
    )
