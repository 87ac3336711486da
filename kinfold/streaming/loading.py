"""Streaming jobs that ingest landed files and monitor ingestion."""

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.functions.sql import literal
from kinfold.operators import ingestion, monitoring
from kinfold.operators.joins import lookup_join
from kinfold.operators.monitoring import SOURCE_DAY, SOURCE_DAY_FILE
from kinfold.plans.loading import line_changes
from kinfold.plans.schedule import utc_now
from kinfold.scratch import materialize, stash
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import read_table
from kinfold.sources.warehouse import Change, Merge, Warehouse
from kinfold.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob


def stream_landed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest each landed line exactly once and maintain a per-file load report.

    Parses lines from failed files and from pending files that aren't duplicates. A file's lines
    may arrive out of order and across batches. Lines already loaded by a batch job are only
    counted.
    """
    warehouse = Warehouse(spark, output_dir)
    sources = settings.sources
    files = stash(
        ingestion.file_outcomes(read_table(spark, input_dir, "file_manifest"), sources)
    )
    eligible_files = files.where(f"outcome = '{ingestion.LOADED}'")

    def build_changes(lines: DataFrame) -> dict[str, Change]:
        parsed = materialize(
            ingestion.parse_lines(lines, eligible_files, sources, literal(utc_now()))
        )
        counts = materialize(ingestion.line_counts(lines, parsed))
        previous_counts = warehouse.fetch(
            tables.LOAD_REPORT, counts.select("file_id"), like=counts
        )
        report_merge = Merge(
            ingestion.load_report(counts, previous_counts, files), ["file_id"]
        )
        failed = eligible_files.where(f"load_status = '{ingestion.FAILED}'").join(
            counts, "file_id", "semi"
        )
        eligible_lines = lookup_join(lines, eligible_files, ["file_id"], "semi")
        load_changes = line_changes(warehouse, eligible_lines, parsed, failed, sources)
        return {**load_changes, tables.LOAD_REPORT: report_merge}

    job = StreamJob("landed_files", input_dir, warehouse, pace)
    job.run(job.table("landing_lines"), build_changes)
    return warehouse.read(tables.LOAD_REPORT)


def stream_load_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    late_after_hours: int = 168,
) -> DataFrame:
    """Maintain daily volume and data quality metrics per source as records arrive.

    The stream aggregates per file so that file counts are exact. Each micro-batch then
    re-aggregates only the affected days.
    """
    warehouse = Warehouse(spark, output_dir)

    def build_changes(file_counts: DataFrame) -> dict[str, Change]:
        upsert = Merge(file_counts, SOURCE_DAY_FILE, by=SOURCE_DAY)
        affected_days = file_counts.select(*SOURCE_DAY)
        existing_counts = warehouse.fetch(
            tables.FILE_METRICS, affected_days, like=file_counts
        )
        daily_counts = monitoring.compute_daily_counts(
            upsert.applied_to(existing_counts)
        )
        return {
            tables.FILE_METRICS: upsert,
            tables.LOAD_METRICS: Merge(daily_counts, SOURCE_DAY),
        }

    job = StreamJob("load_metrics", input_dir, warehouse, pace)
    staged = job.staged(settings.sources)
    job.run(
        monitoring.compute_file_counts(staged, late_after_hours),
        build_changes,
        "update",
    )
    return warehouse.read(tables.LOAD_METRICS)


def stream_silent_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    gap_threshold_hours: int = 24,
) -> DataFrame:
    """Detect inactive sources from gaps between their ingestion timestamps.

    Streaming state holds only the first and last load time per source and period, regardless of
    row volume. If a late-arriving row fills a gap, that gap is no longer reported.
    """
    warehouse = Warehouse(spark, output_dir)

    def build_changes(periods: DataFrame) -> dict[str, Change]:
        return {tables.SILENCES: monitoring.silences(periods, gap_threshold_hours)}

    job = StreamJob("silent_sources", input_dir, warehouse, pace)
    staged = job.staged(settings.sources)
    job.run(
        monitoring.compute_load_periods(staged, gap_threshold_hours),
        build_changes,
        "complete",
    )
    return warehouse.read(tables.SILENCES)
