"""Source profiling jobs, using exact aggregates or approximate sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import profiling, sketches, staging
from kinfold.operators.joins import union_by_name
from kinfold.plans.build import Build, read_staged
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import read_raw, read_table

FORMATTED_FIELDS = ("phone", "postal_code", "date_of_birth", "source_updated_ts")
BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy", "yyyyMMdd")
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def source_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each source's raw columns for completeness, cardinality and placeholder values."""
    return profiling.profile_columns(read_raw(spark, input_dir, settings.sources))


def value_patterns(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    fields: Sequence[str] = FORMATTED_FIELDS,
) -> DataFrame:
    """Profile the formats each source uses for phones, postal codes, dates and timestamps."""
    return profiling.profile_value_patterns(
        read_raw(spark, input_dir, settings.sources), fields
    )


def discover_json_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Discover the fields of landed JSON files, to map new sources and detect schema drift."""
    landing_lines, manifest = (
        read_table(spark, input_dir, t) for t in ("landing_lines", "file_manifest")
    )
    return profiling.profile_json_fields(landing_lines, manifest)


def recover_birth_dates(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    formats: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Parse birth dates against a list of formats, recovering those that staging leaves null."""
    dob_sources = [
        source
        for source in settings.sources
        if "date_of_birth" in source.columns.values()
    ]
    mapped_dfs = (
        staging.map_columns(raw, source)
        for source, raw in read_raw(spark, input_dir, dob_sources)
    )
    return staging.recover_dates(union_by_name(mapped_dfs), formats)


def late_arrivals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find record versions that arrived after a newer version of their key had been loaded."""
    return profiling.find_late_arrivals(read_staged(spark, input_dir, settings))


def approx_key_cardinality(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct keys, emails, phones and names per source and load month, with totals."""
    records = Build.read(spark, input_dir, settings).records
    return sketches.merge_cardinality_sketches(
        sketches.build_cardinality_sketches(records)
    )


def approx_hot_block_keys(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_share: float = 0.005,
) -> DataFrame:
    """Detect hot blocking keys, such as placeholders, that would produce too many candidate pairs."""
    return sketches.find_hot_block_keys(
        Build.read(spark, input_dir, settings).records, min_share
    )


def approx_lag_quantiles(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    quantiles: Mapping[str, float] = LAG_QUANTILES,
) -> DataFrame:
    """Estimate ingestion lag quantiles per source and month."""
    return sketches.compute_lag_quantiles(
        read_staged(spark, input_dir, settings), quantiles
    )
