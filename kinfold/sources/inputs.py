"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinfold.functions.sql import Value, literal_list
from kinfold.session import enable_skew_splitting, map_in_parallel
from kinfold.sources.systems import SourceSystem

_AUDIT_TIMESTAMPS_DDL = "created_ts timestamp_ntz, updated_ts timestamp_ntz"
_SEEN_TIMESTAMPS_DDL = "first_seen_ts timestamp_ntz, last_seen_ts timestamp_ntz"
_KEY_PAIR_DDL = (
    "system_a string, record_id_a string, system_b string, record_id_b string"
)

SCHEMAS = {
    "file_manifest": """
        file_id string, source_system string, file_path string, file_format string,
        checksum string, declared_rows bigint, load_status string, received_ts timestamp_ntz,
        loaded_ts timestamp_ntz""",
    "landing_lines": "file_id string, line_no bigint, line_text string",
    "suspect_reviews": f"""
        review_id bigint, {_KEY_PAIR_DDL}, assigned_to string, decision string,
        decision_reason string, decided_ts timestamp_ntz""",
    "steward_requests": f"""
        request_id bigint, request_type string, {_KEY_PAIR_DDL}, revoked_request_id bigint,
        requested_by string, reason string, requested_ts timestamp_ntz""",
    "legacy_identity": f"""
        golden_id string, source_system string, source_record_id string, identity_status string,
        {_SEEN_TIMESTAMPS_DDL}, is_current boolean, {_AUDIT_TIMESTAMPS_DDL}""",
    "legacy_crosswalk": f"""
        golden_id string, source_system string, source_record_id string, is_current boolean,
        {_SEEN_TIMESTAMPS_DDL}, {_AUDIT_TIMESTAMPS_DDL}""",
    "legacy_golden": f"""
        golden_id string, full_name string, email string, phone string, golden_version int,
        record_status string, {_AUDIT_TIMESTAMPS_DDL}""",
    "match_rule_sets": """
        rule_version string, rule_name string, weight int, auto_match_min int, suspect_min int""",
    "attribute_rules": "attribute_name string, survivorship_rule string, preferred_source string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}

type RawTables = Sequence[tuple[SourceSystem, DataFrame]]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` that ``df`` lacks, ignoring case."""
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in columns if column.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )


def get_table_path(input_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{input_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, input_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    Spark would silently fill missing columns with nulls, so check that the files contain them.
    """
    enable_skew_splitting(spark)
    path = get_table_path(input_dir, table)
    df = spark.read.schema(schema or SCHEMAS[table]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def read_raw(
    spark: SparkSession, input_dir: str, sources: Iterable[SourceSystem]
) -> RawTables:
    """Read the raw customer table of each source."""

    def read_source(source: SourceSystem) -> tuple[SourceSystem, DataFrame]:
        return source, read_table(spark, input_dir, source.table, source.raw_schema)

    return map_in_parallel(spark, read_source, sources)


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Value]], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so that reading it needs no Python worker."""
    structs = ", ".join(f"struct({literal_list(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that reads it."""
    return create_constant_table(spark, [], schema.toNullable().toDDL()).where("false")
