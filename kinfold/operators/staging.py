"""Stage raw source rows as canonical customer records with normalized values and hashes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions import cleaning, identifiers, temporal
from kinfold.functions.sql import case_when, literal
from kinfold.model import ATTRIBUTES, RECORD_KEY, RUNS
from kinfold.operators.joins import get_last_per_group, union_by_name
from kinfold.sources.inputs import RawTables, require_columns
from kinfold.sources.systems import LOADER_COLUMNS, SourceSystem

STAGED_COLUMNS = [
    "source_system",
    "source_record_id",
    "file_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "date_of_birth",
    "address_line_1",
    "address_line_2",
    "city",
    "state",
    "postal_code",
    "country",
    "customer_status",
    "source_updated_ts",
    "ingestion_ts",
    "row_hash",
]

HAS_ID = "source_record_id IS NOT NULL"
LACKS_ID = "source_record_id IS NULL"
HAS_ATTRIBUTE = "(" + " OR ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES) + ")"

# Staged columns from which the normalized values and hashes are derived.
MATCH_INPUTS = [
    "email",
    "phone",
    "full_name",
    "date_of_birth",
    "address_line_1",
    "postal_code",
]

# Sort order for a record key's versions. The last row is the current version.
VERSION_ORDER = ["source_updated_ts", "ingestion_ts", "row_hash", "file_id"]


def map_columns(
    raw_df: DataFrame, source: SourceSystem, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Map a source's raw columns to the canonical names, leaving all strings unparsed."""
    require_columns(raw_df, [*source.columns, *LOADER_COLUMNS], source.table)
    metadata_exprs = {
        "source_system": literal(source.name),
        **{name: name for name in LOADER_COLUMNS},
    }
    return raw_df.selectExpr(
        *(
            f"{metadata_exprs.get(name) or source.raw_text(name)} AS {name}"
            for name in STAGED_COLUMNS
        ),
        *extra_cols,
    )


def parse_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = (temporal.ISO_DATE,)
) -> DataFrame:
    """Parse string columns as dates. Values that match none of the formats become null."""
    parsed_cols = {
        name: F.expr(temporal.lenient_date(name, formats)) for name in columns
    }
    return df.withColumns(parsed_cols)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps without a time zone. Unparseable values become null."""
    return df.withColumns(
        {name: F.expr(temporal.lenient_timestamp(name)) for name in columns}
    )


def stage_source(
    raw_df: DataFrame, source: SourceSystem, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert a source's rows to the canonical schema and append the ``extra_cols`` expressions."""
    parsed_df = parse_dates(
        map_columns(raw_df, source, extra_cols), ["date_of_birth"], source.date_formats
    )
    return parse_timestamps(parsed_df, ["source_updated_ts"])


def union_sources(raw_tables: RawTables, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Stage and union all sources, keeping duplicate rows and null ids."""
    return union_by_name(
        stage_source(raw_df, source, extra_cols) for source, raw_df in raw_tables
    )


def normalize_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Add ``email_norm``: the email lower-cased and trimmed."""
    return df.selectExpr("*", f"{cleaning.folded(column)} AS email_norm")


def normalize_phones(df: DataFrame, column: str = "phone") -> DataFrame:
    """Add ``phone_norm``: the last ten digits of the phone number."""
    return df.selectExpr("*", f"{cleaning.phone_digits(column)} AS phone_norm")


def normalize_names(df: DataFrame, column: str = "full_name") -> DataFrame:
    """Add ``name_norm``: the case-normalized name without punctuation or non-ASCII letters."""
    return df.selectExpr("*", f"{cleaning.plain_name(column)} AS name_norm")


def add_column_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_hash`` for each column: a fixed-width hash of its raw value."""
    return df.selectExpr(
        "*", *(f"{identifiers.value_hash(c)} AS {c}_hash" for c in columns)
    )


def add_composite_hashes(
    df: DataFrame, hashes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one hash per list of columns, treating nulls as empty strings."""
    hash_exprs = (
        f"{identifiers.null_safe_hash(columns)} AS {name}"
        for name, columns in hashes.items()
    )
    return df.selectExpr("*", *hash_exprs)


def add_match_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one blocking key per list of columns. The key is null if any input is null."""
    key_exprs = (
        f"{identifiers.null_propagating_hash(columns)} AS {name}"
        for name, columns in keys.items()
    )
    return df.selectExpr("*", *key_exprs)


def add_qualified_record_id(
    df: DataFrame, output_col: str = "qualified_id"
) -> DataFrame:
    """Add the record key as a single string that is unique across source systems."""
    return df.selectExpr("*", f"{identifiers.node_id()} AS {output_col}")


def normalized_records(staged: DataFrame) -> DataFrame:
    """Prepare staged rows for matching by adding normalized values and hashes.

    The hashes use the raw values, so exact matching is sensitive to case and formatting.
    """
    normalized = normalize_names(normalize_phones(normalize_emails(staged)))
    return add_composite_hashes(
        add_column_hashes(normalized, ["email", "phone"]),
        {
            "name_dob_hash": ["full_name", "date_of_birth"],
            "address_hash": ["address_line_1", "postal_code"],
        },
    )


def get_record_keys(records: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct record keys with a non-null id."""
    return records.where(HAS_ID).selectExpr(*scope_cols, *RECORD_KEY).distinct()


def explode_run_times(df: DataFrame) -> DataFrame:
    """Explode ``run_times`` into one row per ``run_ts``."""
    return df.selectExpr("*", "explode(run_times) AS run_ts").drop(*RUNS)


def latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest row per key with a non-null id, without filling nulls from older rows."""
    return get_last_per_group(records.where(HAS_ID), RECORD_KEY, VERSION_ORDER)


def find_superseding_versions(
    batch: DataFrame, current_records: DataFrame, old_value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the batch rows that become current, dropping replays and late-arriving older versions.

    ``current_records`` only needs to contain the batch's keys. The ``old_value_cols`` of the
    replaced rows are added as ``old_<column>``.
    """
    version_expr = f"struct({', '.join(VERSION_ORDER)})"
    stored_versions = current_records.selectExpr(
        *RECORD_KEY,
        f"{version_expr} AS stored_version",
        *(f"{name} AS old_{name}" for name in old_value_cols),
    )
    return (
        latest_versions(batch)
        .join(stored_versions, RECORD_KEY, "left")
        .where(f"stored_version IS NULL OR {version_expr} > stored_version")
        .drop("stored_version")
    )


def recover_dates(mapped_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Return each raw birth date string with its parsed date and the first matching format."""
    parse_exprs = {
        f"as_format_{index}": temporal.parse_date_strict(
            "trim(date_of_birth)", date_format
        )
        for index, date_format in enumerate(formats)
    }
    format_cases = {
        f"{name} IS NOT NULL": literal(date_format)
        for name, date_format in zip(parse_exprs, formats, strict=True)
    }
    return mapped_df.selectExpr(
        *RECORD_KEY,
        "date_of_birth AS raw_text",
        *(f"{sql} AS {name}" for name, sql in parse_exprs.items()),
    ).selectExpr(
        *RECORD_KEY,
        "raw_text",
        f"coalesce({', '.join(parse_exprs)}) AS date_of_birth",
        f"{case_when(format_cases)} AS matched_format",
    )
