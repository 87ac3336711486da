"""Raw data profiling: column statistics, formats, JSON fields, quality checks and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.functions import lines
from kinfold.functions.cleaning import character_pattern, is_full_phone
from kinfold.functions.sql import literal, quote_identifier, map_column_values
from kinfold.model import RECORD_KEY
from kinfold.operators import staging
from kinfold.operators.joins import aggregate, lookup_join, union_by_name, with_share
from kinfold.scratch import checkpoint_iteration, materialize
from kinfold.sources.inputs import RawTables
from kinfold.sources.systems import SourceSystem

IS_UNUSABLE = f"({staging.LACKS_ID} OR NOT {staging.HAS_ATTRIBUTE})"

# Row-level data quality checks, as (failure condition, offending value) SQL expressions.
_QUALITY_CHECKS = {
    "MISSING_ID": (staging.LACKS_ID, "NULL"),
    "NO_ATTRIBUTES": (f"NOT {staging.HAS_ATTRIBUTE}", "NULL"),
    "BAD_BIRTH_DATE": (
        "birth_text IS NOT NULL AND date_of_birth IS NULL",
        "birth_text",
    ),
    "BAD_UPDATE_TIME": (
        "update_text IS NOT NULL AND source_updated_ts IS NULL",
        "update_text",
    ),
    "SHORT_PHONE": (f"NOT {is_full_phone('phone_norm')}", "phone"),
    "BLANK_EMAIL": ("email_norm = ''", "email"),
}

# Maps the first character of a value in a JSON shape to its type.
_JSON_TYPES = {"{": "object", "[": "array", "": "string", "0": "number"}
_JSON_TYPES |= dict.fromkeys("tf", "boolean")


def _unpivot_columns(
    df: DataFrame, system: str, columns: Sequence[str], name_column: str
) -> DataFrame:
    """Unpivot string columns into rows holding the column name and its ``value``."""
    stack_args = ", ".join(
        f"{literal(column)}, {quote_identifier(column)}" for column in columns
    )
    return df.selectExpr(
        f"{literal(system)} AS source_system",
        f"stack({len(columns)}, {stack_args}) AS ({name_column}, value)",
    )


def profile_columns(raw_tables: RawTables) -> DataFrame:
    """Compute completeness, cardinality and the most frequent value of each raw source column."""
    group_columns = ["source_system", "column_name"]
    unpivoted = union_by_name(
        _unpivot_columns(raw, s.name, list(s.columns), "column_name")
        for s, raw in raw_tables
    )
    frequencies = aggregate(unpivoted, [*group_columns, "value"], "count(*) AS n")
    mode_expr = "(min(struct(-n AS minus_n, value)) FILTER (WHERE value IS NOT NULL))"
    return aggregate(
        frequencies,
        group_columns,
        "sum(n) AS row_count",
        "sum(if(value IS NULL, n, 0)) AS null_count",
        "sum(if(trim(value) = '', n, 0)) AS blank_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
        f"{mode_expr}.value AS top_value",
        f"-{mode_expr}.minus_n AS top_count",
    )


def profile_value_patterns(raw_tables: RawTables, fields: Sequence[str]) -> DataFrame:
    """Profile the character patterns of the given canonical fields in each source."""
    unpivoted = union_by_name(
        _unpivot_columns(
            staging.map_columns(raw, source), source.name, fields, "field_name"
        )
        for source, raw in raw_tables
    )
    group_columns = ["source_system", "field_name"]
    patterns = aggregate(
        unpivoted.where("value IS NOT NULL"),
        [*group_columns, f"{character_pattern('value')} AS value_pattern"],
        "count(*) AS row_count",
        "min(value) AS example_value",
    )
    pattern_shares = with_share(patterns, "row_count", "row_share", of=group_columns)
    return pattern_shares.selectExpr("* EXCEPT (example_value)", "example_value")


def _extract_shape_fields(shapes: DataFrame) -> DataFrame:
    """Flatten each ``(shape_id, shape)`` into distinct paths and types, to any nesting depth.

    The root object has a null path.
    """
    entries = "map_entries(from_json(shape, 'map<string, string>'))"
    # Keep the last occurrence of a duplicate key, which is the first in the reversed array.
    members = f"""transform(array(reverse({entries})), own -> filter(
        own, (member, place) -> array_position(own.key, member.key) = place + 1))[0]"""
    elements = "array_distinct(from_json(shape, 'array<string>'))"
    children = f"""CASE json_type
        WHEN 'object' THEN transform(
            {members}, m -> struct(concat_ws('.', field_path, m.key) AS path, m.value AS shape))
        ELSE transform({elements}, e -> struct(concat(field_path, '[]') AS path, e AS shape))
    END"""
    json_type = map_column_values("left(child.shape, 1)", _JSON_TYPES, "null")
    containers = shapes.selectExpr(
        "*", "string(NULL) AS field_path", "'object' AS json_type"
    )
    levels = [containers]
    while not containers.isEmpty():
        level = containers.selectExpr(
            "shape_id", f"explode({children}) AS child"
        ).selectExpr(
            "shape_id",
            "child.shape",
            "child.path AS field_path",
            f"{json_type} AS json_type",
        )
        levels.append(checkpoint_iteration(level, len(levels)))
        containers = levels[-1].where("json_type IN ('object', 'array')")
    return union_by_name(levels).drop("shape").distinct()


def profile_json_fields(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the lines and files containing each JSON path and type, per source.

    Lines are first reduced to a small set of distinct shapes, and only those are flattened.
    """
    json_files = manifest.where("file_format = 'JSON'").selectExpr(
        "file_id", "source_system"
    )
    valid_lines = lookup_join(raw_lines, json_files, ["file_id"]).where(
        lines.is_json_object("line_text")
    )
    shape_expr = f"{lines.json_shape('line_text')} AS shape"
    shape_counts = aggregate(
        valid_lines, ["source_system", "file_id", shape_expr], "count(*) AS lines"
    )
    shape_counts = materialize(
        shape_counts.selectExpr("*", "sha2(shape, 256) AS shape_id")
    )
    fields = _extract_shape_fields(
        materialize(shape_counts.select("shape_id", "shape").distinct())
    )
    field_counts = materialize(
        aggregate(
            lookup_join(shape_counts, fields, ["shape_id"]),
            ["source_system", "field_path", "json_type"],
            "sum(lines) AS line_count",
            "count(DISTINCT file_id) AS file_count",
        )
    )
    source_totals = field_counts.where("field_path IS NULL").selectExpr(
        "source_system", "line_count AS lines"
    )
    return lookup_join(
        field_counts.where("field_path IS NOT NULL"), source_totals, ["source_system"]
    ).selectExpr(*field_counts.columns, "line_count / lines AS line_share")


def prepare_rows_for_validation(raw: DataFrame, source: SourceSystem) -> DataFrame:
    """Normalise a source's rows, keeping ``raw_row`` and the raw birth date and update time."""
    raw_exprs = [
        "struct(*) AS raw_row",
        f"{source.raw_text('date_of_birth')} AS birth_text",
        f"{source.raw_text('source_updated_ts')} AS update_text",
    ]
    return staging.normalized_records(staging.stage_source(raw, source, raw_exprs))


def problem_list_sql() -> str:
    """Return SQL for the ``(problem, raw_value)`` array of a ``prepare_rows_for_validation`` row."""
    problems = (
        f"if({condition}, struct({literal(name)} AS problem, string({raw_value}) AS raw_value), NULL)"
        for name, (condition, raw_value) in _QUALITY_CHECKS.items()
    )
    return f"array_compact(array({', '.join(problems)}))"


def find_record_problems(prepared_rows: DataFrame) -> DataFrame:
    """Return one row per record and failed check, flagging records quarantined from mastering."""
    return prepared_rows.selectExpr(
        *RECORD_KEY,
        "file_id",
        "row_hash",
        f"inline({problem_list_sql()})",
        f"{IS_UNUSABLE} AS is_quarantined",
    )


def find_late_arrivals(staged: DataFrame) -> DataFrame:
    """Find rows ingested after a newer version of the same key.

    The latest version before each load is computed in two steps, across days and within a day.
    This limits each window partition to one key's days or its load times on a single day.
    """
    output_columns = [*RECORD_KEY, "file_id", "ingestion_ts", "source_updated_ts"]
    rows_with_id = staged.where(staging.HAS_ID).selectExpr(*output_columns, "row_hash")
    rows = materialize(rows_with_id).where("source_updated_ts IS NOT NULL")
    load_key = [*RECORD_KEY, "ingestion_ts"]
    day_key = [*RECORD_KEY, "day"]
    loads = aggregate(
        rows, load_key, "date(ingestion_ts) AS day", "max(source_updated_ts) AS newest"
    )

    def preceding_max_sql(partition_by: Sequence[str], order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"max(newest) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"

    days = aggregate(loads, day_key, "max(newest) AS newest")
    days = days.selectExpr(
        *day_key, f"{preceding_max_sql(RECORD_KEY, 'day')} AS before_today"
    )
    loads = loads.selectExpr(
        "*", f"{preceding_max_sql(day_key, 'ingestion_ts')} AS earlier_today"
    )
    high_watermarks = loads.join(days, day_key).selectExpr(
        *load_key, "greatest(before_today, earlier_today) AS newest_known_ts"
    )
    late_rows = lookup_join(rows, high_watermarks, load_key).where(
        "newest_known_ts > source_updated_ts"
    )
    first_loads = aggregate(
        rows, [*RECORD_KEY, "row_hash"], "min(ingestion_ts) AS first_sent_ts"
    )
    return lookup_join(late_rows, first_loads, [*RECORD_KEY, "row_hash"]).selectExpr(
        *output_columns, "newest_known_ts", "first_sent_ts < ingestion_ts AS is_resend"
    )
