"""Survivorship: select each entity's golden values and record their lineage.

The common input is ``members``: staged rows with a ``golden_id``. Survivors are selected with
``min`` over sortable structs instead of a window rank, so large entities are partially aggregated
before the shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from kinfold.functions.sql import literal, map_column_values
from kinfold.functions.temporal import recency_sort_key
from kinfold.model import (
    ADDRESS_ATTRIBUTES,
    ATTRIBUTES,
    RECORD_KEY,
    MOST_FREQUENT,
    MOST_RECENT,
    NAME_ATTRIBUTES,
    PRIORITY_THEN_RECENCY,
)
from kinfold.operators.joins import (
    aggregate,
    get_first_per_group,
    get_last_per_group,
    lookup_join,
    apply_per_group,
)
from kinfold.settings import Settings

# Provenance columns for the golden values. If the name attributes come from different source
# systems, the one that sorts last is reported.
_NAME_SOURCES = ", ".join(f"best_{name}.rank.source_system" for name in NAME_ATTRIBUTES)
_PROVENANCE = {
    "email_source_system": "best_email.rank.source_system",
    "phone_source_system": "best_phone.rank.source_system",
    "name_source_system": f"greatest({_NAME_SOURCES})",
    "address_source_system": "best_address_line_1.rank.source_system",
}

GOLDEN_VALUES = [
    *NAME_ATTRIBUTES,
    "email",
    "email_source_system",
    "phone",
    "phone_source_system",
    "date_of_birth",
    *ADDRESS_ATTRIBUTES,
    "name_source_system",
    "address_source_system",
]

# Grouping key for candidate values: one value survives per entity and attribute.
ENTITY_ATTRIBUTE_KEY = ["golden_id", "attribute_name"]

# A value's support is the number of distinct record keys that have it.
_SUPPORT = f"count(DISTINCT {', '.join(RECORD_KEY)}) AS support"

_UNRANKED = 2**31 - 1


def _priority_sql(settings: Settings, attribute: str) -> str:
    return (
        f"int({map_column_values('source_system', settings.priorities_for(attribute))})"
    )


def _rank(priority: str, settings: Settings, newest_wins: bool = False) -> str:
    """Return a SQL sort key that orders rows best first: priority, recency, record id, system."""
    age = recency_sort_key("source_updated_ts", settings.undated_first)
    sort_keys = [
        f"ifnull({priority}, {_UNRANKED})",
        f"{age} AS age",
        *reversed(RECORD_KEY),
    ]
    return f"struct({', '.join([age, *sort_keys] if newest_wins else sort_keys)})"


def survivor_rank_sql(settings: Settings) -> str:
    """Return a SQL struct that sorts ``build_attribute_candidates`` rows best first."""
    return f"struct({_rank('source_priority', settings)} AS rank, attribute_value)"


def survivors(
    members: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    figures: Sequence[str] = (),
) -> DataFrame:
    """Return one row per entity with each survivor's ``rank`` and ``value`` as ``best_<attribute>``.

    Each attribute uses its configured survivorship rule. If ``members`` has a ``row_id``, each
    survivor includes it. ``figures`` are additional aggregate expressions. The most-frequent rule
    scans ``members`` twice.
    """
    rules = {
        name: settings.rule_for(name) for name in ATTRIBUTES if name in members.columns
    }
    ranks = {
        name: _rank(
            _priority_sql(settings, name), settings, newest_wins=rule == MOST_RECENT
        )
        for name, rule in rules.items()
    }
    candidate_filters = {name: f"{name} IS NOT NULL" for name in rules}
    if frequency_attributes := [
        name for name, rule in rules.items() if rule == MOST_FREQUENT
    ]:
        most_frequent = _get_most_frequent_values(
            members, frequency_attributes, settings, scope
        )
        members = lookup_join(members, most_frequent, [*scope, "golden_id"], "left")
        candidate_filters |= {
            name: f"string({name}) = commonest_{name}" for name in frequency_attributes
        }

    # Attributes with the same rank expression share a column, so it is computed once per row.
    rank_columns = {rank: f"{name}_rank" for name, rank in ranks.items()}
    ranked = members.selectExpr(
        "*", *(f"{rank} AS {name}" for rank, name in rank_columns.items())
    )
    row_id = ", row_id" if "row_id" in members.columns else ""
    survivor_exprs = (
        f"min(struct({rank_columns[rank]} AS rank, {name} AS value{row_id}))"
        f" FILTER (WHERE {candidate_filters[name]}) AS best_{name}"
        for name, rank in ranks.items()
    )
    # An entity's results are similar across scopes, so keeping them adjacent improves compression.
    return aggregate(ranked, ["golden_id", *scope], *survivor_exprs, *figures)


def _get_most_frequent_values(
    members: DataFrame,
    attributes: Sequence[str],
    settings: Settings,
    scope: Sequence[str],
) -> DataFrame:
    """Return each entity's most frequent value by record key count, as ``commonest_<attribute>``."""
    value_counts = aggregate(
        build_attribute_candidates(
            members, settings, attributes, extra={name: name for name in scope}
        ),
        [*scope, *ENTITY_ATTRIBUTE_KEY, "attribute_value"],
        f"min({survivor_rank_sql(settings)}) AS best",
        _SUPPORT,
    )
    most_frequent_exprs = (
        f"(min(struct(-support, best)) FILTER (WHERE attribute_name = '{name.upper()}'))"
        f".best.attribute_value AS commonest_{name}"
        for name in attributes
    )
    return aggregate(value_counts, [*scope, "golden_id"], *most_frequent_exprs)


def _applied_rule_sql(settings: Settings) -> str:
    rules = {name.upper(): rule for name, rule in settings.survivorship_rules.items()}
    return f"{map_column_values('attribute_name', rules, PRIORITY_THEN_RECENCY)} AS survivorship_rule"


def golden_values(survivors_df: DataFrame) -> DataFrame:
    """Flatten ``survivors`` into attribute and source columns, dropping all-null entities."""
    passthrough_columns = [
        name
        for name in survivors_df.columns
        if name != "golden_id" and not name.startswith("best_")
    ]
    value_exprs = (
        f"{_PROVENANCE.get(name, f'best_{name}.value')} AS {name}"
        for name in GOLDEN_VALUES
    )
    has_value = " OR ".join(f"best_{name} IS NOT NULL" for name in ATTRIBUTES)
    return survivors_df.where(has_value).selectExpr(
        "golden_id", *value_exprs, *passthrough_columns
    )


def build_golden_records(values: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the golden table by adding status, version and audit timestamps to ``golden_values``.

    An existing ``created_ts`` is preserved.
    """
    created_ts_expr = "created_ts" if "created_ts" in values.columns else "NULL"
    audit_columns = {
        "customer_status": "'ACTIVE'",
        "golden_version": "1",
        "record_status": "'ACTIVE'",
        "created_ts": f"ifnull({created_ts_expr}, {literal(run_ts)})",
        "updated_ts": literal(run_ts),
    }
    audit_exprs = (f"{sql} AS {name}" for name, sql in audit_columns.items())
    return values.selectExpr(
        *(name for name in values.columns if name not in audit_columns), *audit_exprs
    )


def build_attribute_candidates(
    members: DataFrame,
    settings: Settings,
    attributes: Sequence[str] = ATTRIBUTES,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot ``members`` to one row per non-null attribute, with its string value and priority.

    ``extra`` maps additional column names to SQL templates, where ``{attribute}`` is replaced by
    the attribute name.
    """
    extra = extra or {}
    stack_args = []
    for name in attributes:
        stack_args += [
            literal(name.upper()),
            f"string({name})",
            _priority_sql(settings, name),
        ]
        stack_args += [sql.format(attribute=name) for sql in extra.values()]
    aliases = ", ".join(
        ["attribute_name", "attribute_value", "source_priority", *extra]
    )
    unpivot_expr = f"stack({len(attributes)}, {', '.join(stack_args)}) AS ({aliases})"
    candidates = members.selectExpr(
        "golden_id", *RECORD_KEY, "source_updated_ts", unpivot_expr
    )
    return candidates.where("attribute_value IS NOT NULL")


def flag_surviving_members(
    members: DataFrame, settings: Settings, figures: Sequence[str] = ()
) -> DataFrame:
    """Add ``<attribute>_wins`` flags and the per-entity aggregates in ``figures``, in one shuffle.

    One row per entity also carries its ``survivors`` in the ``winners`` struct. ``members`` needs a
    materialized ``row_id`` to distinguish duplicate rows. Spark reuses the exchange between the
    aggregation and the join only if the survivor aggregates or ``figures`` reference every column.
    """
    entity_keys = ["golden_id"]
    best_columns = [f"best_{name}" for name in ATTRIBUTES]
    flag_exprs = [f"row_id = best_{name}.row_id AS {name}_wins" for name in ATTRIBUTES]
    flag_exprs.append(
        f"if(row_id = first_row, struct({', '.join(best_columns)}), NULL) AS winners"
    )

    def add_flags(df: DataFrame, is_skewed: bool = False) -> DataFrame:
        survivors_df = survivors(
            df, settings, figures=["min(row_id) AS first_row", *figures]
        )
        joined = (
            lookup_join(df, survivors_df, entity_keys)
            if is_skewed
            else survivors_df.hint("merge").join(df, entity_keys)
        )
        return joined.selectExpr("*", *flag_exprs).drop("first_row", *best_columns)

    return apply_per_group(
        members, entity_keys, add_flags, lambda df: add_flags(df, is_skewed=True)
    )


def attribute_lineage(
    flagged_members: DataFrame, settings: Settings, run_ts: datetime
) -> DataFrame:
    """Return all candidate values, with ``is_survivor`` set on exactly one per entity and attribute.

    ``flag_surviving_members`` flags rows before they are unpivoted, so the lineage, with up to 11
    times as many rows, needs no shuffle.
    """
    is_survivor = {"is_survivor": "{attribute}_wins"}
    return build_attribute_candidates(
        flagged_members, settings, extra=is_survivor
    ).selectExpr(
        *ENTITY_ATTRIBUTE_KEY,
        "attribute_value",
        "md5(attribute_value) AS attribute_hash",
        *RECORD_KEY,
        "source_updated_ts",
        "source_priority",
        _applied_rule_sql(settings),
        f"{literal(settings.survivorship_version)} AS survivorship_rule_version",
        "is_survivor",
        "true AS is_current",
        *(f"{literal(run_ts)} AS {name}" for name in ("created_ts", "updated_ts")),
    )


def select_surviving_attributes(members: DataFrame, settings: Settings) -> DataFrame:
    """Return the surviving value, its record key and the applied rule per entity and attribute."""
    stack_args = []
    for name in ATTRIBUTES:
        record_key_fields = (f"best_{name}.rank.{column}" for column in RECORD_KEY)
        stack_args += [
            literal(name.upper()),
            f"string(best_{name}.value)",
            *record_key_fields,
        ]
    aliases = ", ".join(["attribute_name", "attribute_value", *RECORD_KEY])
    unpivot_expr = f"stack({len(ATTRIBUTES)}, {', '.join(stack_args)}) AS ({aliases})"
    unpivoted = survivors(members, settings).selectExpr("golden_id", unpivot_expr)
    return unpivoted.where("attribute_value IS NOT NULL").selectExpr(
        "*", _applied_rule_sql(settings)
    )


def select_surviving_addresses(members: DataFrame, settings: Settings) -> DataFrame:
    """Select each entity's full address from its top-ranked row with a non-blank street line."""
    output_columns = [
        "golden_id",
        *RECORD_KEY,
        "source_updated_ts",
        *ADDRESS_ATTRIBUTES,
    ]
    ingestion_order = ["ingestion_ts", "row_hash", "file_id"]
    addresses = members.where("trim(address_line_1) != ''").selectExpr(
        *output_columns, *ingestion_order
    )
    versions = get_last_per_group(
        addresses, ["golden_id", *RECORD_KEY, "source_updated_ts"], ingestion_order
    )
    rank = _rank(_priority_sql(settings, "address_line_1"), settings)
    return get_first_per_group(
        versions.selectExpr(*output_columns), ["golden_id"], [rank]
    )


def find_attribute_conflicts(members: DataFrame, settings: Settings) -> DataFrame:
    """Return the survivor and best-supported alternative for attributes with conflicting values.

    Only conflicting values are unpivoted. Scans ``members`` several times.
    """
    return apply_per_group(
        members, ["golden_id"], lambda df: _summarize_conflicts(df, settings)
    )


def _summarize_conflicts(members: DataFrame, settings: Settings) -> DataFrame:
    conflict_exprs = [
        f"min({name}) < max({name}) AS {name}_is_disputed" for name in ATTRIBUTES
    ]
    survivors_df = survivors(members, settings, figures=conflict_exprs).selectExpr(
        "golden_id",
        *(
            f"if({a}_is_disputed, string(best_{a}.value), NULL) AS {a}_survivor"
            for a in ATTRIBUTES
        ),
    )
    joined = lookup_join(
        members,
        survivors_df.dropna("all", subset=survivors_df.columns[1:]),
        ["golden_id"],
    )
    candidates = build_attribute_candidates(
        joined, settings, extra={"survivor": "{attribute}_survivor"}
    )
    value_counts = aggregate(
        candidates.where("survivor IS NOT NULL"),
        [
            *ENTITY_ATTRIBUTE_KEY,
            "attribute_value",
            "attribute_value = survivor AS survives",
        ],
        _SUPPORT,
    )
    survivor_expr = "max(struct(survives, attribute_value, support))"
    alternative_expr = "min(struct(survives, -support, attribute_value, support))"
    return aggregate(
        value_counts,
        ENTITY_ATTRIBUTE_KEY,
        "count(*) AS distinct_values",
        f"{survivor_expr}.attribute_value AS surviving_value",
        f"{survivor_expr}.support AS surviving_support",
        f"{alternative_expr}.attribute_value AS rival_value",
        f"{alternative_expr}.support AS rival_support",
    )


def compute_survivor_source_share(members: DataFrame, settings: Settings) -> DataFrame:
    """Count how often each source system supplies each attribute and how often its value survives.

    ``stale_wins`` counts survivors chosen over a newer, different value. Scans ``members`` twice.
    """
    joined = lookup_join(members, survivors(members, settings), ["golden_id"])
    age = recency_sort_key("source_updated_ts", settings.undated_first)
    null_ts_age = recency_sort_key(
        "CAST(NULL AS TIMESTAMP_NTZ)", settings.undated_first
    )
    candidates = build_attribute_candidates(
        joined,
        settings,
        extra={
            "winner": "best_{attribute}.rank.source_system",
            "is_overruled": "source_system != best_{attribute}.rank.source_system"
            " AND {attribute} != best_{attribute}.value AND source_updated_ts IS NOT NULL"
            f" AND {age} < nullif(best_{{attribute}}.rank.age, {null_ts_age})",
        },
    )
    contributing_systems_sql = ", ".join(
        f"if(bool_or(source_system = {literal(system)}), {literal(system)}, NULL)"
        for system in settings.systems
    )
    entity_attributes = aggregate(
        candidates,
        [*ENTITY_ATTRIBUTE_KEY, "winner"],
        f"array({contributing_systems_sql}) AS offering",
        "bool_or(is_overruled) AS is_stale",
    )
    contributions = entity_attributes.selectExpr(
        "*", "explode(offering) AS source_system"
    )
    return aggregate(
        contributions.where("source_system IS NOT NULL"),
        ["attribute_name", "source_system"],
        "count(*) AS offered",
        "count_if(source_system = winner) AS won",
        "count_if(source_system = winner) / count(*) AS win_rate",
        "count_if(source_system = winner AND is_stale) AS stale_wins",
    )
