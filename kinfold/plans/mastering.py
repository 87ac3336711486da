"""Mastering jobs that build the identity, crosswalk, lineage, golden and audit tables."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.functions.sql import literal
from kinfold.model import EMAIL_EXACT, RECORD_KEY
from kinfold.operators import (
    audit,
    blocking,
    entities,
    identity,
    ingestion,
    reconciliation,
    staging,
    survivorship,
)
from kinfold.operators.joins import aggregate, union_by_name
from kinfold.plans.build import Build
from kinfold.plans.schedule import YEAR_END
from kinfold.scratch import materialize
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import read_raw, read_table
from kinfold.sources.systems import SUPPORT
from kinfold.sources.warehouse import Change, Marks, Warehouse, publish_view

_LOG = logging.getLogger(__name__)

# Maps each mart table to the Build layer it stores.
MARTS = {
    tables.IDENTITY: "identity",
    tables.CROSSWALK: "crosswalk",
    tables.LINEAGE: "lineage",
    tables.GOLDEN: "golden",
    tables.SUSPECT_QUEUE: "suspect_queue",
}

# Maps each intermediate view to the Build layer it exposes.
VIEWS = {
    "intermediate.records": "records",
    "intermediate.match_candidates": "candidates",
    "intermediate.match_scores": "scores",
    "intermediate.match_decisions": "decisions",
    "intermediate.entity_assignments": "assignments",
}

# Emails used by more record keys than this are treated as placeholders or shared mailboxes.
MAX_EMAIL_HOLDERS = 20


def stage_customers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map raw rows to the canonical customer schema and union the sources.

    Publishes each source as the view ``staging_<source>`` and the union as ``staging_customers``.
    """
    staged_dfs = (
        publish_view(
            staging.stage_source(raw, source), f"staging.{source.name.lower()}"
        )
        for source, raw in read_raw(spark, input_dir, settings.sources)
    )
    return publish_view(union_by_name(staged_dfs), "staging.customers")


def normalize_customers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish staged rows with normalized columns and fingerprints as ``intermediate_records``."""
    return publish_view(
        Build.read(spark, input_dir, settings).records, "intermediate.records"
    )


def publish_marts(
    build: Build,
    warehouse: Warehouse,
    marks: Marks | None = None,
    extra_changes: Mapping[str, Change] | None = None,
) -> None:
    """Overwrite all marts together with any ``extra_changes``, and report golden id collisions."""
    build.prepare("judged", "suspect_queue")
    marts = {table: getattr(build, layer) for table, layer in MARTS.items()}
    id_collisions = entities.shared_golden_ids(build.judged.where("is_shared"))
    warehouse.publish(
        {**marts, tables.SHARED_IDS: id_collisions, **(extra_changes or {})}, marks
    )
    if not warehouse.read(tables.SHARED_IDS).isEmpty():
        _LOG.warning("Different entities share golden ids; see %s", tables.SHARED_IDS)


def publish_audits(
    build: Build, warehouse: Warehouse, marks: Marks | None = None
) -> None:
    """Rebuild the reconciliation and row count tables from the raw rows and the stored marts."""
    identity_df, crosswalk_df, golden_df = map(
        warehouse.read, (tables.IDENTITY, tables.CROSSWALK, tables.GOLDEN)
    )
    comparison_columns = [
        "email",
        "phone",
        "phone_norm",
        "full_name",
        "name_norm",
        "date_of_birth",
    ]
    records = materialize(build.records.select(*RECORD_KEY, *comparison_columns))
    issues = reconciliation.reconciliation(
        records, identity_df, crosswalk_df, golden_df, build.run_ts
    )
    row_counts = audit.run_audit(
        records, identity_df, golden_df, build.settings, build.run_ts
    )
    warehouse.publish(
        {tables.RECONCILIATION: issues, tables.RUN_AUDIT: row_counts}, marks
    )


def master_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one golden record per customer from the raw customer tables.

    Overwrites every mart and audit table, and returns the stored golden table.
    """
    warehouse = Warehouse(spark, output_dir)
    build = Build(
        stage_customers(spark, input_dir, settings), settings, run_ts, eager=False
    )
    build.prepare("judged", "suspect_queue", "decisions")
    for view, layer in VIEWS.items():
        publish_view(getattr(build, layer), view)
    publish_marts(build, warehouse)
    publish_audits(build, warehouse)
    return warehouse.read(tables.GOLDEN)


def assign_entities(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster auto-matched record keys into entities, each with a deterministic golden id."""
    return Build.read(spark, input_dir, settings).assignments


def customer_identity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the identity table, which maps every source row to its golden id."""
    members = Build.read(spark, input_dir, settings).members
    return Warehouse(spark, output_dir).replace(
        tables.IDENTITY, identity.identity(members, run_ts)
    )


def customer_crosswalk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the crosswalk, a bidirectional lookup between source keys and golden ids."""
    crosswalk_df = identity.crosswalk(
        Build.read(spark, input_dir, settings).members, run_ts
    )
    return Warehouse(spark, output_dir).replace(tables.CROSSWALK, crosswalk_df)


def attribute_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every candidate value for each golden attribute, with its source and survivor flag."""
    build = Build.read(spark, input_dir, settings, run_ts)
    return Warehouse(spark, output_dir).replace(tables.LINEAGE, build.lineage)


def suspect_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish suspect matches as open items in the manual review queue."""
    build = Build.read(spark, input_dir, settings, run_ts)
    return Warehouse(spark, output_dir).replace(
        tables.SUSPECT_QUEUE, build.suspect_queue
    )


def master_normalized(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
    max_keys_per_email: int = MAX_EMAIL_HOLDERS,
) -> DataFrame:
    """Master the latest records by normalized email, ignoring blank and high-frequency emails.

    Overwrites the golden and crosswalk tables.
    """
    current_records = materialize(
        staging.latest_versions(Build.read(spark, input_dir, settings).staged)
    )
    email_rule = blocking.NORMALIZED_RULES[EMAIL_EXACT]
    members = materialize(
        entities.with_entities_by_value(
            staging.normalize_emails(current_records),
            email_rule,
            settings,
            max_keys_per_email,
        )
    )
    survivors_df = survivorship.survivors(
        members, settings, figures=["count(*) AS key_count"]
    )
    golden_values = survivorship.golden_values(survivors_df)
    return publish_golden(Warehouse(spark, output_dir), golden_values, members, run_ts)


def publish_golden(
    warehouse: Warehouse, values: DataFrame, assignments: DataFrame, run_ts: datetime
) -> DataFrame:
    """Overwrite the golden and crosswalk tables together and return the stored golden ``values``."""
    warehouse.publish(
        {
            tables.GOLDEN: survivorship.build_golden_records(values, run_ts),
            tables.CROSSWALK: identity.crosswalk(assignments, run_ts),
        }
    )
    return warehouse.read(tables.GOLDEN).selectExpr(*values.columns)


def onboard_source(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Master landed support contacts as a new source whose verified emails have top priority.

    Writes the flattened contacts and quarantines lines that can't be parsed as contacts.
    """
    landing_lines, manifest = (
        read_table(spark, input_dir, t) for t in ("landing_lines", "file_manifest")
    )
    parsed = materialize(
        ingestion.parse_support_contacts(landing_lines, manifest, run_ts)
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish(
        {
            tables.raw(SUPPORT): ingestion.raw_rows(parsed, SUPPORT),
            tables.BAD_CONTACTS: ingestion.bad_lines(parsed),
        }
    )
    contacts = (SUPPORT, warehouse.read(tables.raw(SUPPORT)))
    staged = staging.union_sources(
        [*read_raw(spark, input_dir, settings.sources), contacts]
    )
    build = Build(staged, settings.with_source(SUPPORT, first_for=("email",)), run_ts)
    key_counts = aggregate(
        build.contenders.selectExpr(*identity.LINK_KEY).distinct(),
        ["golden_id"],
        "count(*) AS key_count",
        f"count_if(source_system = {literal(SUPPORT.name)}) AS support_keys",
    )
    survivors_df = survivorship.survivors(build.contenders, build.settings)
    return survivorship.golden_values(survivors_df).join(key_counts, "golden_id")
