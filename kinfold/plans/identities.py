"""Jobs that query and repair the crosswalk and migrate golden ids from a legacy hub."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.functions.sql import literal
from kinfold.model import RECORD_KEY
from kinfold.operators import identity, survivorship
from kinfold.operators.identity import IS_COMPLETE_LINK, LINK_KEY
from kinfold.operators.joins import aggregate, union_by_name
from kinfold.plans.build import Backfill, Build
from kinfold.plans.schedule import LAST_QUARTER, YEAR_END
from kinfold.scratch import materialize
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import read_table
from kinfold.sources.systems import ERP
from kinfold.sources.warehouse import Merge, Warehouse

ERP_NUMBER_DIGITS = 10


def crosswalk_lookup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each record key to the same customer's id in every other source system."""
    return identity.lookup_cross_system_ids(
        Build.read(spark, input_dir, settings).members, settings
    )


def orders_by_golden_customer(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate ERP orders per golden customer, grouping unmatched customers under a null golden id.

    Orders are pre-aggregated by account, so only one row per account is joined to the crosswalk.
    """
    account_id = "string(o_custkey)"
    accounts = aggregate(
        read_table(spark, input_dir, "orders"),
        ["o_custkey"],
        "count(*) AS orders",
        "sum(o_totalprice) AS price",
        "max(o_orderdate) AS order_ts",
    ).selectExpr(
        "*",
        f"{literal(ERP.name)} AS source_system",
        f"lpad({account_id}, greatest(length({account_id}), {ERP_NUMBER_DIGITS}), '0') AS source_record_id",
    )
    build = Build.read(spark, input_dir, settings)
    members = materialize(
        build.members.selectExpr(*LINK_KEY, "source_updated_ts", "full_name")
    )
    totals = aggregate(
        identity.add_golden_ids(accounts, members),
        ["golden_id"],
        "count(source_record_id) AS account_count",
        "sum(orders) AS order_count",
        "sum(price) AS total_price",
        "max(order_ts) AS last_order_ts",
    )
    enriched = totals.join(
        survivorship.survivors(members, settings), "golden_id", "left"
    )
    return enriched.selectExpr(
        "golden_id", "best_full_name.value AS full_name", *totals.columns[1:]
    )


def repair_crosswalk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
) -> DataFrame:
    """Reconcile a copy of the legacy crosswalk with its identity table and return every link.

    The first run creates the copy and quarantines rows with a null in their link key. Later runs
    upsert only the links that have changed.
    """
    legacy_identity = read_table(spark, input_dir, "legacy_identity")
    legacy_crosswalk = read_table(spark, input_dir, "legacy_crosswalk")
    warehouse = Warehouse(spark, output_dir)
    target_exists = warehouse.has(tables.REPAIRED_CROSSWALK)
    crosswalk = (
        warehouse.read(tables.REPAIRED_CROSSWALK) if target_exists else legacy_crosswalk
    )
    links = materialize(
        identity.compute_crosswalk_repairs(legacy_identity, crosswalk, run_ts)
    )
    upserts = links.where("change_type != 'KEPT'") if target_exists else links
    invalid_links = union_by_name(
        df.where(f"NOT {IS_COMPLETE_LINK}").selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in {
            "legacy_identity": legacy_identity,
            "legacy_crosswalk": legacy_crosswalk,
        }.items()
    )
    warehouse.publish(
        {
            tables.REPAIRED_CROSSWALK: Merge(upserts.drop("change_type"), LINK_KEY),
            tables.BROKEN_LINKS: invalid_links,
        }
    )
    return links.selectExpr(*LINK_KEY, "is_current", "change_type")


def stable_golden_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Preserve golden ids and first-seen timestamps across rebuilds as entities merge and split.

    The first run starts from the legacy identity table. Later runs start from the previous output.
    """
    warehouse = Warehouse(spark, output_dir)
    _update_stable_ids(warehouse, input_dir, run_ts, settings)
    stable_identity = warehouse.read(tables.STABLE_IDENTITY)
    return stable_identity.selectExpr(
        *RECORD_KEY, "entity_key", "kept_id", "golden_id", "first_seen_ts"
    )


def golden_id_redirects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update ids as in ``stable_golden_ids`` and return the mapping from previous to current ids.

    Consumers can resolve a retired id to its active successor, regardless of how many runs ago
    it was retired.
    """
    warehouse = Warehouse(spark, output_dir)
    _update_stable_ids(warehouse, input_dir, run_ts, settings)
    return warehouse.read(tables.ID_REDIRECTS)


def _update_stable_ids(
    warehouse: Warehouse, input_dir: str, run_ts: datetime, settings: Settings
) -> None:
    """Overwrite the stable identity and redirect tables together."""
    if warehouse.has(tables.STABLE_IDENTITY):
        previous_identity = warehouse.read(tables.STABLE_IDENTITY)
    else:
        previous_identity = read_table(warehouse.spark, input_dir, "legacy_identity")
    members = Build.read(warehouse.spark, input_dir, settings).members
    stable_identity = materialize(
        identity.assign_stable_golden_ids(previous_identity, members, run_ts)
    )
    new_redirects = materialize(
        identity.id_redirects(previous_identity, stable_identity)
    )
    existing_redirects = warehouse.read(tables.ID_REDIRECTS, like=new_redirects)
    redirects = identity.accumulate_redirects(existing_redirects, new_redirects)
    warehouse.publish(
        {tables.STABLE_IDENTITY: stable_identity, tables.ID_REDIRECTS: redirects}
    )


def compare_groupings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure agreement between the current entities and the legacy hub's before cutover."""
    assignments = Build.read(spark, input_dir, settings).assignments
    return identity.compare_groupings(
        read_table(spark, input_dir, "legacy_identity"), assignments
    )


def entity_transitions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    since: datetime = LAST_QUARTER,
) -> DataFrame:
    """Report which golden ids were kept, renamed, merged, split or added since the given run."""
    backfill = Backfill.read(spark, input_dir, settings, [since, datetime.max])
    return identity.compute_entity_transitions(
        *map(backfill.assignments_at, backfill.run_times)
    )
