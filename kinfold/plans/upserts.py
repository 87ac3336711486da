"""Jobs that incrementally upsert batches into warehouse tables, writing only the changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.functions.sql import literal
from kinfold.model import ATTRIBUTES, BLOCK_KEY, RECORD_KEY
from kinfold.operators import entities, identity, incremental, staging, survivorship
from kinfold.operators.identity import LINK_KEY
from kinfold.operators.incremental import GOLDEN_ID_CHANGED
from kinfold.operators.joins import (
    aggregate,
    lookup_join,
    apply_per_group,
    union_by_name,
)
from kinfold.plans.build import Build, read_staged
from kinfold.plans.schedule import LAST_MONTH, YEAR_END, loaded_before
from kinfold.scratch import materialize, stash
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.systems import LOADER_COLUMNS
from kinfold.sources.warehouse import Append, Merge, KeyedReplace, Warehouse

# Deduplication key: rows that match on these columns are copies of the same ingested row.
DELIVERY_COLUMNS = ["source_system", *LOADER_COLUMNS]


def _exclude_stored_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch rows that are not already in ``stored``, matching on ``DELIVERY_COLUMNS``."""
    stored_keys = stored.selectExpr(*DELIVERY_COLUMNS).distinct()
    return lookup_join(batch, stored_keys, DELIVERY_COLUMNS, "anti").selectExpr(
        *batch.columns
    )


def upsert_current_records(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert staged rows into the current records table, and quarantine rows without an ID."""
    stored = warehouse.fetch(
        tables.CURRENT_RECORDS, batch.select(*RECORD_KEY), like=batch
    )
    updates = staging.normalized_records(
        materialize(staging.find_superseding_versions(batch, stored))
    )
    rows_without_id = batch.where(staging.LACKS_ID)
    quarantined = warehouse.fetch(
        tables.ROWS_WITHOUT_ID, rows_without_id.select("file_id"), like=batch
    )
    warehouse.publish(
        {
            tables.CURRENT_RECORDS: Merge(updates, RECORD_KEY, is_computed=True),
            tables.ROWS_WITHOUT_ID: Append(
                _exclude_stored_rows(rows_without_id, quarantined), by=["file_id"]
            ),
        }
    )


def current_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert raw rows in one batch per ingestion quarter, keeping the latest version of each key.

    Replayed rows and late-arriving older versions are ignored, so batch order doesn't matter.
    """
    staged = read_staged(spark, input_dir, settings)
    quarter_expr = "trunc(date(ingestion_ts), 'quarter')"
    quarter_starts = sorted(
        row[0]
        for row in staged.selectExpr(f"string({quarter_expr})").distinct().collect()
    )
    # Range predicates on ingestion_ts can be pushed down to skip files from other quarters.
    quarter_filters = [
        f"ingestion_ts >= TIMESTAMP_NTZ'{start}'"
        f" AND ingestion_ts < TIMESTAMP_NTZ'{start}' + INTERVAL 3 MONTHS"
        for start in quarter_starts
    ]
    warehouse = Warehouse(spark, output_dir)
    for quarter_filter in quarter_filters or ["false"]:
        upsert_current_records(warehouse, staged.where(quarter_filter))
    return warehouse.read(tables.CURRENT_RECORDS)


def _find_keys_within_hops(
    warehouse: Warehouse, keys: DataFrame, new_block_members: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``keys`` plus all keys reachable within ``max_hops`` via stored or new link blocks.

    The search is breadth-first: each hop expands only the keys found by the previous hop. Any
    non-key columns in ``keys`` are null for the newly found keys.
    """
    frontier = keys.select(*RECORD_KEY)
    for hop in range(max_hops):
        block_members = warehouse.fetch(
            tables.LINKS_BY_KEY, frontier, like=new_block_members
        )
        block_members = (
            block_members if hop else block_members.unionByName(new_block_members)
        )
        neighbours = warehouse.fetch(
            tables.LINKS_BY_BLOCK,
            block_members.select(*BLOCK_KEY),
            like=new_block_members,
        )
        frontier = stash(
            neighbours.select(*RECORD_KEY).distinct().join(keys, RECORD_KEY, "anti")
        )
        if frontier.isEmpty():
            break
        keys = union_by_name([keys, frontier])
    return keys


def _find_affected_neighbourhood(
    warehouse: Warehouse,
    batch_keys: DataFrame,
    new_block_members: DataFrame,
    max_hops: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the keys a batch can reassign, and the keys needed to resolve them.

    A batch that spans every partition would scan the full links table on each hop. However, paths
    only continue through junction keys, which belong to multiple blocks, so one hop from the
    junction and batch keys yields a closed set with no outgoing links. This shortcut is used when
    the batch has at least as many keys as there are junction keys outside it.
    """
    if not warehouse.has(tables.RECORDS):
        return batch_keys, batch_keys
    if warehouse.is_spread_over(tables.LINKS_BY_KEY, batch_keys):
        block_hash = f"xxhash64({', '.join(BLOCK_KEY)})"
        links = warehouse.read(tables.LINKS_BY_KEY)
        keys = aggregate(
            links, RECORD_KEY, f"min({block_hash}) < max({block_hash}) AS in_several"
        )
        junction_keys = materialize(
            keys.where("in_several")
            .select(*RECORD_KEY)
            .join(batch_keys, RECORD_KEY, "anti")
        )
        if junction_keys.count() <= batch_keys.count():
            closure = _find_keys_within_hops(
                warehouse,
                union_by_name([batch_keys, junction_keys]),
                new_block_members,
                1,
            )
            return closure, closure
    affected_keys = _find_keys_within_hops(
        warehouse, batch_keys, new_block_members, max_hops
    )
    return affected_keys, _find_keys_within_hops(
        warehouse, affected_keys, new_block_members, max_hops
    )


def upsert_golden(
    warehouse: Warehouse, batch: DataFrame, settings: Settings, run_ts: datetime
) -> None:
    """Upsert staged rows into the golden and crosswalk tables, and log golden record changes.

    Only keys within ``link_limit`` hops of the batch can be reassigned, and their new anchors are
    within another ``link_limit`` hops. Only that subgraph is fetched and resolved again; see
    ``_find_affected_neighbourhood``.

    Raises:
        SharedTablesError: If another job has written the golden or crosswalk table.
    """
    warehouse.require_in_step(tables.RECORDS, tables.CROSSWALK, tables.GOLDEN)
    # Materialize the union of sources, or Spark would join to the stored rows once per source.
    new_records = materialize(batch.where(staging.HAS_ID))
    if warehouse.has(tables.RECORDS):
        stored = warehouse.fetch(
            tables.RECORDS, new_records.select(*RECORD_KEY), like=new_records
        )
        new_records = materialize(_exclude_stored_rows(new_records, stored))
        if new_records.isEmpty():
            return

    def fetch_records_with_batch(keys: DataFrame, *columns: str) -> DataFrame:
        records = warehouse.fetch(
            tables.RECORDS, keys.select(*RECORD_KEY), like=new_records
        ).unionByName(new_records)
        return records.select(*RECORD_KEY, *columns)

    block_members = materialize(
        incremental.build_link_block_members(new_records, settings)
    )
    batch_keys = materialize(staging.get_record_keys(new_records)).selectExpr(
        "*", "true AS is_delivered"
    )
    affected_keys, subgraph_keys = _find_affected_neighbourhood(
        warehouse, batch_keys, block_members, settings.link_limit
    )
    subgraph = Build(
        materialize(fetch_records_with_batch(subgraph_keys, *staging.MATCH_INPUTS)),
        settings,
    )
    resolved = entities.with_entities(affected_keys, subgraph.labels, settings).select(
        *LINK_KEY, "is_delivered"
    )
    link_template = resolved.select(*LINK_KEY)
    old_ids = warehouse.fetch(
        tables.CROSSWALK, affected_keys.select(*RECORD_KEY), link_template
    )
    old_ids = old_ids.selectExpr(*RECORD_KEY, "golden_id AS old_golden_id")
    assignments = materialize(resolved.join(old_ids, RECORD_KEY, "left"))

    reassigned = assignments.where(GOLDEN_ID_CHANGED)
    stale_links = reassigned.where("old_golden_id IS NOT NULL").selectExpr(
        "old_golden_id AS golden_id", *RECORD_KEY
    )
    link_update = KeyedReplace(
        reassigned.select(*LINK_KEY),
        LINK_KEY,
        removed=stale_links,
        by=["golden_id"],
        is_computed=True,
    )
    affected_ids = incremental.get_affected_ids(
        assignments.where(f"is_delivered OR {GOLDEN_ID_CHANGED}")
    )
    links = materialize(
        link_update.applied_to(
            warehouse.fetch(tables.ENTITY_KEYS, affected_ids, link_template)
        )
    )
    members = materialize(
        lookup_join(
            fetch_records_with_batch(links, "source_updated_ts", *ATTRIBUTES),
            links,
            RECORD_KEY,
        )
    )
    survivors = apply_per_group(
        members, ["golden_id"], partial(survivorship.survivors, settings=settings)
    )
    new_golden = survivorship.build_golden_records(
        survivorship.golden_values(survivors), run_ts
    )
    old_golden = warehouse.fetch(tables.GOLDEN, affected_ids, like=new_golden)
    changes = incremental.golden_changes(old_golden, new_golden)
    change_log = changes.selectExpr(
        "* EXCEPT (created_ts)", f"{literal(run_ts)} AS changed_ts"
    )
    warehouse.publish(
        {
            tables.RECORDS: Append(new_records, by=RECORD_KEY),
            tables.LINKS_BY_KEY: Append(block_members, by=RECORD_KEY),
            tables.LINKS_BY_BLOCK: Append(block_members, by=BLOCK_KEY),
            tables.ENTITY_KEYS: link_update,
            tables.CROSSWALK: incremental.build_key_merge(
                identity.crosswalk(reassigned, run_ts), reassigned
            ),
            tables.GOLDEN: incremental.build_golden_merge(changes, run_ts),
            tables.GOLDEN_CHANGES: Append(change_log),
        }
    )


def incremental_golden_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
    batch_from: datetime = LAST_MONTH,
) -> DataFrame:
    """Upsert the rows loaded since ``batch_from`` into the golden table, and return the changes.

    If nothing is stored yet, an initial load of the earlier rows runs first, as of ``batch_from``.
    """
    staged = read_staged(spark, input_dir, settings)
    is_before_batch = loaded_before(batch_from)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(tables.RECORDS):
        upsert_golden(warehouse, staged.where(is_before_batch), settings, batch_from)
    upsert_golden(warehouse, staged.where(f"NOT {is_before_batch}"), settings, run_ts)
    changes = warehouse.read(tables.GOLDEN_CHANGES)
    return changes.where(f"changed_ts = {literal(run_ts)}").drop("changed_ts")
