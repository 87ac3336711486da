"""Tests for shuffle volume, storage size and memory usage. All rows are synthetic."""

import re
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold import tables
from kinfold.catalog import jobs
from kinfold.model import BLOCK_KEY, RECORD_KEY
from kinfold.operators import blocking, incremental, joins, learning, survivorship
from kinfold.operators.graph import constraints, dispatch
from kinfold.plans import upserts
from kinfold.plans.build import Backfill
from kinfold.plans.schedule import QUARTERLY_RUNS
from kinfold.scratch import materialize
from kinfold.settings import DEFAULT_SETTINGS
from kinfold.sources import warehouse as warehouse_module
from kinfold.sources.warehouse import Append, Merge
from tests.support import (
    assert_matches_reference,
    parse_timestamp,
    create_build,
    crm,
    erp,
    golden_id_of,
    collect_sorted_rows,
    stripe,
    write_tables,
)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame checkpointed or written after this fixture runs."""
    captured_plans = []
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    return captured_plans


def get_query_plan(df):
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffles_with_column(column, plans):
    """Count the shuffles in the given query plans whose input includes the column."""
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans))
    return sum(
        bool(re.search(rf"\b{column}(_\d+)?#", columns)) for columns in shuffle_inputs
    )


def test_checkpoint_cleans_up_shuffle_files(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    folders = [Path(folder) for folder in block_manager.localDirsString()]

    def list_shuffle_files():
        return {file for folder in folders for file in folder.glob("*/shuffle_*.data")}

    files_before = list_shuffle_files()
    materialized_df = materialize(spark.range(100).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert materialized_df.count() == 100


def test_backfill_shuffles_each_row_once_per_entity(spark, plans):
    rows = [erp("1", email="a"), crm("1", email="a", loaded="08-01")]
    backfill = Backfill(
        create_build(spark, rows).staged, DEFAULT_SETTINGS, QUARTERLY_RUNS
    )
    expected_ids = map(golden_id_of, ["ERP:1", "ERP:1", "CRM:1", "CRM:1"])
    actual = dict(collect_sorted_rows(backfill.golden_values, "run_ts", "golden_id"))
    assert actual == dict(zip(QUARTERLY_RUNS, expected_ids))
    assert count_shuffles_with_column("min", plans[-1:]) == 0
    assert backfill.contenders.count() == 3


def test_single_source_blocks_are_filtered_out(spark):
    rows = [
        crm("1", email="a"),
        erp("2", email="a"),
        crm("3", email="b"),
        crm("4", email="b"),
    ]
    members_df = blocking.assign_blocking_keys(create_build(spark, rows).records)
    cross_source_df = blocking.filter_cross_source_blocks(
        members_df, DEFAULT_SETTINGS.systems
    )
    assert collect_sorted_rows(cross_source_df, "source_record_id") == [("1",), ("2",)]


def test_skewed_group_is_not_shuffled_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    skewed_df = spark.range(3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k"
    )
    partition_ids_df = joins.apply_per_group(
        skewed_df, ["k"], lambda df: df.selectExpr("k", "spark_partition_id() t")
    )
    assert collect_sorted_rows(
        partition_ids_df.where("k IS NULL"), "count(*)", "count(DISTINCT t)"
    ) == [(1000, 10)]
    counts_df = joins.apply_per_group(
        skewed_df, ["k"], lambda df: df.groupBy("k").count()
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        skewed_df.groupBy("k").count()
    )


def test_build_shuffles_rows_instead_of_partial_aggregates(spark, plans):
    build = create_build(
        spark, [crm("1", email="a", city="x"), erp("1", email="a", city="y")]
    )
    assert collect_sorted_rows(build.winners, "best_city.value") == [("x",)]
    assert count_shuffles_with_column("min", plans[-1:]) == 0


def test_stored_hashes_are_smaller_than_their_hex_strings(spark, warehouse):
    warehouse.publish(
        {"t": spark.range(20_000).selectExpr("md5(string(id)) AS fingerprint")}
    )
    files = Path(warehouse.folders("t")[0]).glob("*.parquet")
    assert 16 < sum(file.stat().st_size for file in files) / 20_000 < 24


@pytest.fixture
def large_table(spark, warehouse, monkeypatch, session_options):
    """Publish and return the rows of partitioned table ``t``, with batches too large to broadcast."""
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(warehouse_module, "PART_BYTES", 40_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS k", "md5(string(id)) AS payload"
    )
    df = materialize(df)
    warehouse.publish({"t": Merge(df, ["k"])})
    return df


def test_large_batch_fetches_stored_rows_without_shuffling_them(
    warehouse, large_table, plans
):
    keys_df = large_table.where("k IS NULL OR k % 3 > 0").select("k")
    fetched_df = warehouse.fetch("t", keys_df.union(keys_df), like=large_table)
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        large_table.where("k % 3 > 0")
    )
    assert (
        count_shuffles_with_column("payload", [*plans, get_query_plan(fetched_df)]) == 0
    )


def test_large_merge_shuffles_only_keys(warehouse, large_table, plans):
    updates_df = large_table.where("k IS NULL OR k % 3 = 0").selectExpr(
        "k", "upper(payload) payload"
    )
    warehouse.publish(
        {"t": Merge(updates_df, ["k"], removed=large_table.where("k % 3 = 1"))}
    )
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(
        updates_df.union(large_table.where("k % 3 = 2"))
    )
    assert count_shuffles_with_column("payload", plans) == 0


def test_merge_compacts_partitions_with_many_files(warehouse, large_table, monkeypatch):
    num_partitions = len(warehouse.folders("t"))
    monkeypatch.setattr(warehouse_module, "MAX_SCATTER", num_partitions)
    warehouse.publish(
        {"t": Append(large_table.where("k <= 2000").repartition(2 * num_partitions))}
    )
    warehouse.publish({"t": Merge(large_table.where("k <= 100"), ["k"])})
    assert len(warehouse.read("t").inputFiles()) == len(warehouse.folders("t"))
    assert warehouse.read("t").count() == 10_000 + 2000 - 100


def test_block_sizes_are_computed_without_shuffling_key_strings(
    spark, session_options, plans
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [crm("1", email="a"), erp("2", email="a"), crm("3", email="b")]
    members_df = blocking.assign_blocking_keys(create_build(spark, rows).records)
    oversized_df, regular_df = blocking.split_oversized_blocks(
        members_df, BLOCK_KEY, DEFAULT_SETTINGS.systems
    )
    assert (
        collect_sorted_rows(oversized_df),
        collect_sorted_rows(regular_df, "source_record_id"),
    ) == ([], [("1",), ("2",)])
    assert count_shuffles_with_column("candidate_key", plans) == 1


@pytest.fixture
def partitioned(monkeypatch):
    """Lower the partition size so that every table is treated as large."""
    monkeypatch.setattr(warehouse_module, "PART_BYTES", 1)
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 3)


@pytest.fixture
def second_copies(monkeypatch, partitioned):
    """Capture the columns of every DataFrame that a merge rematerializes."""
    captured_columns = []
    original_stash = warehouse_module.stash
    monkeypatch.setattr(
        warehouse_module,
        "stash",
        lambda df: captured_columns.append(df.columns) or original_stash(df),
    )
    return captured_columns


def test_new_current_records_are_not_rematerialized_before_merge(
    spark, warehouse, second_copies
):
    for rows in (
        [crm("1", city="x"), crm("2", city="y")],
        [crm("1", city="z", loaded="02-01")],
    ):
        upserts.upsert_current_records(warehouse, create_build(spark, rows).staged)
    assert collect_sorted_rows(warehouse.read(tables.CURRENT_RECORDS), "city") == [
        ("y",),
        ("z",),
    ]
    assert second_copies == []


def test_link_traversal_expands_each_key_once(spark, warehouse, monkeypatch):
    def build_block_members(rows):
        return materialize(
            incremental.build_link_block_members(
                create_build(spark, rows).staged, DEFAULT_SETTINGS
            )
        )

    chain_df = build_block_members(
        [crm(str(n), email=str(n + offset)) for n in range(1, 6) for offset in (0, 1)]
    )
    warehouse.publish({tables.LINKS_BY_KEY: chain_df, tables.LINKS_BY_BLOCK: chain_df})
    requested_ids = []
    original_fetch = warehouse.fetch

    def spy_fetch(name, keys_df, like):
        if name == tables.LINKS_BY_KEY:
            requested_ids.extend(row.source_record_id for row in keys_df.collect())
        return original_fetch(name, keys_df, like)

    monkeypatch.setattr(warehouse, "fetch", spy_fetch)
    new_members_df = build_block_members([erp("0", email="1")])
    reachable_df = upserts._find_keys_within_hops(
        warehouse, new_members_df.select(*RECORD_KEY), new_members_df, 3
    )
    assert collect_sorted_rows(reachable_df, "source_record_id") == [
        (n,) for n in "0123"
    ]
    assert requested_ids == list("012")


@pytest.mark.parametrize("strangers", [0, 8])
def test_large_batch_traverses_stored_links_in_one_step(
    spark, tmp_path, monkeypatch, strangers
):
    row_factories = [crm, erp] * 3
    rows = [
        make_row(f"k{n}", email=str(n + offset))
        for n, make_row in enumerate(row_factories)
        for offset in (0, 1)
    ]
    batch = [crm("a", email="6", loaded="12-15")] * 2 + [
        crm(None, email="3", loaded="12-15")
    ]
    batch += [stripe(str(n), loaded="12-15") for n in range(strangers)]
    folder = write_tables(tmp_path, [*rows, erp("blank"), *batch])
    fetched_tables = []
    original_fetch = warehouse_module.Warehouse.fetch

    def spy_fetch(self, name, keys_df, like):
        fetched_tables.append(name)
        return original_fetch(self, name, keys_df, like)

    monkeypatch.setattr(warehouse_module.Warehouse, "fetch", spy_fetch)
    changes_df = upserts.incremental_golden_upsert(spark, folder)
    assert_matches_reference(changes_df, "incremental_golden_upsert", folder)
    assert fetched_tables.count(tables.LINKS_BY_BLOCK) == (1 if strangers else 6)


def test_large_constrained_component_is_not_broadcast(spark, monkeypatch, plans):
    monkeypatch.setattr(dispatch, "MAX_TASK_COMPONENT", 5)
    links_df = spark.range(8).selectExpr(
        "'shared' AS link_group",
        "0 AS rule_rank",
        "string(id % 2) AS source_system",
        "string(id) AS node",
        "'0' AS entity_key",
    )
    cannot_link_df = spark.range(1).selectExpr("'0' AS node", "'1' AS neighbour")
    clusters_df = constraints.build_constrained_clusters(
        materialize(links_df), materialize(cannot_link_df)
    )
    entity_by_node = dict(collect_sorted_rows(clusters_df, "node", "entity_key"))
    assert len(entity_by_node) == 8 and entity_by_node["0"] != entity_by_node["1"]
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput.*", "".join([*plans, get_query_plan(clusters_df)])
    )
    assert not re.search("node|cluster", "".join(broadcast_inputs))


def test_label_propagation_semi_joins_do_not_shuffle_graph(
    spark, session_options, plans
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [crm("1", email="a"), erp("1", email="a"), crm("2", email="b")]
    rows.append(erp("1", email="b", loaded="05-01"))
    backfill = Backfill(
        create_build(spark, rows).staged, DEFAULT_SETTINGS, QUARTERLY_RUNS[:2]
    )
    labels = collect_sorted_rows(
        backfill.labels.where("node = 'CRM:2'"), "run_ts", "entity_key"
    )
    assert labels == [(QUARTERLY_RUNS[1], "CRM:1")]
    semi_join_plans = [plan for plan in plans if "LeftSemi" in plan]
    assert semi_join_plans and count_shuffles_with_column("node", semi_join_plans) == 0


def test_conflict_detection_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rows = [crm(str(n), city=city) for n in range(1000) for city in "xy"]
    conflicts_df = survivorship.find_attribute_conflicts(
        create_build(spark, rows).contenders, DEFAULT_SETTINGS
    )
    assert (
        collect_sorted_rows(conflicts_df, "surviving_value", "rival_value")
        == [("x", "y")] * 1000
    )
    assert count_shuffles_with_column("min", [get_query_plan(conflicts_df)]) == 0
    assert conflicts_df.rdd.getNumPartitions() >= 40


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).selectExpr("xxhash64(id) AS digest")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(20_000), "xxhash64(id)", keys_df
    )
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert 20_000 - unmatched_df.count() == candidates_df.count() < 3000


@pytest.mark.parametrize("limit", [16, 4000, 10**7])
def test_sparse_lookup_matches_left_join_at_any_bloom_filter_saturation(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(2000).selectExpr("nullif(id % 900, 0) AS k", "id")
    lookup_df = spark.range(0, 1500, 3).selectExpr(
        "nullif(id % 1200, 0) AS k", "id AS found"
    )
    expected = collect_sorted_rows(df.join(lookup_df, "k", "left"))
    assert (
        collect_sorted_rows(joins.sparse_lookup_join(df, lookup_df, ["k"])) == expected
    )


def test_minimum_node_per_link_group_is_computed_in_one_shuffle(
    spark, session_options, plans
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [crm("1", email="a"), erp("1", email="a"), crm("2", email="b")]
    labels_df = create_build(
        spark, rows, replace(DEFAULT_SETTINGS, link_limit=1)
    ).labels
    assert collect_sorted_rows(labels_df) == [("CRM:1", "CRM:1"), ("ERP:1", "CRM:1")]
    assert count_shuffles_with_column("link_group", plans) == 1


def test_lineage_and_golden_records_share_one_shuffle(spark, session_options):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build = create_build(
        spark, [crm("1", email="a", city="x")] * 2 + [erp("1", email="a", city="y")]
    )
    cities_df = build.lineage.where("attribute_name = 'CITY'").select(
        "attribute_value", "is_survivor"
    )
    assert collect_sorted_rows(cities_df) == [("x", False), ("x", True), ("y", False)]
    assert collect_sorted_rows(build.golden, "city") == [("x",)]
    assert "Exchange" not in get_query_plan(build.lineage) + get_query_plan(
        build.golden
    )
    flagged_df = survivorship.flag_surviving_members(
        build.contenders, DEFAULT_SETTINGS, ["min(entity_key) AS anchor"]
    )
    assert len(flagged_df.collect()) == 3 and "ReusedExchange" in get_query_plan(
        flagged_df
    )


def test_only_keys_in_loosely_linked_components_are_rescored(spark, monkeypatch):
    rows = [crm("1", email="a"), erp("1", email="a"), stripe("2", email="b")]
    rows += [crm("2", email="b", date_of_birth="1950-01-01")]
    rows += [erp("2", email="b", date_of_birth="1988-12-24")]
    features_df = learning.build_record_features(create_build(spark, rows).current)
    model = learning.MatchModel(
        {("email", "rare"): 4.0, ("birth_date", "differs"): -8.0}
    )
    scored_counts = []
    original_score = learning.MatchModel.score_matches

    def spy_score_matches(self, keys_df, *args, **kwargs):
        scored_counts.append(keys_df.count())
        return original_score(self, keys_df, *args, **kwargs)

    monkeypatch.setattr(learning.MatchModel, "score_matches", spy_score_matches)
    resolved_df = learning.resolve_entities_with_model(
        model, features_df, DEFAULT_SETTINGS
    ).where("source_system = 'ERP'")
    assert collect_sorted_rows(resolved_df, "entity_key") == [("CRM:1",), ("ERP:2",)]
    assert scored_counts == [5, 3]
