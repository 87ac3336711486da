"""Tests for scalability and data skew handling, using query plans and synthetic hot keys."""

import re

import pytest

from kinfold.catalog import jobs
from kinfold.operators import learning
from kinfold.operators.graph import dispatch
from kinfold.operators.joins import aggregate, lookup_join
from kinfold.plans import resolution
from kinfold.plans.build import Build
from kinfold.scratch import materialize
from kinfold.settings import DEFAULT_SETTINGS
from tests.support import (
    assert_matches_reference,
    create_build,
    crm,
    erp,
    collect_sorted_rows,
)

HOT_KEY_RECORD_COUNT = 20_000


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize(
    "hot_value", ["md5(string(id))", "string(id)"], ids=["varied", "alike"]
)
def test_joining_hot_key_to_its_aggregate_uses_skew_join(
    spark, session_options, plan_of, hot_value
):
    session_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    value_expr = f"if(id % 3 = 0, {hot_value}, md5(string(id))) AS v"
    skewed_df = ids_df.selectExpr(value_expr, "if(id % 3 = 0, 0, id) AS k")
    joined_df = lookup_join(
        skewed_df, aggregate(skewed_df, ["k"], "min(v) AS lowest"), ["k"]
    )
    min_count_df = joined_df.selectExpr("count_if(v = lowest)")
    assert min_count_df.collect()[0][0] == 60_001
    assert "SortMergeJoin(skew=true)" in plan_of(min_count_df)


def test_build_plans_avoid_windows_cross_joins_and_python_udfs(
    spark, awkward_dir, monkeypatch, plan_of
):
    plans, df_class = [], type(spark.range(1))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    build = Build.read(spark, awkward_dir)
    plans += map(
        plan_of, [build.golden, build.lineage, build.suspect_queue, build.decisions]
    )
    assert len(plans) > 4
    assert not re.search(
        "Window|Cartesian|NestedLoop|Python|SinglePartition", "".join(plans)
    )


def test_entity_resolution_reads_only_ids_and_emails(spark, awkward_dir, plan_of):
    plan = plan_of(Build.read(spark, awkward_dir).links, "formatted")
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert [schema.count(":") for schema in schemas] == [2, 2, 2]


def test_model_resolution_does_not_materialize_non_matches_on_placeholder_phone(
    spark, monkeypatch
):
    num_people, phone = 1000, "000-000-0000"
    rows = [
        make_row(str(n), email=str(n), phone=phone)
        for make_row in (crm, erp)
        for n in range(num_people)
    ]
    features_df = learning.build_record_features(create_build(spark, rows).current)
    model = learning.MatchModel({("email", "rare"): 4.0, ("email", "differs"): -4.0})
    checkpoint_row_counts = []
    df_class = type(features_df)
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    entities_df = learning.resolve_entities_with_model(
        model, features_df, DEFAULT_SETTINGS
    )
    is_paired = "entity_key = concat('CRM:', source_record_id)"
    assert collect_sorted_rows(entities_df, f"count_if({is_paired})") == [
        (2 * num_people,)
    ]
    assert max(checkpoint_row_counts) <= 4 * num_people


def test_cross_product_of_record_versions_is_spread_across_partitions(spark):
    versions = [
        {"email": "a", "first_name": str(n), "last_name": ""} for n in range(2000)
    ]
    scores_df = create_build(
        spark,
        [make_row("1", **version) for make_row in (crm, erp) for version in versions],
    ).scores
    partition_ids_df = scores_df.selectExpr(
        "spark_partition_id() AS task", "name_match"
    )
    partition_counts_df = aggregate(
        partition_ids_df, ["task"], "count(*) AS n", "count_if(name_match) AS same"
    )
    total, name_matches, max_partition_rows = collect_sorted_rows(
        partition_counts_df, "sum(n)", "sum(same)", "max(n)"
    )[0]
    assert (total, name_matches) == (2000**2, 2000)
    assert max_partition_rows <= total / 2


def test_checkpointed_union_supports_self_union(spark):
    ids_df = spark.range(3)
    union_df = materialize(ids_df.where("id > 0").union(ids_df.selectExpr("NULL")))
    assert materialize(union_df.union(union_df)).count() == 10


def test_paths_match_reference_when_components_exceed_task_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(dispatch, "MAX_TASK_COMPONENT", 30)
    assert_matches_reference(
        resolution.match_paths(spark, awkward_dir), "match_paths", awkward_dir
    )
