"""Tests for table publishing, scratch space and configuration files."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kinfold import scratch
from kinfold.sources import warehouse as warehouse_module
from kinfold.sources.filesystem import HadoopPath
from kinfold.sources.warehouse import Append, Merge, KeyedReplace, Warehouse
from tests.support import frame, collect_sorted_rows

EXAMPLE_CONFIG = Path(__file__).parents[1] / "config"
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def pairs(spark):
    """Return a factory that builds a (key, number) DataFrame from strings such as ``"a1"``."""
    return lambda *row_specs: frame(
        spark, "k string, n int", [(s[0], int(s[1:])) for s in row_specs]
    )


@pytest.fixture
def config_dir(tmp_path):
    return shutil.copytree(EXAMPLE_CONFIG, tmp_path / "config")


@pytest.mark.parametrize("part_bytes", [300, 10**9])
def test_current_folders_match_table_contents_after_appends_and_merges(
    spark, warehouse, pairs, monkeypatch, part_bytes
):
    monkeypatch.setattr(warehouse_module, "PART_BYTES", part_bytes)
    steps = [
        (Append(pairs("a1", "a2", "b1", "c1")), ["a1", "a2", "b1", "c1"]),
        (Merge(pairs("a3"), ["k"], removed=pairs("a0", "b0")), ["a3", "c1"]),
        (Append(pairs("a4", "b2")), ["a3", "a4", "b2", "c1"]),
        (Merge(pairs("c2", "c2"), ["k"]), ["a3", "a4", "b2", "c2", "c2"]),
        (Merge(pairs("d1"), ["k"], removed=pairs("a0")), ["b2", "c2", "c2", "d1"]),
    ]
    for change, expected in steps:
        warehouse.publish({"t": change})
        assert [
            f"{k}{n}" for k, n in collect_sorted_rows(warehouse.read("t"))
        ] == expected
        assert collect_sorted_rows(
            spark.read.parquet(*warehouse.folders("t"))
        ) == collect_sorted_rows(warehouse.read("t"))


def test_small_batch_reads_and_rewrites_one_partition(
    spark, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(warehouse_module, "PART_BYTES", 50_000)
    df = spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v")
    warehouse.publish({"t": Merge(df, ["k"])})
    folders_before = warehouse.folders("t")
    assert len(folders_before) > 10

    fetched_df = warehouse.fetch("t", df.where("k = 7").select("k"), like=df)
    assert [row.k for row in fetched_df.collect()] == [7]
    assert len({Path(file).parent for file in fetched_df.inputFiles()}) == 1
    fetched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out

    warehouse.publish({"t": Merge(fetched_df.selectExpr("k", "'new' AS v"), ["k"])})
    assert len(set(folders_before) - set(warehouse.folders("t"))) == 1
    assert collect_sorted_rows(
        warehouse.read("t"), "count(*)", "count_if(v = 'new')"
    ) == [(20_000, 1)]


def test_keyed_replace_rewrites_only_partitions_of_existing_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "PART_BYTES", 50_000)
    df = spark.range(10_100).selectExpr("id AS k", "md5(string(id)) AS v")
    warehouse.publish({"t": Merge(df.where("k < 10000"), ["k"])})
    folders_before = warehouse.folders("t")
    incoming_df = df.where("k >= 9999")
    replaced_df = df.where("k = 9999")
    assert warehouse.is_spread_over("t", incoming_df) and not warehouse.is_spread_over(
        "t", replaced_df
    )
    warehouse.publish({"t": KeyedReplace(incoming_df, ["k"], removed=replaced_df)})
    assert len(set(folders_before) - set(warehouse.folders("t"))) == 1
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(df)


def test_final_rows_are_never_rewritten(warehouse, pairs):
    warehouse.publish({"t": Merge(pairs("a9", "b1"), ["k"], final="n = 9")})
    folders_before = warehouse.folders("t")
    warehouse.publish({"t": Merge(pairs("b9", "c1"), ["k"], final="n = 9")})
    assert collect_sorted_rows(warehouse.read("t")) == [("a", 9), ("b", 9), ("c", 1)]
    assert len(set(folders_before) & set(warehouse.folders("t"))) == 1


def test_failed_write_publishes_nothing(spark, warehouse, pairs):
    warehouse.publish({"audit.a": pairs("a1")}, {"step": 1})
    failing_df = pairs("b1").selectExpr("k", "int(raise_error('stopped')) AS n")
    with pytest.raises(SPARK_ERRORS):
        warehouse.publish({"audit.a": pairs("a2"), "audit.b": failing_df}, {"step": 2})

    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.mark("step"), reopened.has("audit.b")) == (1, False)
    assert collect_sorted_rows(reopened.read("audit.a")) == [("a", 1)]
    reopened.publish({"audit.a": pairs("a3")})
    assert collect_sorted_rows(warehouse.read("audit.a")) == [("a", 3)]


def test_reader_keeps_its_snapshot_after_table_is_replaced(warehouse, pairs):
    first_df = warehouse.replace("t", pairs("a1"))
    second_df = warehouse.replace("t", first_df.selectExpr("k", "n + 1 AS n"))
    assert (collect_sorted_rows(first_df), collect_sorted_rows(second_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_layer_names_are_trimmed_and_default_to_marts(warehouse, pairs):
    warehouse.publish({"t": pairs(), " audit .t": pairs()})
    assert warehouse.has("marts.t") and warehouse.has("audit.t")
    with pytest.raises(LookupError):
        warehouse.read("raw.t")


def test_append_rejects_schema_mismatch(warehouse, pairs):
    warehouse.publish({"t": pairs("a1")})
    with pytest.raises(ValueError, match="columns and types"):
        warehouse.publish({"t": Append(pairs("a2").drop("n"))})


def test_second_writer_cannot_overwrite_existing_commit(spark, tmp_path):
    folder = HadoopPath(spark, str(tmp_path))
    folder.create("1.json", "mine")
    with pytest.raises(FileExistsError):
        folder.create("1.json", "theirs")
    assert folder.read("1.json") == "mine"


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_dir(spark)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(spark)
