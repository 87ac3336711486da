"""Test that streaming output matches batch output across arrival orders, restarts and replays.

The hand-written records are synthetic.
"""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinfold import tables
from kinfold.catalog import jobs
from kinfold.session import map_in_parallel
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming.mastering import (
    stream_golden_customers,
    stream_match_candidates,
    stream_suspect_queue,
)
from kinfold.streaming.runner import TriggerConfig
from tests.support import (
    TABLE_SCHEMAS,
    to_arrow_table,
    assert_matches_reference,
    crm,
    erp,
    review,
    collect_sorted_rows,
    stripe,
)

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]
ONE_BATCH = TriggerConfig(batches=1)


def write_batch(folder, batch_name, arrow_tables):
    """Add one Parquet file to each table's directory, keeping it hidden until fully written."""
    for table, arrow_table in arrow_tables.items():
        temp_file = folder / f"{table}.parquet" / f".{batch_name}"
        temp_file.parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table, temp_file)
        temp_file.rename(temp_file.with_name(f"{batch_name}.parquet"))


def write_batch_rows(folder, batch_name, rows):
    write_batch(
        folder,
        batch_name,
        {table: to_arrow_table(table, rows) for table in TABLE_SCHEMAS},
    )


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    """Return each stream's input directory and result after two random halves of the data.

    Each stream fails after publishing its first batch but before Spark commits it to the
    checkpoint, so the restart replays that batch.
    """
    halves = [{}, {}]
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
        split_index = len(rows) if table == "file_manifest" else len(rows) // 2
        halves[0][table], halves[1][table] = (
            shuffled[:split_index],
            shuffled[split_index:],
        )

    original_publish = Warehouse.publish

    def publish_then_fail(self, changes, marks=None):
        original_publish(self, changes, marks)
        if marks and 0 in marks.values():
            raise InterruptedError("stopped after publishing")

    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMING_JOBS}

    def run_with_restart(name):
        folder = folders[name]
        root = Warehouse(spark).root
        write_batch(folder, "first", halves[0])
        with pytest.raises(StreamingQueryException, match="stopped after publishing"):
            jobs()[name](spark, str(folder), root, pace=ONE_BATCH)
        write_batch(folder, "second", halves[1])
        return folder, jobs()[name](spark, str(folder), root, pace=ONE_BATCH)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", publish_then_fail)
        return dict(
            zip(
                STREAMING_JOBS,
                map_in_parallel(spark, run_with_restart, STREAMING_JOBS),
                strict=True,
            )
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_does_not_lose_or_duplicate_rows(restarted, name):
    folder, result = restarted[name]
    assert_matches_reference(result, name, folder)


def test_update_splits_entity_and_late_version_does_not_revert_it(
    spark, warehouse, tmp_path
):
    def process_batch(batch_name, rows):
        write_batch_rows(tmp_path, batch_name, rows)
        golden_df = stream_golden_customers(
            spark, str(tmp_path), warehouse.root, pace=ONE_BATCH
        )
        key_counts = dict(collect_sorted_rows(golden_df, "golden_id", "key_count"))
        assert warehouse.read(tables.GOLDEN).count() == len(key_counts)
        assert (
            Counter(row.golden_id for row in warehouse.read(tables.IDENTITY).collect())
            == key_counts
        )
        return collect_sorted_rows(golden_df, "email", "key_count")

    first_batch = [
        crm("1", email="a", updated="2024-01-01"),
        *(stripe(n, email="a") for n in "12"),
    ]
    assert process_batch("first", [*first_batch, erp("1", email="b")]) == [
        ("a", 3),
        ("b", 1),
    ]
    expected_split = [("a", 1), ("a", 1), ("b", 2)]
    assert (
        process_batch("update", [crm("1", email="b", updated="2024-02-01")])
        == expected_split
    )
    assert process_batch("replay", first_batch) == expected_split


def test_open_suspects_are_removed_without_extra_full_scans(
    spark, warehouse, tmp_path, monkeypatch
):
    original_read, full_scans = Warehouse.read, []

    def spy_read(self, name, like=None):
        full_scans.append(name)
        return original_read(self, name, like)

    def process_batch(batch_name, rows):
        write_batch_rows(tmp_path, batch_name, rows)
        queue_df = stream_suspect_queue(
            spark, str(tmp_path), warehouse.root, pace=ONE_BATCH
        )
        return collect_sorted_rows(
            queue_df, "left_source_record_id", "right_source_record_id"
        )

    monkeypatch.setattr(Warehouse, "read", spy_read)
    first_batch = [
        make_row(n, phone=f"555-010-000{n}") for make_row in (crm, erp) for n in "12345"
    ]
    assert process_batch("first", first_batch) == [(n, n) for n in "12345"]
    later = {"updated": "2024-02-01"}
    second_batch = [crm("1", **later), erp("2", phone="555-010-0005", **later)]
    second_batch += [
        make_row("3", phone="555-010-0003", email="a", **later)
        for make_row in (crm, erp)
    ]
    second_batch += [review(1, "ERP:4", "CRM:4", "REJECT")]
    assert process_batch("second", second_batch) == [("5", "2"), ("5", "5")]
    assert full_scans == [tables.OPEN_SUSPECTS] * 2


def test_batch_is_not_rematerialized_for_each_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinfold.sources.warehouse.PART_BYTES", 1)
    monkeypatch.setattr("kinfold.sources.warehouse.MAX_PARTS", 3)
    monkeypatch.delattr("kinfold.sources.warehouse.stash")
    for batch_name, make_row in {"first": erp, "second": crm}.items():
        write_batch_rows(tmp_path, batch_name, [make_row("1", email="a")])
        golden_df = stream_golden_customers(
            spark, str(tmp_path), warehouse.root, pace=ONE_BATCH
        )
    assert collect_sorted_rows(golden_df, "email_source_system", "key_count") == [
        ("CRM", 2)
    ]


@pytest.mark.parametrize("is_spread", [True, False])
def test_email_holders_are_scanned_only_for_partition_pruning(
    spark, warehouse, tmp_path, monkeypatch, is_spread
):
    scanned_tables = []
    original_scan = Warehouse._scan

    def spy_scan(self, name, table, folders):
        scanned_tables.append(name)
        return original_scan(self, name, table, folders)

    def process_batch(batch_name, rows):
        write_batch_rows(tmp_path, batch_name, rows)
        return stream_golden_customers(
            spark, str(tmp_path), warehouse.root, pace=ONE_BATCH
        )

    monkeypatch.setattr(Warehouse, "_scan", spy_scan)
    monkeypatch.setattr(
        Warehouse, "is_spread_over", lambda *_: is_spread, raising=False
    )
    first_batch = [
        erp("1", email="a"),
        crm("2", email="b"),
        crm("3", city="x"),
        crm(None, email="a"),
    ]
    process_batch("first", first_batch * 2)
    process_batch(
        "second", [erp("1", email="b", updated="2024-02-01"), erp("3", city="y")]
    )
    golden_df = process_batch("third", [stripe("4", email="a"), *first_batch])
    assert collect_sorted_rows(golden_df, "email", "key_count") == [
        ("a", 1),
        ("b", 2),
        (None, 1),
        (None, 1),
    ]
    assert warehouse.read(tables.IDENTITY).count() == 5
    assert sum(name.endswith("email_holders") for name in scanned_tables) == (
        0 if is_spread else 2
    )


def test_polling_stream_processes_new_files_until_stopped(spark, warehouse, tmp_path):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    write_batch_rows(tmp_path, "first", [crm("1", email="a")])
    trigger = TriggerConfig(poll_every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_match_candidates, spark, str(tmp_path), warehouse.root, pace=trigger
        )
        try:
            wait_for(lambda: warehouse.has(tables.CANDIDATES))
            write_batch_rows(tmp_path, "second", [erp("1", email="a")])
            wait_for(lambda: not warehouse.read(tables.CANDIDATES).isEmpty())
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1
