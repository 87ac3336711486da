"""Tests that loaders share a warehouse without losing or duplicating rows, on synthetic files."""

import json

import pytest
from kinfold.sources.systems import STRIPE
from kinfold.sources.warehouse import Warehouse
from kinfold.streaming.loading import stream_landed_files
from kinfold.streaming.mastering import stream_normalized_records
from kinfold.streaming.runner import InputChangedError, TriggerConfig
from tests.support import (
    STRIPE_ONLY_SETTINGS,
    parse_timestamp,
    landed_file,
    collect_sorted_rows,
    stripe,
    write_tables,
)

HEADER = ",".join(STRIPE.columns)

DELIVERY_ROWS = [
    *[stripe("old", file_id="old.csv")] * 2,
    stripe("leftover", file_id="failed.csv"),
    stripe("stranded", file_id="lost.csv"),
    *landed_file(
        "failed.csv", "STRIPE", [HEADER, "replayed,,,,,,", "cut,off"], "FAILED", "same"
    ),
    *landed_file("lost.csv", "STRIPE", [], "FAILED"),
    *landed_file("new.csv", "STRIPE", [HEADER, "new,,,,,,", '"bad'], checksum="same"),
    *landed_file(
        "resent.csv", "STRIPE", [HEADER, "new,,,,,,", '"bad'], checksum="same"
    ),
]


def stream(spark, input_dir, warehouse_root):
    report_df = stream_landed_files(
        spark, input_dir, warehouse_root, STRIPE_ONLY_SETTINGS, TriggerConfig(batches=1)
    )
    assert collect_sorted_rows(
        report_df, "file_id", "outcome", "line_count", "loaded_rows", "bad_lines"
    ) == [
        ("failed.csv", "LOADED", 3, 1, 1),
        ("new.csv", "LOADED", 3, 1, 1),
        ("resent.csv", "SKIPPED", 3, 0, 0),
    ]


def test_stream_rejects_single_file_input_with_appended_rows(
    spark, warehouse, tmp_path
):
    def run_stream(rows):
        input_dir = write_tables(tmp_path, rows)
        return stream_normalized_records(
            spark, input_dir, warehouse.root, STRIPE_ONLY_SETTINGS, TriggerConfig(1)
        )

    assert run_stream([stripe("1")]).count() == 1
    with pytest.raises(InputChangedError, match="stripe_customer_raw"):
        run_stream([stripe("1"), stripe("2"), stripe("3")])
