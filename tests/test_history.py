"""Tests for SCD Type 2 history, point-in-time lookups and stable IDs. All data is synthetic."""

import pytest

from kinfold.operators import identity
from kinfold.scratch import materialize
from kinfold.sources.inputs import SCHEMAS
from tests.support import parse_timestamp, frame, collect_sorted_rows

JANUARY = parse_timestamp("01-01")
FEBRUARY = parse_timestamp("02-01")
MARCH = parse_timestamp("03-01")


def test_golden_ids_are_stable_on_growth_and_not_reused_on_split(spark):
    def assign_ids(previous_df, entities, run_ts):
        rows = [("CRM", key, min(keys), JANUARY) for keys in entities for key in keys]
        key_schema = "source_system string, source_record_id string, entity_key string"
        members_df = frame(spark, f"{key_schema}, ingestion_ts timestamp_ntz", rows)
        identity_df = materialize(
            identity.assign_stable_golden_ids(previous_df, members_df, run_ts)
        )
        return identity_df, dict(
            collect_sorted_rows(identity_df, "source_record_id", "golden_id")
        )

    identity_df, first_ids = assign_ids(
        frame(spark, SCHEMAS["legacy_identity"], []), ["bcd", "y"], JANUARY
    )
    identity_df, second_ids = assign_ids(identity_df, ["b", "cd", "xy"], FEBRUARY)
    assert (second_ids["c"], second_ids["d"], second_ids["x"]) == (
        first_ids["b"],
        first_ids["b"],
        first_ids["y"],
    )
    assert second_ids["b"] not in first_ids.values()
    assert assign_ids(identity_df, ["bcd", "xy"], MARCH)[1] == first_ids | {
        "x": first_ids["y"]
    }
