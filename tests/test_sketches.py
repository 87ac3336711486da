"""Test that approximate results stay within their error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from kinfold.plans import discovery
from tests.support import (
    landed_file,
    collect_sorted_rows,
    get_reference_dicts,
    write_tables,
)


@pytest.fixture(scope="module", params=["awkward", "larger"])
def folder(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def records(folder):
    return get_reference_dicts("normalize_customers", folder)


def has_full_phone(record):
    return len(record["phone_norm"] or "") == 10


def test_distinct_counts_are_within_two_percent(spark, folder, records):
    values_by_group = defaultdict(list)
    for record in records:
        system = record["source_system"]
        record_id = record["source_record_id"]
        values = {
            "record_key": record_id is not None and (system, record_id),
            "email": record["email_norm"],
            "phone": has_full_phone(record) and record["phone_norm"],
            "name": record["name_norm"],
        }
        for group in product(
            values, [system, "ALL"], [f"{record['ingestion_ts']:%Y-%m}", "ALL"]
        ):
            if values[group[0]]:
                values_by_group[group].append(values[group[0]])
    actual = {
        row[:3]: row[3:]
        for row in discovery.approx_key_cardinality(spark, folder).collect()
    }
    assert actual == {
        group: (len(values), pytest.approx(len(set(values)), rel=0.02, abs=1))
        for group, values in values_by_group.items()
    }


def test_detects_all_hot_keys_with_exact_counts(spark, folder, records):
    counts_by_rule = {
        "EMAIL_EXACT": Counter(
            r["email_hash"] for r in records if r["email"] is not None
        ),
        "PHONE_EXACT": Counter(r["phone_hash"] for r in records if has_full_phone(r)),
        "NAME_DOB": Counter(r["name_dob_hash"] for r in records if r["date_of_birth"]),
    }
    expected = [
        (rule, key, key_counts.total(), row_count)
        for rule, key_counts in counts_by_rule.items()
        for key, row_count in key_counts.items()
        if 200 * row_count >= key_counts.total()
    ]
    assert collect_sorted_rows(
        discovery.approx_hot_block_keys(spark, folder)
    ) == sorted(expected, key=repr)


def test_lag_quantiles_are_within_half_a_percentile(spark, folder, records):
    lags = defaultdict(list)
    for record in records:
        ingestion_ts = record["ingestion_ts"]
        updated_ts = record["source_updated_ts"]
        if updated_ts:
            group = (record["source_system"], f"{ingestion_ts:%Y-%m}")
            lags[group].append((ingestion_ts - updated_ts).total_seconds())
    actual = discovery.approx_lag_quantiles(spark, folder).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        group: len(v) for group, v in lags.items()
    }
    for row in actual:
        sorted_lags = sorted(lags[row[:2]])
        n = row.row_count
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:], strict=True):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = math.ceil((quantile + 0.005) * n)
            assert sorted_lags[low - 1] <= estimate <= sorted_lags[high - 1]


def test_json_discovery_finds_nested_fields_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    # Synthetic input; the line with NaN is deliberately invalid JSON.
    huge_number = '{"": ' + "9" * 5000 + "}"
    lines = ['{"a": {"gone": 1}, "a": [[{"b": null}], 2]}', '{"a": NaN}', huge_number]
    folder = write_tables(tmp_path, landed_file("deep.json", "WEB", lines))
    fields_df = discovery.discover_json_fields(spark, folder)
    assert collect_sorted_rows(fields_df, "field_path", "json_type", "line_share") == [
        ("", "number", 0.5),
        ("a", "array", 0.5),
        ("a[]", "array", 0.5),
        ("a[]", "number", 0.5),
        ("a[][]", "object", 0.5),
        ("a[][].b", "null", 0.5),
    ]
