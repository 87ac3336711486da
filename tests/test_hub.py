"""Tests that IDs and steward decisions persist across runs. All data is synthetic."""

import pytest
from kinfold.plans import identities
from kinfold.plans.mastering import customer_crosswalk
from kinfold.plans.upserts import incremental_golden_upsert
from kinfold.sources.warehouse import SharedTablesError, Warehouse
from tests.support import (
    parse_timestamp,
    crm,
    erp,
    landed_file,
    steward_request,
    review,
    stripe,
    write_tables,
)

PHONE = "555-010-0001"

SCENARIO_ROWS = [
    # The Stripe record creates an entity. A lower key is added in August; a file lands in December.
    stripe("1", email="a", phone="old", updated="2024-01-01"),
    crm("1", email="a", phone="older", updated="2023-01-01", loaded="08-01"),
    *landed_file(
        "new.json",
        "STRIPE",
        ['{"customer_id": "1", "phone": "new", "source_updated_ts": "2024-12-01"}'],
    ),
    # These two records are merged in July, which retires an ID, and split again in November.
    crm("2", phone=PHONE),
    erp("2", phone=PHONE),
    steward_request(1, "MERGE", "ERP:2", "CRM:2", made="07-01"),
    review(1, "CRM:2", "ERP:2", "REJECT", decided="11-01"),
    (
        "attribute_rules",
        {"attribute_name": "PHONE", "survivorship_rule": "MOST_RECENT"},
    ),
]


def test_id_retired_in_first_run_resolves_after_third_run(spark, warehouse, tmp_path):
    def make_legacy_row(golden_id, system, created):
        link = {
            "golden_id": golden_id,
            "source_system": system,
            "source_record_id": golden_id,
        }
        return "legacy_identity", {
            **link,
            "is_current": True,
            "created_ts": parse_timestamp(created),
        }

    def run_redirects(run_name):
        input_dir = write_tables(tmp_path / run_name, rows)
        redirects = identities.golden_id_redirects(
            spark, input_dir, warehouse.root
        ).collect()
        return {row.old_golden_id: (row.new_golden_id, row.fate) for row in redirects}

    rows = [crm("A", email="a"), erp("B", email="a"), stripe("C")]
    rows += [make_legacy_row("A", "CRM", "03-01"), make_legacy_row("B", "ERP", "02-01")]
    rows += [
        make_legacy_row("C", "STRIPE", "01-01"),
        make_legacy_row("D", "CRM", "01-01"),
    ]
    unchanged = {"C": ("C", "KEPT"), "D": (None, "GONE")}
    assert run_redirects("first") == {
        "A": ("B", "MERGED"),
        "B": ("B", "KEPT"),
        **unchanged,
    }
    rows.append(stripe("C", email="a"))
    merged = dict.fromkeys("AB", ("C", "MERGED"))
    assert run_redirects("second") == run_redirects("third") == merged | unchanged


def test_upsert_rejects_tables_owned_by_another_job(spark, warehouse, tmp_path):
    input_dir = write_tables(tmp_path, [crm("1", email="a")])
    customer_crosswalk(spark, input_dir, warehouse.root)
    with pytest.raises(SharedTablesError, match="customer_crosswalk"):
        incremental_golden_upsert(spark, input_dir, warehouse.root)
