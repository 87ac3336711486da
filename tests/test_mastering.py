"""Tests for survivorship, data quality checks and refresh on small synthetic customer datasets."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from kinfold import cli, tables
from kinfold.catalog import jobs
from kinfold.plans.mastering import MARTS, master_customers, publish_marts
from kinfold.settings import DEFAULT_SETTINGS
from kinfold.sources.systems import SUPPORT
from tests.support import (
    create_build,
    crm,
    erp,
    frame,
    golden_id_of,
    collect_sorted_rows,
    stripe,
    write_tables,
)


def small_business():
    """Build 33 records: 11 people, one with a suspect CRM match, plus a same-name non-match."""
    rows = [stripe("namesake", full_name="Person 0", email="other@test.example")]
    for n in range(11):
        contact = {"email": f"{n}@test.example", "phone": f"555-010-{n:04}"}
        person = {
            "first_name": "Person",
            "last_name": str(n),
            "date_of_birth": f"{1970 + n}-01-01",
        }
        rows.append(erp(f"E{n}", **person, **contact))
        rows.append(stripe(f"S{n}", full_name=f"Person {n}", **contact))
        if n < 10:
            rows.append(crm(f"C{n}", **person, **(contact if n < 9 else {})))
    return rows


def test_master_customers_publishes_tables_and_views(spark, warehouse, tmp_path):
    golden_df = master_customers(
        spark, write_tables(tmp_path, small_business()), warehouse.root
    )
    assert golden_df.count() == 13
    assert all(map(warehouse.has, [*MARTS, tables.RECONCILIATION, tables.RUN_AUDIT]))
    rule_counts_df = spark.sql(
        "SELECT match_rule, count(*) FROM intermediate_match_scores GROUP BY ALL"
    )
    assert dict(collect_sorted_rows(rule_counts_df)) == {
        "EMAIL_EXACT": 29,
        "NAME_DOB": 1,
    }
    assert spark.table("intermediate_entity_assignments").count() == 33


def test_survivorship_is_applied_per_attribute(spark):
    rows = [
        crm("1", email="a", first_name="Ada", city="", updated="2020-01-01"),
        crm("2", email="a", first_name="Undated", phone="1"),
        erp("1", email="a", first_name="A.", last_name="Quill", city="Testby"),
        stripe("1", email="a", full_name="Newest", country="US", updated="2024-01-01"),
    ]
    columns = [
        "first_name",
        "full_name",
        "city",
        "phone",
        "country",
        "name_source_system",
    ]
    golden_df = create_build(spark, rows).golden
    assert collect_sorted_rows(golden_df, *columns) == [
        ("Ada", "A. Quill", "", "1", "US", "ERP")
    ]


def test_unranked_sources_sort_last_and_null_timestamps_can_sort_first(spark):
    rows = [
        crm("1", email="a", country="unranked"),
        erp("1", email="a", country="dated", updated="2024-01-01"),
        *[erp("2", email="a", country="undated")] * 2,
    ]
    settings = replace(DEFAULT_SETTINGS, priorities={"ERP": 7}, undated_first=True)
    countries_df = create_build(spark, rows, settings).lineage.where(
        "attribute_name = 'COUNTRY'"
    )
    assert collect_sorted_rows(
        countries_df, "attribute_value", "source_priority", "is_survivor"
    ) == [
        ("dated", 7, False),
        ("undated", 7, False),
        ("undated", 7, True),
        ("unranked", None, False),
    ]


def test_adding_source_preserves_existing_priority_order():
    settings = DEFAULT_SETTINGS.with_source(SUPPORT, first_for=("email",))
    order = {
        attribute: sorted(settings.systems, key=settings.priorities_for(attribute).get)
        for attribute in ("email", "phone")
    }
    assert order["email"] == ["SUPPORT", *DEFAULT_SETTINGS.systems]
    assert order["phone"] == [*DEFAULT_SETTINGS.systems, "SUPPORT"]
    with pytest.raises(ValueError, match="distinct"):
        settings.with_source(SUPPORT)


@pytest.fixture(scope="module")
def damaged(spark):
    """Return tables with a valid first row followed by deliberate data quality violations."""
    link_schema = "golden_id string, source_system string, source_record_id string, is_current boolean"
    keys = [
        ("CRM", "sound"),
        ("WEB", "lost"),
        ("CRM", "twice"),
        ("CRM", "twice"),
        (None, None),
    ]
    identity = [
        ("G1", "CRM", "sound", True),
        ("G1", "CRM", "twice", True),
        ("G2", "CRM", "twice", True),
        ("G1", "CRM", "unsure", True),
        ("G2", "CRM", "unsure", None),
        (None, None, None, True),
    ]
    crosswalk = [identity[0], identity[1], identity[1], (None, "CRM", "blank", True)]
    lineage = [("G1", "CITY", True), *[("G1", "EMAIL", True)] * 2, (None, None, False)]
    lineage_schema = "golden_id string, attribute_name string, is_survivor boolean"
    priority = [("CRM", 1), ("CRM", 2), (None, None)]
    return {
        "staged": frame(spark, "source_system string, source_record_id string", keys),
        "identity": frame(spark, link_schema, identity),
        "crosswalk": frame(spark, link_schema, crosswalk),
        "lineage": frame(spark, lineage_schema, lineage),
        "golden": frame(
            spark, "golden_id string", [("G1",), ("G2",), ("G2",), (None,), (None,)]
        ),
        "priority": frame(spark, "source_system string, priority int", priority),
    }


def test_cli_lists_and_runs_jobs(warehouse, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "match_keys: Give every row" in capsys.readouterr().out
    path_args = [
        "--input",
        write_tables(tmp_path / "in", [crm("1")]),
        "--output",
        warehouse.root,
    ]
    assert cli.main(["run", "match_keys", *path_args]) == 0
    assert collect_sorted_rows(
        warehouse.read("results.match_keys"), "qualified_id"
    ) == [("CRM:1",)]


def test_build_reports_golden_id_collisions(spark, warehouse, caplog):
    unrelated_rows = [crm(str(i), email=str(i)) for i in range(17)]
    publish_marts(
        create_build(spark, unrelated_rows, replace(DEFAULT_SETTINGS, id_width=1)),
        warehouse,
    )
    entities_per_id = Counter(golden_id_of(f"CRM:{i}")[:2] for i in range(17))
    reported = {row.golden_id for row in warehouse.read(tables.SHARED_IDS).collect()}
    assert reported == {
        golden_id for golden_id, count in entities_per_id.items() if count > 1
    }
    assert "share golden ids" in caplog.text


def test_lineage_records_survivorship_rule_and_version_per_attribute(spark):
    rows = [
        crm("1", email="a", city="Rare"),
        *(erp(n, email="a", city="Usual") for n in "12"),
    ]
    settings = DEFAULT_SETTINGS.with_attribute_rules(
        [("ADDRESS", "MOST_FREQUENT", None)]
    )
    build = create_build(
        spark, rows, replace(settings, rule_version="v7", survivorship_version="s2")
    )
    columns = ["attribute_value", "survivorship_rule", "survivorship_rule_version"]
    assert collect_sorted_rows(build.lineage.where("is_survivor"), *columns) == [
        ("Usual", "MOST_FREQUENT", "s2"),
        ("a", "SOURCE_PRIORITY_THEN_RECENCY", "s2"),
    ]
