"""Tests for parsing, normalization and hashing. All values are synthetic."""

import calendar
import csv
import hashlib
import io
import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from kinfold.functions import cleaning, identifiers, temporal
from kinfold.functions.sql import literal
from kinfold.operators import staging
from kinfold.plans import mastering
from kinfold.plans.discovery import BIRTH_DATE_FORMATS
from kinfold.sources.inputs import MissingColumnsError
from tests.support import (
    create_build,
    crm,
    erp,
    frame,
    collect_sorted_rows,
    stripe,
    write_tables,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression builder maps inputs to expected values."""

    def check_cases(builder, cases):
        input_df = frame(spark, "text string", [(text,) for text in cases])
        assert dict(collect_sorted_rows(input_df, "text", builder("text"))) == cases

    return check_cases


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_parses_only_exact_iso_dates_by_default(check):
    invalid = [
        "1990",
        "1990-2-3",
        "1990-02-30",
        "0000-01-01",
        " 1990-02-03",
        "1990-02-03\n",
    ]
    invalid += ["1990-02-03 00:00:00", "１９９０-02-03", "junk", "", None]
    valid = {"2000-02-29": date(2000, 2, 29), "0001-01-01": date(1, 1, 1)}
    check(temporal.lenient_date, valid | dict.fromkeys(invalid))


def test_custom_date_formats_do_not_coerce_invalid_dates(check):
    date_strings = ["03/22/1995", "22-MAR-1995", "22-mar-1995", "19950322"]
    valid = dict.fromkeys(date_strings, date(1995, 3, 22))
    invalid = [
        "22/03/1995",
        "3/22/1995",
        "22-March-1995",
        "31-Apr-1995",
        "19950229",
        "00000101",
    ]
    check(
        lambda text: temporal.lenient_date(text, BIRTH_DATE_FORMATS),
        valid | dict.fromkeys(invalid),
    )


def test_unsupported_date_format_raises():
    with pytest.raises(ValueError, match="'yy'"):
        temporal.lenient_date("text", ["dd.MM.yy"])


def test_timestamp_parsing_drops_timezone_without_conversion(check):
    noon = datetime(2024, 3, 10, 12, 0, 1)
    valid = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T12:00:01Z": noon,
        "2024-03-10 12:00:01-05:00": noon,
        "2024-03-10T12:00:01.9999999999+05:30": noon.replace(microsecond=999_999),
    }
    invalid = [
        "2024-03-10Z",
        "2024-03-10 12:00",
        "2024-03-10 24:00:00",
        "2024-02-30 12:00:01",
    ]
    invalid += [
        "2024-03-10 12:00:01.",
        "2024-03-10 12:00:01 ",
        "0000-00-00 00:00:00",
        "",
        None,
    ]
    check(temporal.lenient_timestamp, valid | dict.fromkeys(invalid))


def test_normalizes_emails_phones_and_names(check):
    check(
        cleaning.folded,
        {" A.B+x@Test.EXAMPLE ": "a.b+x@test.example", "\ta": "\ta", None: None},
    )
    phones = {"+1 (212) 555-0100": "2125550100", "212-555-0100 x12": "2555010012"}
    check(cleaning.phone_digits, {**phones, "n/a": "", None: None})
    check(
        cleaning.plain_name,
        {"O'Neil-Ray": "oneilray", " José  Ray.": "jos  ray", None: ""},
    )


def test_generates_expected_hashes_and_golden_ids(check):
    check(
        identifiers.value_hash,
        {"é": md5("é"), None: "1f5cb5a1e0e7939af681a826646a3074"},
    )
    check(
        lambda text: identifiers.null_safe_hash([text, "1"]),
        {"a": md5("a|1"), None: md5("|1")},
    )
    check(
        lambda text: identifiers.null_propagating_hash([text, "1"]),
        {"": md5("|1"), None: None},
    )
    check(
        lambda text: identifiers.golden_id(text, 12),
        {"CRM:C000000000": "G2B13990B8274"},
    )


def test_parses_calendar_edge_cases_in_every_format(check):
    rng, cases = random.Random(2), {}
    for _ in range(1000):
        year = rng.choice([1, 1582, 1900, 2000, 9999, rng.randint(1, 9999)])
        month = rng.randint(1, 12)
        day = rng.choice([0, 10, 28, 29, 30, 31, 32])
        is_valid = 1 <= day <= calendar.monthrange(year, month)[1]
        date_strings = [
            f"{year:04}-{month:02}-{day:02}",
            f"{month:02}/{day:02}/{year:04}",
            f"{day:02}-{calendar.Month(month).name[:3]}-{year:04}",
            f"{year:04}{month:02}{day:02}",
        ]
        cases |= dict.fromkeys(
            date_strings, date(year, month, day) if is_valid else None
        )
    check(lambda text: temporal.lenient_date(text, BIRTH_DATE_FORMATS), cases)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "${env:HOME}",
        "",
        None,
        True,
        0.1,
        -3,
    ]
    assert collect_sorted_rows(spark.range(1), *map(literal, values)) == [tuple(values)]


def test_latest_version_is_selected_without_merging_older_values(spark):
    rows = [
        crm(
            "1",
            city="old",
            email="a@test.example",
            updated="2024-01-01",
            loaded="09-01",
        ),
        crm("1", city="new", updated="2024-02-01", loaded="03-01"),
        crm("1", city="undated", loaded="12-01"),
    ]
    assert collect_sorted_rows(create_build(spark, rows).current, "city", "email") == [
        ("new", None)
    ]


def test_replayed_and_late_rows_do_not_supersede_current_records(spark):
    existing_rows = [crm("1", updated="2024-02-01"), crm("2", updated="2024-02-01")]
    batch = [
        *existing_rows,
        crm("1", updated="2024-01-01"),
        crm("2", updated="2024-03-01"),
        erp("1"),
    ]
    current_df = create_build(spark, existing_rows).staged
    newer_df = staging.find_superseding_versions(
        create_build(spark, batch).staged, current_df
    )
    assert collect_sorted_rows(newer_df, "source_system", "source_record_id") == [
        ("CRM", "2"),
        ("ERP", "1"),
    ]


def test_staging_exposes_views(spark, tmp_path):
    folder = write_tables(tmp_path, [crm("1"), stripe("2"), stripe(None)])
    mastering.stage_customers(spark, folder)
    mastering.normalize_customers(spark, folder)
    expected_counts = {"staging_crm": 1, "staging_erp": 0, "staging_stripe": 2}
    expected_counts |= {"staging_customers": 3, "intermediate_records": 3}
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts


def test_missing_raw_column_error_names_table_and_column(spark, tmp_path):
    folder = write_tables(tmp_path, [erp("1")])
    path = tmp_path / "erp_customer_raw.parquet"
    pq.write_table(pq.read_table(path).drop_columns("telephone"), path)
    with pytest.raises(MissingColumnsError, match="erp_customer_raw.* telephone"):
        mastering.stage_customers(spark, folder)
