"""Helpers for building test inputs and comparing results. All personal data is synthetic."""

import hashlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kinfold.definitions import load_sql_definition
from kinfold.operators.staging import union_sources
from kinfold.plans.build import Build
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import SCHEMAS
from kinfold.sources.systems import CRM, ERP, STRIPE

TABLE_SCHEMAS = SCHEMAS | {
    source.table: source.raw_schema for source in DEFAULT_SETTINGS.sources
}
STRIPE_ONLY_SETTINGS = Settings(sources=(STRIPE,))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text):
    """Parse ``MM-dd`` and an optional time of day as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def golden_id_of(node):
    """Return the default golden ID for the entity whose minimum node is ``node``."""
    return "G" + hashlib.md5(node.encode()).hexdigest()[:12].upper()


def _raw_row(source, record_id, loaded="01-15", file_id=None, **canonical):
    canonical["source_record_id"] = record_id
    canonical["source_updated_ts"] = canonical.pop("updated", None)
    assert set(canonical) <= set(source.columns.values())
    row = {raw_name: canonical.get(name) for raw_name, name in source.columns.items()}
    metadata = {
        "file_id": file_id or f"{source.name}-{loaded}",
        "ingestion_ts": parse_timestamp(loaded),
        "row_hash": hashlib.md5(repr(row).encode()).hexdigest(),
    }
    return source.table, row | metadata


def crm(record_id, **values):
    """Build a raw CRM row from canonical column values, ``updated`` and ``loaded``."""
    return _raw_row(CRM, record_id, **values)


def erp(record_id, **values):
    """Build a raw ERP row."""
    return _raw_row(ERP, record_id, **values)


def stripe(record_id, **values):
    """Build a raw Stripe customer row."""
    return _raw_row(STRIPE, record_id, **values)


def _parse_key_pair(node_a, node_b):
    parts = (
        part
        for node in (node_a, node_b)
        for part in (node.split(":", 1) if node else (None, None))
    )
    return dict(
        zip(["system_a", "record_id_a", "system_b", "record_id_b"], parts, strict=True)
    )


def review(review_id, node_a, node_b, decision, decided="06-01"):
    """Build a steward review row for a pair of nodes."""
    details = {
        "assigned_to": "steward",
        "decision": decision,
        "decided_ts": parse_timestamp(decided),
    }
    return "suspect_reviews", {
        "review_id": review_id,
        **_parse_key_pair(node_a, node_b),
        **details,
    }


def steward_request(
    request_id, request_type, node_a=None, node_b=None, revokes=None, made="06-01"
):
    """Build a row for a steward's merge, unmerge or detach request."""
    details = {
        "request_type": request_type,
        "revoked_request_id": revokes,
        "requested_ts": parse_timestamp(made),
    }
    return "steward_requests", {
        "request_id": request_id,
        **_parse_key_pair(node_a, node_b),
        **details,
    }


def landed_file(
    file_id, system, lines, status="PENDING", checksum=None, received="12-30"
):
    """Build a file's manifest row and line rows, using the ``file_id`` extension as the format."""
    manifest_row = {
        "file_id": file_id,
        "source_system": system,
        "file_path": f"landing/{file_id}",
        "file_format": file_id.rpartition(".")[2].upper(),
        "checksum": checksum or file_id,
        "load_status": status,
        "received_ts": parse_timestamp(received),
    }
    rows = [("file_manifest", manifest_row)]
    for line_no, text in enumerate(lines, start=1):
        rows.append(
            (
                "landing_lines",
                {"file_id": file_id, "line_no": line_no, "line_text": text},
            )
        )
    return rows


def _arrow_schema(ddl):
    columns = (column.split() for column in ddl.replace("`", "").split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def to_arrow_table(table, rows):
    """Build an Arrow table from the ``(table, row)`` pairs that belong to ``table``."""
    table_rows = [row for name, row in rows if name == table]
    return pa.Table.from_pylist(table_rows, _arrow_schema(TABLE_SCHEMAS[table]))


def write_tables(output_dir, rows, base_dir=None):
    """Write every input table from ``(table, row)`` pairs, prepending any ``base_dir`` rows."""
    output_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        arrow_table = to_arrow_table(table, rows)
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{table}.parquet", columns=arrow_table.column_names
            )
            arrow_table = pa.concat_tables(
                [base_table.cast(arrow_table.schema), arrow_table]
            )
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def frame(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_build(spark, rows, settings=DEFAULT_SETTINGS):
    """Create a ``Build`` from raw source rows."""
    source_dfs = [
        (
            source,
            spark.createDataFrame(
                to_arrow_table(source.table, rows), source.raw_schema
            ),
        )
        for source in settings.sources
    ]
    return Build(union_sources(source_dfs), settings)


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_sorted_rows(df, *columns):
    """Collect the given column expressions (default: all columns) as a sorted list of tuples."""
    return sorted(map(tuple, df.selectExpr(*columns or ["*"]).collect()), key=repr)


def run_reference_sql(name, input_dir):
    """Run a SQL definition in DuckDB over ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        relation = connection.sql(load_sql_definition(name))
        return relation.columns, relation.fetchall()


def get_reference_dicts(name, input_dir):
    """Run a SQL definition and return its rows as dictionaries."""
    columns, rows = run_reference_sql(name, input_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_reference(actual_df, name, input_dir):
    """Assert that a DataFrame matches a SQL definition's result on that definition's columns."""
    columns, expected = run_reference_sql(name, input_dir)
    assert to_multiset(actual_df.select(*columns).collect()) == to_multiset(expected)


def find_connected_components(nodes, edges):
    """Map each node to the minimum node in its connected component using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def assert_valid_clusters(clusters, links, cannot_link=None):
    """Assert that each cluster is connected and labelled with its minimum node.

    If ``cannot_link`` pairs are given, also assert that no pair shares a cluster and that no
    linked clusters can be merged without violating a constraint.
    """
    internal_links = [(a, b) for a, b in links if clusters[a] == clusters[b]]
    assert find_connected_components(clusters, internal_links) == clusters
    if cannot_link is not None:
        conflicts = {
            frozenset(clusters.get(node, node) for node in pair) for pair in cannot_link
        }
        assert all(len(pair) == 2 for pair in conflicts)
        assert {
            frozenset([clusters[a], clusters[b]])
            for a, b in set(links) - set(internal_links)
        } <= conflicts
