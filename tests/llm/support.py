"""Helpers for building small synthetic corpora and computing reference results."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    bucket cell copies digest ids kept key limits node offset original piece removed row score
    sequence_id shard size start version""".split()


def with_conflicting_columns(df):
    """Add any missing ``CLASHING_COLUMNS``, plus a column whose name requires quoting."""
    missing_columns = [
        name for name in [*CLASHING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("mine")))


def documents(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows with conflicting columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    )


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``num_words`` space-separated random words from the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def run_reference_query(query, corpus_dir):
    """Run a DuckDB query against the documents in ``corpus_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def duplicate_byte_mask(rows, window):
    """Return a mask per ``(doc_id, text)`` row, in order, marking bytes in already seen windows."""
    seen, masks = set(), []
    for _, text in rows:
        data = (text or "").encode()
        mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        masks.append(mask)
    return masks


def remove_masked_bytes(text, mask):
    """Return the UTF-8 bytes of ``text`` with the masked bytes removed."""
    return bytes(
        byte
        for byte, is_masked in zip((text or "").encode(), mask, strict=True)
        if not is_masked
    )
