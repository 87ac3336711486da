"""Read files from a landing directory as numbered lines and a file manifest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.sql import literal
from kinfold.operators.ingestion import PENDING
from kinfold.operators.joins import aggregate, lookup_join
from kinfold.scratch import materialize
from kinfold.sources.inputs import create_constant_table

# The source directory and file name, which don't depend on the URI used for the landing directory.
_RELATIVE_PATH_SQL = "substring_index({path}, '/', -2)"


def read_landing(
    landing_dir: str, existing_manifest: DataFrame, received_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Read new ``<source>/<name>.csv`` or ``.json`` files into lines and pending manifest entries.

    Files already in ``existing_manifest`` are not opened. The returned DataFrames have the
    ``landing_lines`` and ``file_manifest`` schemas. A file's ID is its URL-decoded name without the
    extension; if that collides with another file's ID, its relative path is used instead.
    """
    spark = existing_manifest.sparkSession
    reader = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.{csv,json}"
    )
    raw_lines = reader.text(landing_dir)
    listing = create_constant_table(
        spark, ([path] for path in raw_lines.inputFiles()), "file_path string"
    )
    new_files = materialize(_assign_file_ids(listing, existing_manifest))
    # Safe to collect: the driver has just listed these paths. Filtering on them prunes whole files.
    new_paths = [row.place for row in new_files.select("place").collect()]
    relative_path = F.expr(_RELATIVE_PATH_SQL.format(path="_metadata.file_path"))
    new_lines = raw_lines.where(relative_path.isin(new_paths)).select(
        relative_path.alias("place"),
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )
    lines = lookup_join(_add_line_numbers(new_lines), new_files, ["place"]).select(
        "file_id", "line_no", "line_text"
    )

    digest_exprs = (
        f"lpad(hex(bit_xor(xxhash64({salt}, line_no, line_text))), 16, '0')"
        for salt in (1, 2)
    )
    checksums = aggregate(
        lines, ["file_id"], f"concat({', '.join(digest_exprs)}) AS checksum"
    )
    manifest = new_files.join(checksums, "file_id", "left").selectExpr(
        "file_id",
        "upper(substring_index(place, '/', 1)) AS source_system",
        "file_path",
        "upper(substring_index(place, '.', -1)) AS file_format",
        "ifnull(checksum, '') AS checksum",
        "CAST(NULL AS BIGINT) AS declared_rows",
        f"'{PENDING}' AS load_status",
        f"{literal(received_ts)} AS received_ts",
        "CAST(NULL AS TIMESTAMP_NTZ) AS loaded_ts",
    )
    return lines, materialize(manifest)


def _assign_file_ids(listing: DataFrame, existing_manifest: DataFrame) -> DataFrame:
    def url_decode(expr: str) -> str:
        return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"

    path_expr = f"{_RELATIVE_PATH_SQL.format(path='file_path')} AS place"
    new_files = listing.selectExpr("*", path_expr).join(
        existing_manifest.selectExpr(path_expr), "place", "anti"
    )
    # Decode twice: Spark reports paths as URIs, so percent escapes in a name are double-encoded.
    stem_expr = url_decode(url_decode("regexp_extract(place, '/(.*)[.]', 1)"))
    files_with_stem = new_files.selectExpr("*", f"{stem_expr} AS stem")
    all_ids = files_with_stem.select("stem").union(existing_manifest.select("file_id"))
    return files_with_stem.join(
        aggregate(all_ids, ["stem"], "count(*) AS claims"), "stem"
    ).selectExpr("place", "file_path", "if(claims = 1, stem, place) AS file_id")


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each file, offsetting each input split by the lines in preceding splits."""
    lines = materialize(
        lines.selectExpr("*", "monotonically_increasing_id() AS position")
    )
    split_key = ["place", "file_block_start"]
    split_stats = aggregate(
        lines, split_key, "max(position) AS last_position", "count(*) AS lines"
    )
    last_line_no = "sum(lines) OVER (PARTITION BY place ORDER BY file_block_start)"
    offsets = split_stats.selectExpr(
        *split_key, f"{last_line_no} - last_position AS line_offset"
    )
    return lookup_join(lines, offsets, split_key).selectExpr(
        "*", "position + line_offset AS line_no"
    )
