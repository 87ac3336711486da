"""Skew-resistant joins and per-group operations."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.model import RECORD_KEY, LEFT_KEY, RIGHT_KEY
from kinfold.scratch import materialize

# Rows per side of a tile. A join key with more pairs than fit in one tile is split across tiles.
TILE_SIDE = 128
# Maximum strips (salt buckets) per side. Beyond this, tiles grow instead to bound row replication.
MAX_STRIPS = 1024
_TILE_COLUMNS = ["left_strip", "right_strip"]

# Compared against the size of the rows cast to strings.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# A file path hash, a row range index, and a bitmap of the 64 rows in that range.
_BITMAP_ROW_BYTES = 24
_ROW_RANGE_COLUMNS = ["stored_file", "stored_stretch"]
ROW_POSITION_COLUMNS = [*_ROW_RANGE_COLUMNS, "stored_bit"]

# The Bloom filter is a table of indexed 64-bit words. Each key sets three bits in one word.
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_WORD_BYTES = 16

# Rows are replicated in batches of this size to bound array length for hot keys.
COPIES_PER_RUN = 100_000

# Target partition size for ``apply_per_group``. Groups over half this size are treated as skewed.
ROWS_PER_TASK = 50_000
# Partition size multiplier for tasks that only sort or write their rows.
LIGHT_WORK = 10


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``exclude``."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))


def aggregate(rows: DataFrame, by: Sequence[str], *figures: str) -> DataFrame:
    """Group on ``by`` and compute the aggregates in ``figures``. Both are SQL expressions."""
    return rows.groupBy(*map(F.expr, by)).agg(*map(F.expr, figures))


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per join key.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle, which is
    not true of a table just aggregated on the join key. Wrapping its key in ``greatest`` forces a
    separate shuffle on that side without changing the values.
    """
    columns = [
        f"greatest(`{name}`, `{name}`) AS `{name}`" if name in on else f"`{name}`"
        for name in table.columns
    ]
    return rows.join(table.selectExpr(*columns), list(on), how)


def with_pair_columns(
    pairs: DataFrame, records: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join ``records`` on both keys of each pair, adding ``left_*`` and ``right_*`` columns."""
    with_left = lookup_join(
        pairs, prefix_columns(records, "left_", scope), [*scope, *LEFT_KEY]
    )
    return lookup_join(
        with_left, prefix_columns(records, "right_", scope), [*scope, *RIGHT_KEY]
    )


def with_pair_rows(
    pairs: DataFrame, rows: DataFrame, scope: Sequence[str] = (), eager: bool = True
) -> DataFrame:
    """Join like ``with_pair_columns``, using tiled joins to handle any number of rows per key.

    See ``tiled_join`` for ``eager``.
    """
    key_counts = aggregate(rows, [*scope, *RECORD_KEY], "count(*) AS size")
    if eager and key_counts.where(f"size > {TILE_SIDE}").isEmpty():
        return with_pair_columns(pairs, rows, scope)
    for prefix, key in (("left_", LEFT_KEY), ("right_", RIGHT_KEY)):
        pairs = materialize(pairs) if eager else pairs
        pairs = tiled_join(
            pairs, prefix_columns(rows, prefix, scope), [*scope, *key], eager
        )
    return pairs


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise a table and, if it is small enough, add a broadcast hint to avoid a shuffle."""
    return _measure_and_broadcast(table)[0]


def _measure_and_broadcast(table: DataFrame) -> tuple[DataFrame, int]:
    table = materialize(table)
    size_bytes = _estimate_size_bytes(table)
    return (
        F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table
    ), size_bytes


def _estimate_size_bytes(table: DataFrame) -> int:
    return table.selectExpr("ifnull(sum(octet_length(string(struct(*)))), 0)").first()[
        0
    ]


def filter_by_keys(parquet_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe ``semi`` or ``anti`` join to rows read directly from Parquet.

    A small key set is broadcast. Otherwise, only the stored keys and their row positions are
    shuffled to build bitmaps, which filter the full rows as they are read.
    ``keys`` is read twice.
    """
    key_expr = f"struct({', '.join(keys.columns)}) AS sought"
    keys = keys.selectExpr(key_expr)
    if _estimate_size_bytes(keys) <= MAX_BROADCAST_BYTES:
        return (
            parquet_df.selectExpr("*", key_expr)
            .join(F.broadcast(keys), "sought", how)
            .drop("sought")
        )
    indexed = with_row_positions(parquet_df).selectExpr("*", key_expr)
    bitmaps = _build_position_bitmaps(lookup_join(indexed, keys, ["sought"], "semi"))
    predicate = f"ifnull(found_bits & stored_bit, 0) {'!=' if how == 'semi' else '='} 0"
    return (
        indexed.join(bitmaps, _ROW_RANGE_COLUMNS, "left")
        .where(predicate)
        .select(*parquet_df.columns)
    )


def with_row_positions(parquet_df: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to rows read directly from Parquet."""
    return parquet_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS stored_file",
        "_metadata.row_index DIV 64 AS stored_stretch",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS stored_bit",
    )


def select_rows_at_positions(
    indexed: DataFrame, positions: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Filter ``with_row_positions`` output to ``positions`` and add their ``carry`` columns.

    The rows are not shuffled as long as adjacent rows mostly share the same ``carry`` values.
    """
    joined = indexed.join(_build_position_bitmaps(positions, carry), _ROW_RANGE_COLUMNS)
    return joined.where("found_bits & stored_bit != 0").drop(
        *ROW_POSITION_COLUMNS, "found_bits"
    )


def _build_position_bitmaps(
    positions: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    bitmaps = materialize(
        aggregate(
            positions, [*_ROW_RANGE_COLUMNS, *carry], "bit_or(stored_bit) AS found_bits"
        )
    )
    return (
        F.broadcast(bitmaps)
        if bitmaps.count() * _BITMAP_ROW_BYTES <= MAX_BROADCAST_BYTES
        else bitmaps
    )


def split_by_bloom_filter(
    rows: DataFrame, hash_expr: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, without shuffling them.

    The 64-bit ``hash_expr`` is tested against a broadcast Bloom filter built from the ``digest``
    column of ``keys``, which is read twice. The filter's size is capped, so its false positive
    rate rises once it reaches capacity.
    """
    num_words = max(
        1,
        min(
            keys.count() // _BLOOM_KEYS_PER_WORD,
            MAX_BROADCAST_BYTES // _BLOOM_WORD_BYTES,
        ),
    )

    def word_index_sql(value: str) -> str:
        return f"pmod(shiftright({value}, 18), {num_words})"

    def bitmask_sql(value: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({value}, {n}) & 63))" for n in (0, 6, 12)
        )

    unset_bits_expr = f"~bit_or({bitmask_sql('digest')}) AS unset_bits"
    bloom_filter = F.broadcast(
        materialize(
            aggregate(
                keys, [f"{word_index_sql('digest')} AS sieve_word"], unset_bits_expr
            )
        )
    )
    might_match = F.expr(
        f"{word_index_sql(hash_expr)} = sieve_word AND ({bitmask_sql(hash_expr)}) & unset_bits = 0"
    )
    return rows.join(bloom_filter, might_match, "semi"), rows.join(
        bloom_filter, might_match, "anti"
    )


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` that keeps nearly all unmatched rows out of the shuffle.

    ``table`` is materialised eagerly and ``rows`` is read twice. Their join key types must match.
    """
    table = materialize(table)
    if _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES // 16:
        return lookup_join(rows, F.broadcast(table), on, "left")
    hash_expr = f"xxhash64({', '.join(on)})"
    candidates, unmatched = split_by_bloom_filter(
        rows, hash_expr, table.selectExpr(f"{hash_expr} AS digest")
    )
    return union_by_name([lookup_join(candidates, table, on, "left"), unmatched])


def apply_per_group(
    rows: DataFrame,
    by: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    compute_crowded: Callable[[DataFrame], DataFrame] | None = None,
    is_light: bool = False,
) -> DataFrame:
    """Apply a per-group transformation, such as an aggregation with wide results.

    When most groups have only a row or two, partial aggregates are larger than the input. The
    input is therefore repartitioned first, to a fixed target size that is larger if ``is_light``
    is set. Skewed groups skip the repartition so they can be reduced map-side. Pass
    ``compute_crowded`` to handle them if ``compute`` would move a whole group into one task.
    ``rows`` is read several times.
    """
    group_hash = f"xxhash64({', '.join(by)})"
    group_sizes = aggregate(rows, [f"{group_hash} AS digest"], "count(*) AS size")
    skewed_key_expr = f"if(size > {ROWS_PER_TASK // 2}, digest, NULL) AS crowd"
    totals = materialize(aggregate(group_sizes, [skewed_key_expr], "sum(size) AS size"))
    skewed_key_count, row_count = totals.selectExpr(
        "count(crowd)", "ifnull(sum(size), 0)"
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, row_count // ROWS_PER_TASK // (LIGHT_WORK if is_light else 1)
    )
    if skewed_key_count == 0:
        return compute(rows.repartition(num_partitions, *by))
    skewed_keys = broadcast_if_small(totals.select("crowd"))
    is_skewed = F.expr(f"{group_hash} = crowd")
    non_skewed_rows = rows.join(skewed_keys, is_skewed, "anti").repartition(
        num_partitions, *by
    )
    skewed_rows = rows.join(skewed_keys, is_skewed, "semi")
    return compute(non_skewed_rows).unionByName(
        (compute_crowded or compute)(skewed_rows)
    )


def coalesce_checkpoint(df: DataFrame) -> DataFrame:
    """Coalesce a checkpointed ``apply_per_group`` result to reduce the number of output files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, df.rdd.getNumPartitions() // LIGHT_WORK))


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into batches across partitions."""
    rows = materialize(rows)
    offsets_expr = f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN}L)) AS made"
    split_batches = (
        rows.where(f"copies > {COPIES_PER_RUN}")
        .selectExpr("*", offsets_expr)
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copies", F.expr(f"least(copies - made, {COPIES_PER_RUN})"))
    )
    batches = rows.where(f"copies <= {COPIES_PER_RUN}").union(
        split_batches.drop("made")
    )
    return batches.selectExpr("*", "explode(array_repeat(0, int(copies))) AS n").drop(
        "copies", "n"
    )


def with_share(
    rows: DataFrame, value_column: str, name: str, of: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its ``of`` group's ``value_column`` total, or null if that is zero.

    Totals are joined back because a window would move a whole group into one partition.
    """
    rows = materialize(rows)
    if not of:
        return rows.withColumn(
            name, F.try_divide(value_column, rows.select(F.sum(value_column)).scalar())
        )
    with_totals = lookup_join(
        rows, aggregate(rows, of, f"sum({value_column}) AS whole"), of
    )
    return with_totals.selectExpr(
        *rows.columns, f"try_divide({value_column}, whole) AS {name}"
    )


def get_first_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by`` with nulls first.

    Unlike a ranking window, this reduces each group before the shuffle.
    """
    return _select_row_per_group(rows, by, "min_by", order_by)


def get_last_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorted by ``order_by`` with nulls first."""
    return _select_row_per_group(rows, by, "max_by", order_by)


def _select_row_per_group(
    rows: DataFrame, by: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in by)
    selected = aggregate(
        rows,
        by,
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS chosen",
    )
    return selected.selectExpr(
        *(name if name in by else f"chosen.`{name}`" for name in rows.columns)
    )


def exceeds_tile(pair_count: str) -> str:
    """Return a SQL predicate for whether a key produces too many pairs for a single task."""
    return f"{pair_count} > {TILE_SIDE * TILE_SIDE}"


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], eager: bool = True
) -> DataFrame:
    """Run a many-to-many inner join, salting keys with high fan-out.

    AQE considers only a join's input size, so it would leave such a key in one task. Here the
    key's rows are hashed into salt buckets (strips) on both sides, and each combination of buckets
    (a tile) is joined separately. Every pair falls in exactly one tile. Both inputs are read twice.

    With ``eager``, skewed keys are computed immediately, which makes the join cheaper. Otherwise
    evaluation is fully lazy, which suits views.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    key_counts = aggregate(
        tagged_keys, on, "count_if(is_left) AS lefts", "count_if(NOT is_left) AS rights"
    )
    salt_counts = key_counts.where(exceeds_tile("double(lefts) * rights")).selectExpr(
        *on,
        f"int(least(ceil(lefts / {TILE_SIDE}), {MAX_STRIPS})) AS left_strips",
        f"int(least(ceil(rights / {TILE_SIDE}), {MAX_STRIPS})) AS right_strips",
    )
    salt_counts, size_bytes = (
        _measure_and_broadcast(salt_counts) if eager else (salt_counts, None)
    )
    # Force a sort-merge join: a broadcast would skip the shuffle that spreads pairs across tasks.
    if size_bytes == 0:
        return left.hint("merge").join(right, list(on))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tiles = lookup_join(
            rows, salt_counts, on, "inner" if eager else "left"
        ).selectExpr(
            *rows.columns,
            f"pmod(hash({', '.join(rows.columns)}), ifnull({side}_strips, 1)) AS {side}_strip",
            f"explode(sequence(0, ifnull({other_side}_strips, 1) - 1)) AS {other_side}_strip",
        )
        # An explicit partition count stops AQE from coalescing the small tiles.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            tiles.repartition(num_partitions, *on, *_TILE_COLUMNS) if eager else tiles
        )

    left_tiles = assign_tiles(left, "left", "right").hint("merge")
    pairs = left_tiles.join(
        assign_tiles(right, "right", "left"), [*on, *_TILE_COLUMNS]
    ).drop(*_TILE_COLUMNS)
    if not eager:
        return pairs
    left, right = (lookup_join(rows, salt_counts, on, "anti") for rows in (left, right))
    return pairs.unionByName(left.hint("merge").join(right, list(on)))
