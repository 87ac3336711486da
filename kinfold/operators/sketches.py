"""Approximate statistics from small, mergeable sketches, without shuffling the input records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identifiers import node_id
from kinfold.functions.sql import literal, literal_list
from kinfold.functions.temporal import format_year_month, seconds_between
from kinfold.model import BLOCK_KEY, EMAIL_EXACT, PHONE_EXACT
from kinfold.operators import blocking
from kinfold.operators.joins import aggregate

# 2**15 registers give a standard error of 0.6%.
HLL_PRECISION = 15

# The rank error of each quantile is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

_COUNTED_FIELDS = {
    "record_key": node_id(),
    "email": blocking.NORMALIZED_RULES[EMAIL_EXACT],
    "phone": blocking.NORMALIZED_RULES[PHONE_EXACT],
    "name": "nullif(name_norm, '')",
}
_SOURCE_MONTH = ["source_system", f"{format_year_month('ingestion_ts')} AS load_month"]


def build_cardinality_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch and an exact non-null count per field, source and load month."""
    values = records.selectExpr(
        *_SOURCE_MONTH, *(f"{sql} AS {name}" for name, sql in _COUNTED_FIELDS.items())
    )
    sketch_exprs = ", ".join(
        f"struct({literal(name)} AS field_name, count({name}) AS value_count,"
        f" hll_sketch_agg({name}, {HLL_PRECISION}) AS sketch)"
        for name in _COUNTED_FIELDS
    )
    monthly_sketches = aggregate(
        values, ["source_system", "load_month"], f"array({sketch_exprs}) AS summaries"
    )
    return monthly_sketches.selectExpr(
        "source_system", "load_month", "inline(summaries)"
    ).where("value_count > 0")


def merge_cardinality_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of ``build_cardinality_sketches`` into approximate distinct counts.

    Totals over a dimension are labeled ``ALL``.
    """
    cube = sketches.cube("field_name", "source_system", "load_month").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
    return cube.where("field_name IS NOT NULL").selectExpr(
        "field_name",
        "ifnull(source_system, 'ALL') AS source_system",
        "ifnull(load_month, 'ALL') AS load_month",
        "value_count",
        "least(estimate, value_count) AS approx_distinct",
    )


def find_hot_block_keys(
    records: DataFrame,
    min_share: float,
    rules: blocking.BlockingRules = blocking.EXACT_RULES,
) -> DataFrame:
    """Find the blocking keys that account for at least ``min_share`` of their rule's rows.

    A frequent-items sketch yields a few candidate keys per rule, with no false negatives. A second
    scan counts only those, so the long tail of rare keys is never shuffled.
    """
    keys = records.selectExpr(*(f"{sql} AS {rule}" for rule, sql in rules.items()))
    # Nulls occupy one slot in the sketch, so halve the support threshold to leave room for them.
    frequent_items = keys.stat.freqItems(list(rules), min_share / 2).first()
    candidate_keys = [
        key for rule_keys in frequent_items for key in rule_keys if key is not None
    ]
    candidate_key_expr = f"if(candidate_key IN ({literal_list([*candidate_keys, None])}), candidate_key, NULL)"
    counts = aggregate(
        blocking.assign_blocking_keys(keys, {rule: rule for rule in rules}, carry=()),
        ["candidate_rule", f"{candidate_key_expr} AS candidate_key"],
        "count(*) AS approx_rows",
    )
    return counts.selectExpr(
        *BLOCK_KEY,
        "sum(approx_rows) OVER (PARTITION BY candidate_rule) AS rule_rows",
        "approx_rows",
    ).where(f"candidate_key IS NOT NULL AND approx_rows >= {min_share:.9f} * rule_rows")


def compute_lag_quantiles(
    staged: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of ingestion lag, in seconds, per source and load month."""
    lag_expr = seconds_between("source_updated_ts", "ingestion_ts")
    quantiles_expr = f"percentile_approx(lag, array({literal_list(quantiles.values())}), {QUANTILE_ACCURACY})"
    monthly_quantiles = aggregate(
        staged.selectExpr(*_SOURCE_MONTH, f"{lag_expr} AS lag"),
        ["source_system", "load_month"],
        "count(lag) AS row_count",
        *(
            f"{quantiles_expr}[{index}] AS {name}"
            for index, name in enumerate(quantiles)
        ),
    )
    return monthly_quantiles.where("row_count > 0")
