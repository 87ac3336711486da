"""Blocking: generate candidate record pairs without a full cross join."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cleaning import is_full_phone
from kinfold.functions.sql import (
    case_when,
    literal,
    literal_list,
    total,
    map_column_values,
)
from kinfold.model import (
    BLOCK_KEY,
    EMAIL_EXACT,
    RECORD_KEY,
    NAME_DOB,
    PAIR_KEY,
    PHONE_EXACT,
)
from kinfold.operators.joins import (
    aggregate,
    exceeds_tile,
    lookup_join,
    prefix_columns,
    split_by_bloom_filter,
    union_by_name,
    tiled_join,
    with_share,
)
from kinfold.scratch import materialize
from kinfold.sources.warehouse import Append

# Maps each rule name to a SQL expression for the blocking key, which is null for skipped rows.
type BlockingRules = Mapping[str, str]

# Raw values: sensitive to case and formatting, and empty or placeholder emails still match.
EXACT_VALUES = {
    EMAIL_EXACT: "email",
    PHONE_EXACT: f"if({is_full_phone('phone_norm')}, phone, NULL)",
    NAME_DOB: "concat(ifnull(full_name, ''), string(date_of_birth))",
}

# Hashed equivalents of EXACT_VALUES, for keys that are stored or displayed.
EXACT_RULES = {
    EMAIL_EXACT: "if(email IS NULL, NULL, email_hash)",
    PHONE_EXACT: f"if({is_full_phone('phone_norm')}, phone_hash, NULL)",
    NAME_DOB: "if(date_of_birth IS NULL, NULL, name_dob_hash)",
}

# Normalized values: insensitive to case and formatting, and blanks never match.
NORMALIZED_RULES = {
    EMAIL_EXACT: "nullif(email_norm, '')",
    PHONE_EXACT: f"if({is_full_phone('phone_norm')}, phone_norm, NULL)",
    NAME_DOB: "concat(nullif(name_norm, ''), string(date_of_birth))",
}


def assign_blocking_keys(
    records: DataFrame,
    rules: BlockingRules = EXACT_RULES,
    carry: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Return one row per record and applicable blocking rule, with the ``carry`` expressions."""
    stack_args = ", ".join(f"{literal(rule)}, {key}" for rule, key in rules.items())
    stack_expr = f"stack({len(rules)}, {stack_args}) AS ({', '.join(BLOCK_KEY)})"
    return records.selectExpr(*carry, stack_expr).where("candidate_key IS NOT NULL")


def block_members(records: DataFrame, rules: BlockingRules = EXACT_RULES) -> DataFrame:
    """Return the distinct record keys in each block, materialized for downstream reuse."""
    return materialize(assign_blocking_keys(records, rules).distinct())


def cross_source_pairs(
    left: DataFrame,
    right: DataFrame,
    systems: Sequence[str],
    block_cols: Sequence[str] = BLOCK_KEY,
    tiled: bool = True,
    eager: bool = True,
) -> DataFrame:
    """Join each left row to the right rows in its block whose source system sorts later.

    Non-block columns are prefixed with ``left_`` and ``right_``. The right system is part of the
    join key, so cost scales with the output pairs: a placeholder shared by millions of records in
    one system produces no same-source comparisons. Disable ``tiled`` only when blocks are known
    to be small. ``eager`` is passed to ``tiled_join``.
    """
    sorted_systems = sorted(systems)
    later_systems = {
        f"left_source_system = {literal(system)}": f"array({literal_list(sorted_systems[index + 1 :])})"
        for index, system in enumerate(sorted_systems[:-1])
    }
    right_systems_expr = case_when(later_systems, "CAST(NULL AS ARRAY<STRING>)")
    left_prefixed = prefix_columns(left, "left_", block_cols).selectExpr(
        "*", f"explode({right_systems_expr}) AS right_source_system"
    )
    right_prefixed = prefix_columns(
        right.where(f"source_system > {literal(sorted_systems[0])}"),
        "right_",
        block_cols,
    )
    join_keys = [*block_cols, "right_source_system"]
    return (
        tiled_join(left_prefixed, right_prefixed, join_keys, eager)
        if tiled
        else left_prefixed.join(right_prefixed, join_keys)
    )


def match_candidates(
    members: DataFrame, systems: Sequence[str], eager: bool = True
) -> DataFrame:
    """Return one row per cross-source record pair and shared block."""
    pairs = cross_source_pairs(members, members, systems, eager=eager)
    return pairs.selectExpr(*PAIR_KEY, "candidate_key", "candidate_rule")


def candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs across blocks."""
    return candidates.selectExpr(*PAIR_KEY).distinct()


def pairs_involving(
    members: DataFrame,
    predicate: str,
    systems: Sequence[str],
    block_cols: Sequence[str] = BLOCK_KEY,
) -> DataFrame:
    """Return the cross-source pairs in which at least one member satisfies ``predicate``.

    The predicate result is part of the join key, so other pairs are never generated.
    """
    partner_kind_expr = (
        f"explode(if({predicate}, array(true, false), array(true))) AS partner_kind"
    )
    left = members.selectExpr("*", partner_kind_expr)
    right = members.selectExpr("*", f"{predicate} AS partner_kind")
    return cross_source_pairs(left, right, systems, [*block_cols, "partner_kind"]).drop(
        "partner_kind"
    )


def match_batch(
    incoming: DataFrame, existing: DataFrame, systems: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Match incoming block members against stored members and against each other.

    ``existing`` contains the stored members of the blocks affected by the batch. Returns the members
    not yet stored and the candidate pairs involving them, each labelled with its ``new_side``.
    """
    combined = union_by_name(
        [
            incoming.selectExpr("*", "true AS is_new"),
            existing.selectExpr("*", "false AS is_new"),
        ]
    )
    members = materialize(
        aggregate(combined, [*RECORD_KEY, *BLOCK_KEY], "bool_and(is_new) AS is_new")
    )
    new_side_expr = case_when(
        {"NOT right_is_new": "'LEFT'", "NOT left_is_new": "'RIGHT'"}, "'BOTH'"
    )
    candidates = pairs_involving(members, "is_new", systems)
    return (
        members.where("is_new").drop("is_new"),
        candidates.selectExpr(*PAIR_KEY, *BLOCK_KEY, f"{new_side_expr} AS new_side"),
    )


def cluster_by_block_key(members: DataFrame) -> Append:
    """Build an ``Append`` of members, partitioned by block key and sorted within each file.

    Unlike a bucket, a partition can have many files, so reads and writes of a hot block are spread
    across tasks.
    """
    cluster_cols = ["candidate_key", "candidate_rule"]
    return Append(
        members.hint("rebalance", *cluster_cols).sortWithinPartitions(
            *cluster_cols, *RECORD_KEY
        ),
        by=cluster_cols,
    )


def find_shared_blocks(
    pairs: DataFrame, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row of cross-source ``pairs`` once per block containing both records."""
    endpoints = pairs.selectExpr(
        "*", f"stack(2, {', '.join(PAIR_KEY)}) AS ({', '.join(RECORD_KEY)})"
    )
    is_shared_expr = "min(source_system) < max(source_system) AS holds_both"
    blocks = aggregate(
        lookup_join(endpoints, members, [*scope, *RECORD_KEY]),
        [*pairs.columns, *BLOCK_KEY],
        is_shared_expr,
    )
    return blocks.where("holds_both").drop("holds_both")


def count_by_system(
    members: DataFrame, group_cols: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Count rows per group, in total (``size``) and per system (``sizes``, in ``systems`` order)."""
    count_exprs = ", ".join(
        f"count_if(source_system = {literal(system)})" for system in systems
    )
    return aggregate(
        members, group_cols, "count(*) AS size", f"array({count_exprs}) AS sizes"
    )


def cross_source_pair_count(
    systems: Sequence[str], numeric_type: str = "bigint"
) -> str:
    """Return SQL that computes a group's cross-source pair count from its ``sizes`` column."""
    index_pairs = combinations(range(len(systems)), 2)
    return total(f"{numeric_type}(sizes[{a}]) * sizes[{b}]" for a, b in index_pairs)


def filter_cross_source_blocks(members: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Drop members of single-source blocks, which produce no pairs.

    Blocks are identified by hash, so collisions may retain a few. ``members`` is scanned twice.
    """
    digest_expr = f"xxhash64({', '.join(BLOCK_KEY)})"
    system_index = map_column_values(
        "source_system", {name: n for n, name in enumerate(systems)}, -1
    )
    blocks = aggregate(
        members,
        [f"{digest_expr} AS digest"],
        f"min({system_index}) < max({system_index}) AS spans",
    )
    return _lookup_by_digest(members, blocks.where("spans"), digest_expr, "semi")


def _lookup_by_digest(
    members: DataFrame, blocks: DataFrame, digest_expr: str, how: str
) -> DataFrame:
    """Join like ``lookup_join``, but compute the members' join key from ``digest_expr``."""
    return members.join(
        blocks, F.expr(f"{digest_expr} = greatest(digest, digest)"), how
    ).drop("digest")


def split_oversized_blocks(
    members: DataFrame, block_cols: Sequence[str], systems: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split members into blocks with too many pairs to enumerate and other blocks that have pairs.

    Block sizes are computed by hash. A collision overestimates size but never splits a block.
    A Bloom filter drops most members of blocks with no pairs before the shuffle.
    """
    digest_expr = f"xxhash64({', '.join(block_cols)})"
    pair_count = cross_source_pair_count(systems, "double")
    sizes = count_by_system(members, [f"{digest_expr} AS digest"], systems).where(
        f"{pair_count} > 0"
    )
    block_flags = materialize(
        sizes.selectExpr("digest", f"{exceeds_tile(pair_count)} AS is_crowded")
    )
    prefiltered, _ = split_by_bloom_filter(members, digest_expr, block_flags)
    flagged = materialize(
        _lookup_by_digest(prefiltered, block_flags, digest_expr, "inner")
    )
    oversized = flagged.where("is_crowded")
    regular = flagged.where("NOT is_crowded")
    return oversized.drop("is_crowded"), regular.drop("is_crowded")


def block_size_profile(members: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Report per-system key counts and the pair count for each block with at least two keys."""
    sizes = count_by_system(members, BLOCK_KEY, systems).where("size > 1")
    blocks = sizes.selectExpr(
        *BLOCK_KEY,
        *(
            f"sizes[{index}] AS `{name.lower()}_keys`"
            for index, name in enumerate(systems)
        ),
        f"{cross_source_pair_count(systems)} AS pair_count",
    )
    return with_share(blocks, "pair_count", "pair_share", of=["candidate_rule"])


def capped_candidates(
    members: DataFrame, systems: Sequence[str], max_block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs from blocks up to ``max_block_size``, and the skipped larger blocks."""
    sizes = aggregate(members, BLOCK_KEY, "count(*) AS block_size")
    skipped_blocks = materialize(sizes.where(f"block_size > {max_block_size}"))
    eligible_members = materialize(
        lookup_join(members, skipped_blocks, BLOCK_KEY, "anti")
    )
    rules_expr = (
        "array_join(sort_array(collect_set(candidate_rule)), ',') AS candidate_rules"
    )
    return (
        aggregate(match_candidates(eligible_members, systems), PAIR_KEY, rules_expr),
        skipped_blocks,
    )


def find_within_source_duplicates(current_records: DataFrame) -> DataFrame:
    """Find record keys that share a normalized value with others in the same source system.

    Each row has its group's size and minimum id, so a group of n keys yields n rows, not pairs.
    """
    members = materialize(assign_blocking_keys(current_records, NORMALIZED_RULES))
    group_cols = ["source_system", *BLOCK_KEY]
    groups = aggregate(
        members,
        group_cols,
        "count(*) AS group_size",
        "min(source_record_id) AS first_record_id",
    )
    return lookup_join(members, groups.where("group_size > 1"), group_cols).selectExpr(
        *RECORD_KEY, "candidate_rule AS match_rule", "group_size", "first_record_id"
    )
