"""Building the match graph from records, and deriving a node's neighbours from its link groups."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame

from kinfold.functions.identifiers import node_id
from kinfold.functions.sql import literal, map_column_values
from kinfold.model import EMAIL_EXACT, LEFT_KEY, MATCH_RULES, PHONE_EXACT, RIGHT_KEY
from kinfold.operators import blocking, scoring
from kinfold.operators.joins import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    apply_per_group,
    sparse_lookup_join,
    union_by_name,
)
from kinfold.operators.staging import HAS_ID, add_qualified_record_id, get_record_keys
from kinfold.scratch import materialize, stash

RULE_RANKS = {rule: rank for rank, rule in enumerate(MATCH_RULES)}

LEFT_NODE = node_id(*LEFT_KEY)
RIGHT_NODE = node_id(*RIGHT_KEY)

_HOPS_PER_PLAN = 3
_SPANS_SYSTEMS = "array_min(lowest) < array_max(lowest)"


def build_graph_nodes(records: DataFrame) -> DataFrame:
    """Return one row per distinct key with its ``node`` id, including unmatched keys."""
    return add_qualified_record_id(get_record_keys(records), "node")


def select_block_rules(rules: Sequence[str]) -> list[str]:
    """Return the linking ``rules`` whose blocks can be used directly as link groups.

    In an email block every cross-source pair matches by email. In a phone block each matches by
    phone or by email, so the block is fully linked only if email is also a linking rule.
    """
    return list(takewhile(lambda rule: rule in rules, [EMAIL_EXACT, PHONE_EXACT]))


def build_link_groups(
    records: DataFrame,
    rules: Sequence[str],
    systems: Sequence[str],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the graph that links two keys if one of ``rules`` decides a match between their rows.

    The result may contain duplicate rows and single-system groups, which link nothing. Records
    that differ in any of ``scope_cols`` belong to separate graphs.
    """
    block_rules = select_block_rules(rules)
    pairwise_rules = [rule for rule in rules if rule not in block_rules]
    link_dfs = []
    if block_rules:
        blocking_keys = {rule: blocking.EXACT_VALUES[rule] for rule in block_rules}
        passthrough_cols = [*scope_cols, "source_system", f"{node_id()} AS node"]
        rank_expr = map_column_values("candidate_rule", RULE_RANKS)
        link_dfs.append(
            blocking.assign_blocking_keys(
                records.where(HAS_ID), blocking_keys, passthrough_cols
            ).selectExpr(
                *scope_cols,
                f"concat(string({rank_expr}), candidate_key) AS link_group",
                f"{rank_expr} AS rule_rank",
                "source_system",
                "node",
            )
        )
    if pairwise_rules or not block_rules:
        versions = scoring.deduplicate_versions(records, scope_cols)
        matches = scoring.find_matches_decided_by(
            versions, pairwise_rules, systems, scope_cols
        )
        link_dfs.append(
            materialize(
                pairs_to_link_groups(
                    matches, map_column_values("match_rule", RULE_RANKS), scope_cols
                )
            )
        )
    return union_by_name(link_dfs)


def pairs_to_link_groups(
    pairs: DataFrame, rank_expr: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert cross-source key pairs to two-node link groups, ranked by ``rank_expr``."""
    endpoints = f"left_source_system, {LEFT_NODE}, right_source_system, {RIGHT_NODE}"
    return pairs.selectExpr(
        *scope_cols,
        f"md5(concat(md5({LEFT_NODE}), {RIGHT_NODE})) AS link_group",
        f"{rank_expr} AS rule_rank",
        f"stack(2, {endpoints}) AS (source_system, node)",
    )


def pairs_to_edges(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert key pairs to ``(node, neighbour)`` edges."""
    return pairs.selectExpr(
        f"{LEFT_NODE} AS node", f"{RIGHT_NODE} AS neighbour", *passthrough_cols
    )


def aggregate_per_system(agg_func: str, value_expr: str, systems: Sequence[str]) -> str:
    """Return SQL for an array with one aggregate, such as ``min``, of ``value_expr`` per system."""
    agg_exprs = (
        f"{agg_func}({value_expr}) FILTER (WHERE source_system = {literal(system)})"
        for system in systems
    )
    return f"array({', '.join(agg_exprs)})"


def mask_own_system(array_expr: str, systems: Sequence[str]) -> str:
    """Return SQL that nulls out the row's own system in an ``aggregate_per_system`` array."""
    masked_exprs = (
        f"if(source_system = {literal(system)}, NULL, {array_expr}[{index}])"
        for index, system in enumerate(systems)
    )
    return f"array({', '.join(masked_exprs)})"


def with_lowest_nodes(
    links: DataFrame, systems: Sequence[str], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows of cross-system groups and add the group's minimum node per system (``lowest``)."""
    group_cols = [*scope_cols, "link_group"]
    groups = aggregate(
        links, group_cols, f"{aggregate_per_system('min', 'node', systems)} AS lowest"
    )
    return lookup_join(links, groups.where(_SPANS_SYSTEMS), group_cols)


def _build_memberships(
    links: DataFrame, systems: Sequence[str], scope_cols: Sequence[str]
) -> DataFrame:
    """Compute ``with_lowest_nodes`` in one shuffle, colocating a row's scopes for compression."""
    group_cols = ["link_group", *scope_cols]
    min_nodes_expr = f"{aggregate_per_system('min', 'node', systems)} AS lowest"

    def compute_with_collect(df: DataFrame) -> DataFrame:
        groups = aggregate(
            df,
            group_cols,
            min_nodes_expr,
            "collect_set(struct(source_system, node)) AS seats",
        )
        return groups.where(_SPANS_SYSTEMS).selectExpr(
            *group_cols, "inline(seats)", "lowest"
        )

    def compute_with_join(df: DataFrame) -> DataFrame:
        return with_lowest_nodes(df, systems, scope_cols)

    links = links.select(*group_cols, "source_system", "node")
    return apply_per_group(
        links,
        ["link_group"],
        compute_with_collect,
        compute_crowded=compute_with_join,
        is_light=True,
    )


def build_graph_edges(
    links: DataFrame, systems: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Build an edge from each node to its link group's minimum node, preserving connectivity."""
    memberships = with_lowest_nodes(links, systems)
    return memberships.selectExpr(
        "node", "array_min(lowest) AS neighbour", *passthrough_cols
    )


def propagate_labels(
    links: DataFrame,
    systems: Sequence[str],
    max_hops: int,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Set each linked node's ``entity_key`` to the minimum node within ``max_hops`` links.

    Updates are synchronous and use no pointer jumping, so longer chains are split. Each iteration
    propagates a group's minimum label per system to the nodes of the other systems. Only bridge
    nodes, which are in several groups, can propagate a label further, so only they are iterated.
    """
    node_cols = [*scope_cols, "node"]
    group_cols = [*scope_cols, "link_group"]
    min_label_expr = f"min(least(node, array_min({mask_own_system('lowest', systems)}))) AS entity_key"
    memberships = materialize(_build_memberships(links, systems, scope_cols))
    if max_hops == 1:
        return aggregate(memberships, node_cols, min_label_expr)

    in_multiple_groups = "min(xxhash64(link_group)) < max(xxhash64(link_group))"
    # False positives are harmless, so bridge nodes are detected by hash and across all scopes.
    hashed = memberships.selectExpr("*", "xxhash64(node) AS digest")
    bridge_flags = aggregate(hashed, ["digest"], f"{in_multiple_groups} AS is_carrier")
    bridge_hashes = broadcast_if_small(
        bridge_flags.where("is_carrier").select("digest")
    )
    bridge_rows = messages = materialize(
        lookup_join(hashed, bridge_hashes, ["digest"], "semi").drop("digest")
    )
    # Each system in a group gets the group's minimum label, or a lower one from a bridge node.
    system_labels_expr = aggregate_per_system("min", "entity_key", systems)
    next_labels_expr = (
        f"transform({system_labels_expr}, label -> least(label, array_min(lowest)))"
    )
    for hop in range(1, max_hops):
        labelled = lookup_join(
            messages, aggregate(messages, node_cols, min_label_expr), node_cols
        )
        groups = aggregate(
            labelled, [*group_cols, "lowest"], f"{next_labels_expr} AS reached"
        ).drop("lowest")
        if hop % _HOPS_PER_PLAN == 0:
            groups = stash(groups)
        messages = _with_propagated_labels(
            lookup_join(bridge_rows, groups, group_cols, "left")
        )
    return aggregate(
        _with_propagated_labels(sparse_lookup_join(memberships, groups, group_cols)),
        node_cols,
        min_label_expr,
    )


def _with_propagated_labels(memberships: DataFrame) -> DataFrame:
    """Set ``lowest`` to ``reached``, or to the group's minimum node if it has no bridge nodes."""
    default_labels_expr = "array_repeat(array_min(lowest), size(lowest))"
    return memberships.selectExpr(
        "* EXCEPT (lowest, reached)",
        f"coalesce(reached, {default_labels_expr}) AS lowest",
    )
