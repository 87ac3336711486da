"""Shortest paths from every node to its entity's root node (``entity_key``)."""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kinfold.operators.graph.components import connected_components
from kinfold.operators.graph.dispatch import TaskSolver, solve_by_component
from kinfold.operators.graph.links import (
    mask_own_system,
    aggregate_per_system,
    with_lowest_nodes,
)
from kinfold.operators.joins import aggregate, lookup_join, union_by_name
from kinfold.scratch import materialize, stash

TREE_SCHEMA = "node string, entity_key string, hops int, via_node string, via_rank int"


def links_by_component(links: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Return the distinct rows of cross-system groups, with their component's ``entity_key``."""
    memberships = materialize(with_lowest_nodes(links.distinct(), systems))
    labels = connected_components(
        memberships.selectExpr("node", "array_min(lowest) AS neighbour")
    )
    return materialize(
        lookup_join(memberships.drop("lowest"), labels.hint("merge"), ["node"])
    )


def shortest_path_tree(links: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Run a breadth-first search (BFS) from the root of each component of ``links_by_component``.

    Returns:
        One row per linked node: its ``hops`` from the root, the minimum neighbour that is one
        hop closer (``via_node``) and the best rule rank that links the two (``via_rank``).
    """
    join_solver = partial(_bfs_with_joins, systems=systems)
    return solve_by_component(links, _make_bfs_solver(), join_solver, TREE_SCHEMA)


def _make_bfs_solver() -> TaskSolver:
    """Build a self-contained closure that runs BFS on a bucket of whole components."""

    def run_bfs(links: pd.DataFrame) -> pd.DataFrame:
        node_ids, node = np.unique(links["node"].to_numpy(), return_inverse=True)
        group = pd.factorize(links["link_group"])[0]
        system = pd.factorize(links["source_system"])[0]
        rank = links["rule_rank"].to_numpy()
        roots = np.empty(len(node_ids), dtype=object)
        roots[node] = links["entity_key"]

        sentinel = len(node_ids)
        num_ranks = int(rank.max()) + 1
        hops = np.where(roots == node_ids, 0, -1)
        # Encode the parent node and rank as one integer, so a single minimum selects both.
        parent_codes = np.full(len(node_ids), sentinel * num_ranks)
        for level in count():
            frontier, unvisited = hops[node] == level, hops[node] < 0
            if not (frontier.any() and unvisited.any()):
                break
            min_nodes = np.full((group.max() + 1, system.max() + 1), sentinel)
            np.minimum.at(
                min_nodes, (group[frontier], system[frontier]), node[frontier]
            )
            node, group, system, rank = (
                column[unvisited] for column in (node, group, system, rank)
            )
            candidate_parents = min_nodes[group]
            candidate_parents[np.arange(len(node)), system] = sentinel
            np.minimum.at(
                parent_codes, node, candidate_parents.min(axis=1) * num_ranks + rank
            )
            hops[(hops < 0) & (parent_codes < sentinel * num_ranks)] = level + 1

        return pd.DataFrame(
            {
                "node": node_ids,
                "entity_key": roots,
                "hops": hops,
                "via_node": np.append(node_ids, None)[parent_codes // num_ranks],
                "via_rank": pd.Series(parent_codes % num_ranks, dtype="Int32").where(
                    hops > 0
                ),
            }
        )

    return run_bfs


def _bfs_with_joins(links: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Run BFS using joins. The links are stored once, and each hop writes only its new nodes."""
    links = stash(links)
    roots = links.where("node = entity_key").selectExpr(
        "node",
        "entity_key",
        "0 AS hops",
        "string(NULL) AS via_node",
        "int(NULL) AS via_rank",
    )
    levels = [stash(roots.distinct())]
    min_nodes_expr = f"{aggregate_per_system('min', 'node', systems)} AS lowest"
    while not levels[-1].isEmpty():
        groups = aggregate(
            lookup_join(links, levels[-1], ["node"], "semi"),
            ["link_group"],
            min_nodes_expr,
        )
        candidates = lookup_join(links, stash(groups), ["link_group"]).selectExpr(
            "node",
            "entity_key",
            f"array_min({mask_own_system('lowest', systems)}) AS via_node",
            "rule_rank AS via_rank",
        )
        # Any already visited neighbour of the frontier is in one of the last two levels.
        unvisited = lookup_join(
            candidates.where("via_node IS NOT NULL"),
            union_by_name(levels[-2:]),
            ["node"],
            "anti",
        )
        next_frontier = aggregate(
            unvisited, ["node", "entity_key"], "min(struct(via_node, via_rank)) AS via"
        )
        hops_expr = f"{len(levels)} AS hops"
        levels.append(
            stash(next_frontier.selectExpr("node", "entity_key", hops_expr, "via.*"))
        )
    return union_by_name(levels)
