"""Clustering with cannot-link constraints.

The same algorithm applies to graphs of any size. Every node starts as a singleton cluster, with a
membership in each of its link groups. In each pass:

1. A cluster's level is the best rank among the groups that still link it to another cluster.
2. A cluster is a leader if it sorts first, by level and then priority, in all groups of its level.
3. A leader's merge candidates are the clusters those groups link to it, except conflicting ones.
4. Each candidate selects its highest-priority leader and merges into it. The merge is deferred if
   a conflicting candidate with higher priority selected the same leader.
5. A leader without candidates drops its memberships at that level, as conflicts only accumulate.

As a result, no cluster uses a link while a better-ranked one is available. Passes run as joins
while a component has many active memberships, then continue identically in a task once it has few.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from kinfold.operators.graph.cuts import both_ways
from kinfold.operators.graph.dispatch import TaskSolver, solve_small_components
from kinfold.operators.joins import aggregate, lookup_join, union_by_name
from kinfold.scratch import materialize, stash

_MEMBERSHIP_COLUMNS = ["link_group", "rule_rank", "source_system", "cluster"]
_MERGE_SCHEMA = "cluster string, leader string"

# A cluster's id is its leader's priority key; the lowest id has the highest priority. Nodes with
# the most conflicts come first, so a high-conflict hub is resolved once, not once per conflict.
_NODE_PRIORITY = (
    f"format_string('%016x%016x%s', {2**62} - count(neighbour), xxhash64(node), node)"
)


def build_constrained_clusters(
    links: DataFrame, cannot_link_edges: DataFrame
) -> DataFrame:
    """Split components just enough that no cluster contains a cannot-link edge.

    Each cluster is connected by its own links, and no two linked clusters could be merged without
    violating a constraint. Links with a lower ``rule_rank`` are applied first. The result doesn't
    depend on row order, partitioning or component size.

    Args:
        links: The result of ``links_by_component``.
        cannot_link_edges: Edges ``(node, neighbour)`` whose endpoints must not share a cluster.

    Returns:
        One row per linked node, with the minimum node of its component (``component_key``) and of
        its cluster (``entity_key``).
    """
    components = materialize(links.selectExpr("node", "entity_key").distinct())
    labelled_edges = _shuffle_join(
        both_ways(cannot_link_edges).where("node != neighbour"), components, ["node"]
    )
    neighbour_components = components.selectExpr("node AS neighbour", "entity_key")
    conflicts = materialize(
        _shuffle_join(
            labelled_edges, neighbour_components, ["neighbour", "entity_key"]
        ).distinct()
    )
    constrained_links = _shuffle_join(
        links, conflicts.selectExpr("entity_key").distinct(), ["entity_key"], "semi"
    )

    constrained_graph = materialize(union_by_name([constrained_links, conflicts]))
    clusters = stash(
        aggregate(constrained_graph, ["node"], f"{_NODE_PRIORITY} AS cluster")
    )
    cluster_conflicts = _shuffle_join(
        conflicts, clusters.toDF("neighbour", "enemy"), ["neighbour"]
    )
    state = union_by_name(
        [constrained_graph.where("neighbour IS NULL"), cluster_conflicts]
    )
    state = _shuffle_join(state, clusters, ["node"]).select(
        "entity_key", *_MEMBERSHIP_COLUMNS, "enemy"
    )
    while state is not None:
        merges, large_components = solve_small_components(
            stash(state), _make_merge_solver(), _MERGE_SCHEMA
        )
        state = None
        if large_components is not None:
            state, large_merges = _run_merge_pass(stash(large_components))
            merges = merges.union(large_merges)
        clusters = stash(_apply_merges(clusters, merges))

    cluster_keys = aggregate(clusters, ["cluster"], "min(node) AS lowest")
    return _shuffle_join(
        components, _shuffle_join(clusters, cluster_keys, ["cluster"]), ["node"], "left"
    ).selectExpr(
        "node",
        "entity_key AS component_key",
        "coalesce(lowest, entity_key) AS entity_key",
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with a sort-merge hint to prevent a broadcast.

    These tables grow with the graph, but compress so well that Spark underestimates their size and
    would broadcast them through the driver several times per pass.
    """
    return lookup_join(rows, table.hint("merge"), on, how)


def _run_merge_pass(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one pass over memberships and conflicts. Return the remaining state and the merges."""
    memberships = state.where("enemy IS NULL").drop("enemy")
    conflicts = state.where("enemy IS NOT NULL").select(
        "entity_key", "cluster", "enemy"
    )
    leaders, merges = _recruit(memberships, conflicts.drop("entity_key"))
    memberships = _shuffle_join(
        memberships, leaders.where("guests = 0"), ["cluster", "rule_rank"], "anti"
    )
    memberships = stash(_apply_merges(memberships, merges).distinct())
    is_open_expr = "min(cluster) < max(cluster) AND min(source_system) < max(source_system) AS is_open"
    open_groups = aggregate(memberships, ["link_group"], is_open_expr).where("is_open")
    memberships = stash(_shuffle_join(memberships, open_groups, ["link_group"], "semi"))

    active_clusters = memberships.select("cluster").distinct()
    for _ in range(2):
        conflicts = _shuffle_join(
            _apply_merges(conflicts, merges), active_clusters, ["cluster"], "semi"
        )
        conflicts = conflicts.selectExpr(
            "entity_key", "enemy AS cluster", "cluster AS enemy"
        )
    return union_by_name([memberships, conflicts.distinct()]), merges


def _recruit(seats: DataFrame, enemies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select leaders and merges from group memberships (``seats``) and conflicts (``enemies``).

    Returns the leaders with their level and candidate count (``guests``), and the merges
    ``(cluster, leader)``.
    """
    seats = _shuffle_join(
        seats, aggregate(seats, ["cluster"], "min(rule_rank) AS level"), ["cluster"]
    )
    group_leaders = aggregate(
        seats, ["link_group"], "min(struct(level, cluster)).cluster AS leader"
    )
    seats = stash(
        _shuffle_join(seats.where("rule_rank = level"), group_leaders, ["link_group"])
    )
    leaders = aggregate(
        seats, ["cluster", "rule_rank"], "bool_and(cluster = leader) AS leads"
    )
    leaders = leaders.where("leads")
    leader_memberships = _shuffle_join(seats, leaders, ["cluster"], "semi")
    leader_memberships = leader_memberships.selectExpr(
        "link_group", "source_system AS host"
    )
    linked_pairs = _shuffle_join(
        seats.where("cluster != leader"), leader_memberships, ["link_group"]
    )
    linked_pairs = (
        linked_pairs.where("source_system != host")
        .select("cluster", "leader")
        .distinct()
    )
    candidates = stash(
        _shuffle_join(
            linked_pairs,
            enemies.toDF("cluster", "leader"),
            ["cluster", "leader"],
            "anti",
        )
    )

    proposals = aggregate(candidates, ["cluster"], "min(leader) AS leader")
    priority_conflicts = _shuffle_join(
        enemies.where("enemy < cluster"), proposals, ["cluster"]
    )
    deferred = _shuffle_join(
        priority_conflicts, proposals.toDF("enemy", "leader"), ["enemy", "leader"]
    )
    merges = _shuffle_join(
        proposals, deferred.select("cluster").distinct(), ["cluster"], "anti"
    )

    leaders_and_candidates = union_by_name(
        [leaders, candidates.toDF("guest", "cluster")]
    )
    agg_exprs = ["max(rule_rank) AS rule_rank", "count(guest) AS guests"]
    return aggregate(leaders_and_candidates, ["cluster"], *agg_exprs), stash(merges)


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    return _shuffle_join(rows, merges, ["cluster"], "left").selectExpr(
        "* EXCEPT (cluster, leader)", "coalesce(leader, cluster) AS cluster"
    )


def _make_merge_solver() -> TaskSolver:
    """Build a self-contained closure that runs all remaining passes on a bucket of components."""

    def anti_join(rows: pd.DataFrame, excluded: pd.DataFrame) -> pd.DataFrame:
        joined = rows.merge(excluded.drop_duplicates(), how="left", indicator="found")
        return joined.loc[joined["found"] == "left_only", rows.columns]

    def select_merges(
        seats: pd.DataFrame, enemies: pd.DataFrame
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        seats = seats.assign(
            level=seats.groupby("cluster")["rule_rank"].transform("min")
        )
        sorted_memberships = seats.sort_values(["level", "cluster"])
        seats["leader"] = sorted_memberships.groupby("link_group")["cluster"].transform(
            "first"
        )
        seats = seats[seats["rule_rank"] == seats["level"]]
        followers = seats[seats["cluster"] != seats["leader"]]
        leaders = anti_join(seats, followers[["cluster"]])
        linked_pairs = followers.merge(
            leaders, on="link_group", suffixes=("", "_of_host")
        )
        linked_pairs = linked_pairs[
            linked_pairs["source_system"] != linked_pairs["source_system_of_host"]
        ]
        candidates = anti_join(
            linked_pairs, enemies.rename(columns={"enemy": "leader"})
        )
        proposals = candidates.groupby("cluster", as_index=False)["leader"].min()
        priority_conflicts = enemies[enemies["enemy"] < enemies["cluster"]].merge(
            proposals
        )
        deferred = priority_conflicts.merge(
            proposals.rename(columns={"cluster": "enemy"})
        )
        exhausted_levels = leaders.loc[
            ~leaders["cluster"].isin(candidates["leader"]), ["cluster", "rule_rank"]
        ]
        return exhausted_levels, anti_join(proposals, deferred[["cluster"]])

    def run_merge_passes(state: pd.DataFrame) -> pd.DataFrame:
        cluster_codes, cluster_ids = pd.factorize(state["cluster"], sort=True)
        state = state.assign(
            cluster=cluster_codes,
            enemy=cluster_ids.get_indexer(state["enemy"]),
            link_group=pd.factorize(state["link_group"])[0],
            source_system=pd.factorize(state["source_system"])[0],
        )
        memberships = state.loc[state["enemy"] < 0, _MEMBERSHIP_COLUMNS]
        conflicts = state.loc[state["enemy"] >= 0, ["cluster", "enemy"]]
        leaders = pd.RangeIndex(len(cluster_ids)).to_numpy(copy=True)
        while len(memberships):
            exhausted_levels, merges = select_merges(memberships, conflicts)
            leaders[merges["cluster"]] = merges["leader"]
            leaders = leaders[leaders]
            conflicts = pd.DataFrame(
                leaders[conflicts.to_numpy()], columns=conflicts.columns
            )
            memberships = anti_join(memberships, exhausted_levels)
            memberships = memberships.assign(
                cluster=leaders[memberships["cluster"]]
            ).drop_duplicates()
            distinct_counts = memberships.groupby("link_group")[
                ["cluster", "source_system"]
            ].transform("nunique")
            memberships = memberships[distinct_counts.min(axis=1) > 1]
        return pd.DataFrame({"cluster": cluster_ids, "leader": cluster_ids[leaders]})

    return run_merge_passes
