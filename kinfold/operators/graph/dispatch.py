"""Dispatching each connected component to an in-task or join-based solver according to its size."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from kinfold.operators.joins import (
    aggregate,
    get_first_per_group,
    lookup_join,
    union_by_name,
)
from kinfold.scratch import materialize

# Components up to this many rows are solved inside tasks, in buckets of about this many rows.
MAX_TASK_COMPONENT = 50_000

type TaskSolver = Callable[[pd.DataFrame], pd.DataFrame]
type JoinSolver = Callable[[DataFrame], DataFrame]


def solve_by_component(
    rows: DataFrame, task_solver: TaskSolver, join_solver: JoinSolver, schema: str
) -> DataFrame:
    """Compute one row of ``schema`` per node, solving each component independently.

    Small components are hashed into buckets and passed whole to ``task_solver``, which takes one
    shuffle regardless of path length. A large component is never collected into one task. Most are
    large because of a hot link group, and become small once that group's equivalent nodes are
    collapsed into one. Components that are still large go to ``join_solver``.

    Args:
        rows: Link rows with their component's ``entity_key``, and any other rows about nodes.
        task_solver: Solves a bucket of whole components.
        join_solver: Solves components of any size.
        schema: The output schema of both solvers. It must include ``node``.
    """
    small_results, large_components = solve_small_components(rows, task_solver, schema)
    if large_components is None:
        return small_results
    collapsed, node_mapping = _collapse_equivalent_nodes(materialize(large_components))
    results, large_components = solve_small_components(collapsed, task_solver, schema)
    results = materialize(
        results
        if large_components is None
        else results.unionByName(join_solver(large_components))
    )
    lookup_df = results.withColumnRenamed("node", "stand_in")
    return union_by_name(
        [
            small_results,
            results,
            lookup_join(node_mapping, lookup_df, ["stand_in"]).drop("stand_in"),
        ]
    )


def solve_small_components(
    rows: DataFrame, task_solver: TaskSolver, schema: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``task_solver`` results for small components, and the rows of large ones (or None)."""
    sizes = materialize(aggregate(rows, ["entity_key"], "count(*) AS size"))
    is_large = f"size > {MAX_TASK_COMPONENT}"
    num_large_components, num_small_rows = sizes.selectExpr(
        f"count_if({is_large})", f"ifnull(sum(size) FILTER (WHERE NOT {is_large}), 0)"
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, num_small_rows // MAX_TASK_COMPONENT)

    def solve_in_buckets(df: DataFrame) -> DataFrame:
        bucketed = df.selectExpr(
            "*", f"pmod(xxhash64(entity_key), {num_buckets}) AS bundle"
        )
        return bucketed.groupBy("bundle").applyInPandas(task_solver, schema)

    if not num_large_components:
        return solve_in_buckets(rows), None
    large_keys = sizes.where(is_large)
    small_components = lookup_join(rows, large_keys, ["entity_key"], "anti")
    return solve_in_buckets(small_components), lookup_join(
        rows, large_keys, ["entity_key"], "semi"
    )


def _collapse_equivalent_nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse each set of equivalent nodes, keeping the minimum node as its representative.

    Nodes are equivalent if they come from the same system and their only row puts them in the same
    link group. They have the same neighbours and therefore the same result. Returns the remaining
    rows and a ``(node, stand_in)`` mapping from each removed node to its representative.
    """
    group_cols = ["link_group", "source_system"]
    with_counts = lookup_join(
        rows, aggregate(rows, ["node"], "count(*) AS node_rows"), ["node"]
    )
    flagged = materialize(
        with_counts.selectExpr(
            *rows.columns, "node_rows = 1 AND node != entity_key AS is_twin"
        )
    )
    collapsible = flagged.where("is_twin").drop("is_twin")
    representatives = materialize(
        get_first_per_group(collapsible, group_cols, ["node"])
    )
    node_mapping = lookup_join(
        collapsible,
        representatives.selectExpr(*group_cols, "node AS stand_in"),
        group_cols,
    )
    return (
        materialize(
            flagged.where("NOT is_twin").drop("is_twin").union(representatives)
        ),
        node_mapping.where("node != stand_in").selectExpr("node", "stand_in"),
    )
