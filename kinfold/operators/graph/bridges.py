"""Bridge detection: find edges whose removal disconnects a component.

Each edge gets a 128-bit digest. XOR-ing the digests at all nodes of a subtree cancels its internal
edges and leaves the cut edges, so the edge to the subtree's parent is a bridge if and only if the
result equals its own digest (Pritchard and Thurimella, "Fast Computation of Small Cuts via Cycle
Space Sampling", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.operators.graph.links import mask_own_system, aggregate_per_system
from kinfold.operators.graph.paths import shortest_path_tree
from kinfold.operators.joins import aggregate, lookup_join, union_by_name
from kinfold.scratch import checkpoint_iteration, materialize

_SUBTREE_AGGREGATES = [
    "max(ancestor) AS ancestor",
    "sum(keys) AS keys",
    "bit_xor(high) AS high",
    "bit_xor(low) AS low",
]


def find_bridges(
    links: DataFrame, systems: Sequence[str], min_keys: int = 1
) -> DataFrame:
    """Find bridges in ``links_by_component`` output with at least ``min_keys`` keys on each side.

    Returns:
        The child (``node``) and parent (``via_node``) endpoints in the shortest-path tree, the key
        count on each side (``node_keys``, ``via_keys``), ``entity_key`` and the edge's ``via_rank``.
    """
    sizes = aggregate(links, ["entity_key"], "count(DISTINCT node) AS entity_size")
    sizes = materialize(sizes.where(f"entity_size >= {2 * min_keys}"))
    links = materialize(lookup_join(links, sizes, ["entity_key"], "semi"))
    tree = materialize(shortest_path_tree(links, systems))

    endpoints = _sparsify_edges(links, systems).selectExpr(
        "explode(array(one, other)) AS node",
        f"{_edge_digest('one', 'other')} AS digest",
    )
    subtrees = _subtree_sums(tree, endpoints.selectExpr("node", "digest.*"))
    is_bridge = f"via_node IS NOT NULL AND struct(high, low) = {_edge_digest('node', 'via_node')}"
    return (
        lookup_join(tree.join(subtrees, "node").where(is_bridge), sizes, ["entity_key"])
        .selectExpr(
            "node",
            "via_node",
            "keys AS node_keys",
            "entity_size - keys AS via_keys",
            "entity_key",
            "via_rank",
        )
        .where(f"least(node_keys, via_keys) >= {min_keys}")
    )


def _edge_digest(left_col: str, right_col: str) -> str:
    endpoints = f"least({left_col}, {right_col}), greatest({left_col}, {right_col})"
    return f"named_struct('high', xxhash64(1, {endpoints}), 'low', xxhash64(2, {endpoints}))"


def _sparsify_edges(links: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Reduce the graph to a few edges per input row without changing its bridges.

    Each node keeps its edges to the minimum and maximum node of every other system in its group.
    The endpoints of any dropped edge already lie on a common cycle of retained edges.
    """
    group_bounds = aggregate(
        links,
        ["link_group"],
        f"{aggregate_per_system('min', 'node', systems)} AS lowest",
        f"{aggregate_per_system('max', 'node', systems)} AS highest",
    )
    neighbour_exprs = ", ".join(
        mask_own_system(column, systems) for column in ("lowest", "highest")
    )
    return (
        lookup_join(links, group_bounds, ["link_group"])
        .selectExpr("node", f"explode(concat({neighbour_exprs})) AS neighbour")
        .where("neighbour IS NOT NULL")
        .selectExpr(
            "least(node, neighbour) AS one", "greatest(node, neighbour) AS other"
        )
        .distinct()
    )


def _subtree_sums(tree: DataFrame, digests: DataFrame) -> DataFrame:
    """Compute the key count and XOR of digests for the subtree rooted at each node.

    Uses pointer jumping: each pass propagates a node's sums to an ancestor twice as far up as in
    the previous pass, so a tree of depth d takes log2(d) passes.
    """
    depth = tree.selectExpr("ifnull(max(hops), 0)").first()[0]
    node_values = union_by_name(
        [tree.selectExpr("node", "via_node AS ancestor", "1L AS keys"), digests]
    )
    sums = aggregate(node_values, ["node"], *_SUBTREE_AGGREGATES)
    for step in range(max(depth - 1, 0).bit_length()):
        sums = checkpoint_iteration(sums, step)
        descendants = sums.where("ancestor IS NOT NULL")
        next_ancestors = descendants.selectExpr(
            "node AS ancestor", "ancestor AS further"
        )
        contributions = [
            sums.drop("ancestor"),
            descendants.selectExpr("ancestor AS node", "keys", "high", "low"),
            lookup_join(descendants, next_ancestors, ["ancestor"]).selectExpr(
                "node", "further AS ancestor"
            ),
        ]
        sums = aggregate(union_by_name(contributions), ["node"], *_SUBTREE_AGGREGATES)
    return sums.drop("ancestor")
