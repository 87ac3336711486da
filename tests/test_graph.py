"""Tests comparing the graph algorithms with brute-force searches on random graphs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from kinfold.operators.graph import constraints, dispatch
from kinfold.operators.graph.bridges import find_bridges
from kinfold.operators.graph.constraints import build_constrained_clusters
from kinfold.operators.graph.links import propagate_labels
from kinfold.operators.graph.paths import shortest_path_tree
from tests.support import (
    assert_valid_clusters,
    frame,
    find_connected_components,
    collect_sorted_rows,
)

SYSTEMS = ["A", "B", "C"]
EDGE_SCHEMA = "node string, neighbour string"
LINK_SCHEMA = "link_group string, rule_rank int, source_system string, node string, entity_key string"


class RandomGraph:
    """Small disjoint subgraphs of random link groups, expanded into an explicit edge list."""

    def __init__(self, seed, islands=40, ranks=2):
        rng = random.Random(seed)
        self.seats, self.ranks = [], {}
        for subgraph in range(islands):
            nodes = [f"{rng.choice(SYSTEMS)}:{subgraph}-{i}" for i in range(10)]
            for group in range(rng.randint(1, 6)):
                members = sorted(rng.sample(nodes, rng.choice([2, 2, 3, 6])))
                rank = rng.randrange(ranks)
                links = [(a, b) for a, b in combinations(members, 2) if a[0] != b[0]]
                self.seats += [
                    (f"{subgraph}/{group}", rank, n[0], n) for n in members if links
                ]
                self.ranks |= {
                    link: min(rank, self.ranks.get(link, rank)) for link in links
                }
        self.links = sorted(self.ranks)
        self.nodes = sorted({membership[3] for membership in self.seats})
        self.anchors = find_connected_components(self.nodes, self.links)
        self.neighbours = defaultdict(dict)
        for (a, b), rank in self.ranks.items():
            self.neighbours[a][b] = self.neighbours[b][a] = rank

    def frame(self, spark):
        return frame(
            spark, LINK_SCHEMA, [(*row, self.anchors[row[3]]) for row in self.seats]
        )

    def distances(self, start):
        hops, queue = {start: 0}, [start]
        for node in queue:
            unvisited = [
                neighbour
                for neighbour in self.neighbours[node]
                if neighbour not in hops
            ]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        return hops


@pytest.fixture(params=["in tasks", "mostly with joins"])
def either_way(request, monkeypatch):
    if request.param != "in tasks":
        monkeypatch.setattr(dispatch, "MAX_TASK_COMPONENT", 5)


@pytest.mark.parametrize("hops", [1, 2, 4])
def test_labels_propagate_exact_number_of_hops(spark, hops):
    graph = RandomGraph(1, islands=200)
    expected = {
        node: min(
            other
            for other, distance in graph.distances(node).items()
            if distance <= hops
        )
        for node in graph.nodes
    }
    labels_df = propagate_labels(graph.frame(spark).drop("entity_key"), SYSTEMS, hops)
    assert dict(collect_sorted_rows(labels_df)) == expected != graph.anchors


@pytest.mark.usefixtures("either_way")
def test_shortest_paths_break_ties_by_minimum_predecessor(spark):
    graph = RandomGraph(3)
    expected = []
    for node, root in graph.anchors.items():
        hops = graph.distances(root)
        predecessors = [
            edge
            for edge in graph.neighbours[node].items()
            if hops[edge[0]] < hops[node]
        ]
        expected.append(
            (node, root, hops[node], *min(predecessors, default=(None, None)))
        )
    assert collect_sorted_rows(
        shortest_path_tree(graph.frame(spark), SYSTEMS)
    ) == sorted(expected, key=repr)


def test_bridges_match_brute_force_edge_removal(spark):
    graph = RandomGraph(4)
    expected = set()
    for link in graph.links:
        components = find_connected_components(
            graph.nodes, [other for other in graph.links if other != link]
        )
        if components[link[0]] != components[link[1]]:
            expected.add(
                frozenset(
                    (node, list(components.values()).count(components[node]))
                    for node in link
                )
            )
    bridges = find_bridges(graph.frame(spark), SYSTEMS).collect()
    actual = [
        frozenset([(row.node, row.node_keys), (row.via_node, row.via_keys)])
        for row in bridges
    ]
    assert len(actual) == len(expected) > 20
    assert set(actual) == expected


def forbidden_pairs(graph):
    components = graph.anchors
    connected_pairs = [
        (a, b)
        for a, b in combinations(graph.nodes, 2)
        if components[a] == components[b]
    ]
    return [*random.Random(6).sample(connected_pairs, 25), (graph.nodes[0], "B:nobody")]


def test_constrained_clusters_are_valid_connected_and_maximal(spark):
    graph = RandomGraph(6, islands=15, ranks=5)
    cannot_link = forbidden_pairs(graph)
    rows = build_constrained_clusters(
        graph.frame(spark), frame(spark, EDGE_SCHEMA, cannot_link)
    ).collect()
    assert {row.node: row.component_key for row in rows} == graph.anchors
    assert_valid_clusters(
        {row.node: row.entity_key for row in rows}, graph.links, cannot_link
    )


def test_join_based_and_in_task_constrained_clusters_match(spark, monkeypatch):
    graph = RandomGraph(8, islands=12, ranks=5)
    links_df = graph.frame(spark)
    cannot_link_df = frame(spark, EDGE_SCHEMA, forbidden_pairs(graph))
    in_task_rows = collect_sorted_rows(
        build_constrained_clusters(links_df, cannot_link_df)
    )
    monkeypatch.setattr(dispatch, "MAX_TASK_COMPONENT", 1)
    assert (
        collect_sorted_rows(build_constrained_clusters(links_df, cannot_link_df))
        == in_task_rows
    )


def test_chain_with_cannot_link_endpoints_splits_at_weakest_link(spark):
    memberships, weakest_index = [], {}
    for chain, ranks in enumerate(permutations(range(4))):
        nodes = [f"{SYSTEMS[i % 2]}:{chain}-{i}" for i in range(5)]
        for rank, link in zip(ranks, pairwise(nodes), strict=True):
            memberships += [
                (f"{chain}/{rank}", rank, node[0], node, nodes[0]) for node in link
            ]
        weakest_index[nodes[0], nodes[-1]] = ranks.index(3)
    clusters_df = build_constrained_clusters(
        frame(spark, LINK_SCHEMA, memberships), frame(spark, EDGE_SCHEMA, weakest_index)
    )
    sizes = dict(collect_sorted_rows(clusters_df.groupBy("entity_key").count()))
    assert {
        endpoints: sizes[endpoints[0]] - 1 for endpoints in weakest_index
    } == weakest_index


def test_constrained_clusters_ignore_row_order(spark):
    graph = RandomGraph(7)
    cannot_link_df = frame(spark, EDGE_SCHEMA, forbidden_pairs(graph))
    expected = collect_sorted_rows(
        build_constrained_clusters(graph.frame(spark), cannot_link_df)
    )
    graph.seats.reverse()
    assert (
        collect_sorted_rows(
            build_constrained_clusters(
                graph.frame(spark).repartition(5), cannot_link_df
            )
        )
        == expected
    )


def test_conflict_is_resolved_by_dropping_weaker_link(spark):
    memberships = [("phone", 1, "A", "A:1"), ("phone", 1, "B", "B:1")]
    memberships += [("email", 0, "B", "B:1"), ("email", 0, "C", "C:1")]
    links_df = frame(spark, LINK_SCHEMA, [(*row, "A:1") for row in memberships])
    clusters_df = build_constrained_clusters(
        links_df, frame(spark, EDGE_SCHEMA, [("A:1", "C:1")])
    )
    assert dict(collect_sorted_rows(clusters_df, "node", "entity_key")) == {
        "A:1": "A:1",
        "B:1": "B:1",
        "C:1": "B:1",
    }


def test_hub_with_many_cannot_link_constraints_converges_quickly(spark, monkeypatch):
    monkeypatch.setattr(dispatch, "MAX_TASK_COMPONENT", 5)
    original_recruit, calls = constraints._recruit, []
    monkeypatch.setattr(
        constraints,
        "_recruit",
        lambda *args: calls.append(1) or original_recruit(*args),
    )
    leaves = [f"C:{i:03}" for i in range(300)]
    links_df = frame(
        spark,
        LINK_SCHEMA,
        [("hot", 0, node[0], node, "A:1") for node in ["A:1", *leaves]],
    )
    cannot_link_df = frame(spark, EDGE_SCHEMA, [("A:1", leaf) for leaf in leaves[:200]])
    clusters = dict(
        collect_sorted_rows(
            build_constrained_clusters(links_df, cannot_link_df), "node", "entity_key"
        )
    )
    singletons = {leaf: leaf for leaf in leaves[:200]}
    assert clusters == dict.fromkeys(["A:1", *leaves], "A:1") | singletons
    assert 1 <= len(calls) <= 2
