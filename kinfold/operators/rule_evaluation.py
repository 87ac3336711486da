"""Evaluate blocking and match rules by candidate pair reduction, recall and precision.

Input comes from ``scoring.deduplicate_versions``. Pairs in large blocks are counted without being
enumerated.
"""

from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame

from kinfold.functions.identifiers import node_id
from kinfold.functions.sql import literal
from kinfold.model import (
    AUTO_MATCH,
    RECORD_KEY,
    MATCH_RULES,
    NAME_DOB,
    PAIR_KEY,
    SUSPECT,
    SYSTEM_PAIR,
)
from kinfold.operators import blocking, scoring, stewardship
from kinfold.operators.census import ALL_CANDIDATES, Census, has_any, rules_of_pairs
from kinfold.operators.graph.components import connected_components
from kinfold.operators.graph.links import build_graph_edges, pairs_to_edges
from kinfold.operators.joins import aggregate, union_by_name, tiled_join
from kinfold.operators.pair_counts import distinct_pair_counts
from kinfold.operators.staging import get_record_keys
from kinfold.scratch import materialize
from kinfold.session import run_in_parallel
from kinfold.settings import Settings


def compute_rule_precision(
    versions: DataFrame, decisions: DataFrame, systems: Sequence[str]
) -> DataFrame:
    """Count candidate pairs and steward decisions per system pair and strongest deciding rule."""
    reviewed = decisions.where(f"{stewardship.APPROVED} OR {stewardship.REJECTED}")
    reviewed_with_rules = rules_of_pairs(
        reviewed.selectExpr(*PAIR_KEY, "decision"), versions
    )
    metrics = aggregate(
        union_by_name(
            [Census.of(versions, ALL_CANDIDATES, systems).terms, reviewed_with_rules]
        ),
        [*SYSTEM_PAIR, "rules[0] AS match_rule"],
        "sum(pairs) AS pair_count",
        f"count_if({stewardship.APPROVED}) AS approved",
        f"count_if({stewardship.REJECTED}) AS rejected",
    )
    return metrics.where("pair_count > 0").selectExpr(
        "*", "try_divide(approved, approved + rejected) AS approval_rate"
    )


def compute_blocking_recall(
    versions: DataFrame, decisions: DataFrame, systems: Sequence[str]
) -> DataFrame:
    """Compute the share of all pairs and approved-pair recall per blocking rule and for ``ANY``."""
    block_members = materialize(scoring.build_version_blocks(versions))
    keys = materialize(get_record_keys(versions))
    cross_source_decisions = decisions.where(
        "left_source_system != right_source_system"
    )
    approved = materialize(stewardship.approved_pairs(cross_source_decisions, keys))
    shared_blocks = blocking.find_shared_blocks(approved, block_members)
    possible_pair_count = blocking.cross_source_pair_count(systems, "double")
    metric_inputs = union_by_name(
        [
            distinct_pair_counts(block_members, systems).selectExpr("rules", "pairs"),
            aggregate(
                shared_blocks,
                PAIR_KEY,
                "collect_set(candidate_rule) AS rules",
                "1L AS found",
            ),
            approved.selectExpr("1L AS approved"),
            blocking.count_by_system(keys, [], systems).selectExpr(
                f"{possible_pair_count} AS possible"
            ),
        ]
    )
    rule_sets = {rule: [rule] for rule in MATCH_RULES} | {"ANY": MATCH_RULES}
    rule_structs = ", ".join(
        f"struct({literal(name)} AS candidate_rule,"
        f" ifnull(sum(pairs) FILTER (WHERE {has_any(rules)}), 0) AS candidate_pairs,"
        f" count(found) FILTER (WHERE {has_any(rules)}) AS found_pairs)"
        for name, rules in rule_sets.items()
    )
    totals = metric_inputs.selectExpr(
        "max(possible) AS possible",
        "count(approved) AS approved_pairs",
        f"array({rule_structs}) AS per_rule",
    )
    return totals.selectExpr("*", "inline(per_rule)").selectExpr(
        "candidate_rule",
        "candidate_pairs",
        "try_divide(candidate_pairs, possible) AS pair_fraction",
        "approved_pairs",
        "found_pairs",
        "try_divide(found_pairs, approved_pairs) AS recall",
    )


def rule_set_trials(
    versions: DataFrame, trials: Mapping[str, Settings], systems: Sequence[str]
) -> DataFrame:
    """Compute pair counts by match status and entity statistics for each trial's thresholds.

    Trials with the same auto-match rules share a graph. One connected components run covers all
    graphs.
    """
    auto_rules = {
        name: tuple(trial.rules_graded(AUTO_MATCH)) for name, trial in trials.items()
    }
    graph_ids = {
        rules: str(index)
        for index, rules in enumerate(sorted(set(auto_rules.values())))
    }
    counts = run_in_parallel(
        versions.sparkSession,
        lambda: Census.of(versions, ALL_CANDIDATES, systems).terms,
        lambda: _compute_component_sizes(versions, graph_ids, systems),
    )
    metric_inputs = union_by_name(
        [*counts, get_record_keys(versions).selectExpr("true AS is_key")]
    )

    def trial_metrics_sql(name: str) -> str:
        is_auto_match = has_any(auto_rules[name])
        is_suspect = has_any(trials[name].rules_graded(SUSPECT))
        graph_filter = f"FILTER (WHERE graph = '{graph_ids[auto_rules[name]]}')"
        return f"""struct(
            {literal(name)},
            ifnull(sum(pairs) FILTER (WHERE {is_auto_match}), 0),
            ifnull(sum(pairs) FILTER (WHERE NOT {is_auto_match} AND {is_suspect}), 0),
            ifnull(sum(pairs) FILTER (WHERE NOT {is_auto_match} AND NOT {is_suspect}), 0),
            count(is_key) - ifnull(sum(size - 1) {graph_filter}, 0),
            ifnull(max(size) {graph_filter}, least(count(is_key), 1)))"""

    schema = """rule_version string, auto_pairs bigint, suspect_pairs bigint,
        no_match_pairs bigint, entity_count bigint, largest_entity bigint"""
    metrics_expr = f"CAST(array({', '.join(map(trial_metrics_sql, trials))}) AS ARRAY<STRUCT<{schema}>>)"
    return aggregate(metric_inputs, [], f"{metrics_expr} AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def _build_link_groups(versions: DataFrame) -> DataFrame:
    """Build groups in which every cross-source pair matches on ``match_rule`` or a stronger rule.

    Together, the groups cover every candidate pair decided by any rule.
    """
    key_exprs = scoring.AGREEMENT_KEYS | {
        NAME_DOB: "if(name IS NULL, NULL, name_dob_key)"
    }
    # Name spelling variants are also paired if other versions with no name share a birth date.
    name_dob_expr = f"{scoring.AGREEMENT_KEYS[NAME_DOB]} AS dated_name"
    with_name = versions.selectExpr(*RECORD_KEY, name_dob_expr).dropna().distinct()
    without_name = (
        versions.where("name IS NULL")
        .select(*RECORD_KEY, "name_dob_key")
        .dropna()
        .distinct()
    )
    name_variant_blocks = tiled_join(with_name, without_name, RECORD_KEY).selectExpr(
        *RECORD_KEY,
        f"'{NAME_DOB}' AS candidate_rule",
        "concat(dated_name, md5(name_dob_key)) AS candidate_key",
    )
    return (
        blocking.assign_blocking_keys(versions, key_exprs)
        .union(name_variant_blocks)
        .selectExpr(
            "concat(candidate_rule, candidate_key) AS link_group",
            "source_system",
            f"{node_id()} AS node",
            "candidate_rule AS match_rule",
        )
    )


def _get_strongest_rule_prefix(rules: Sequence[str]) -> list[str]:
    return list(takewhile(lambda rule: rule in rules, MATCH_RULES))


def _compute_component_sizes(
    versions: DataFrame, graph_ids: Mapping[Sequence[str], str], systems: Sequence[str]
) -> DataFrame:
    """Compute the ``size`` of each non-singleton component in each auto-match ``graph``.

    A rule's pairs are enumerated only for graphs that include it but omit a stronger rule.
    """
    group_rules = {
        graph_id: _get_strongest_rule_prefix(rules)
        for rules, graph_id in graph_ids.items()
    }
    pairwise_rules = {
        graph_id: rules[len(group_rules[graph_id]) :]
        for rules, graph_id in graph_ids.items()
    }

    def assign_to_graphs(
        edges: DataFrame, rules_by_graph: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        graph_exprs = ", ".join(
            f"if({has_any(rules_by_graph[graph_id])}, '{graph_id}', NULL)"
            for graph_id in rules_by_graph
        )
        return (
            edges.selectExpr("*", "array(match_rule) AS rules")
            .selectExpr(
                "*", f"explode(CAST(array({graph_exprs}) AS ARRAY<STRING>)) AS graph"
            )
            .where("graph IS NOT NULL")
            .selectExpr(
                *(
                    f"concat(graph, '/', {endpoint}) AS {endpoint}"
                    for endpoint in ("node", "neighbour")
                )
            )
        )

    link_groups = materialize(_build_link_groups(versions))
    edges = assign_to_graphs(
        build_graph_edges(link_groups, systems, "match_rule"), group_rules
    )
    if all_pairwise_rules := sorted(set().union(*pairwise_rules.values())):
        matches = scoring.find_matches_decided_by(versions, all_pairwise_rules, systems)
        edges = edges.union(
            assign_to_graphs(pairs_to_edges(matches, "match_rule"), pairwise_rules)
        )
    sizes = aggregate(connected_components(edges), ["entity_key"], "count(*) AS size")
    return sizes.selectExpr("substring_index(entity_key, '/', 1) AS graph", "size")
