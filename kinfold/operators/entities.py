"""Cluster record keys into entities and report on the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.functions.identifiers import golden_id, node_id, node_system
from kinfold.functions.sql import literal, literal_list, map_column_values
from kinfold.model import AUTO_MATCH, RECORD_KEY, MATCH_RULES, SUSPECT
from kinfold.operators import blocking
from kinfold.operators.census import Census
from kinfold.operators.graph import links as graph
from kinfold.operators.graph.bridges import find_bridges
from kinfold.operators.graph.components import connected_components
from kinfold.operators.graph.paths import links_by_component, shortest_path_tree
from kinfold.operators.joins import (
    aggregate,
    lookup_join,
    sparse_lookup_join,
    union_by_name,
    with_share,
)
from kinfold.operators.pair_counts import distinct_pair_counts
from kinfold.operators.staging import HAS_ID, add_qualified_record_id, get_record_keys
from kinfold.scratch import materialize
from kinfold.session import run_in_parallel
from kinfold.settings import Settings
from kinfold.sources.inputs import create_constant_table

_VIA_RULE = map_column_values("via_rank", dict(enumerate(MATCH_RULES)))


def build_auto_merge_links(
    records: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Build link groups for all matches that merge without review."""
    rules = settings.rules_graded(AUTO_MATCH)
    return graph.build_link_groups(records, rules, settings.systems, scope)


def entity_labels(
    links: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Set each linked node's ``entity_key`` to the minimum node reachable within the link limit."""
    return graph.propagate_labels(links, settings.systems, settings.link_limit, scope)


def component_labels(links: DataFrame, settings: Settings) -> DataFrame:
    """Set each linked node's ``entity_key`` to the minimum node in its connected component."""
    return connected_components(graph.build_graph_edges(links, settings.systems))


def with_entities(
    records: DataFrame,
    labels: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Add ``entity_key`` and ``golden_id`` to records with an id. Unlabelled keys are singletons.

    With ``is_stored``, ``records`` is scanned twice, and records whose node is their own entity key
    are not shuffled.
    """
    nodes = add_qualified_record_id(records.where(HAS_ID), "node")
    join_keys = [*scope, "node"]
    if is_stored:
        labelled = sparse_lookup_join(
            nodes, labels.where("entity_key != node"), join_keys
        )
    else:
        labelled = lookup_join(nodes, labels, join_keys, "left")
    return with_golden_id(labelled, records.columns, settings)


def with_golden_id(
    labelled: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Select ``columns``, ``entity_key`` (defaulting to the row's node id) and ``golden_id``."""
    entity_key_expr = f"coalesce(entity_key, {node_id()})"
    golden_id_expr = golden_id(entity_key_expr, settings.id_width)
    return labelled.selectExpr(
        *columns, f"{entity_key_expr} AS entity_key", f"{golden_id_expr} AS golden_id"
    )


def entity_assignments(
    records: DataFrame, labels: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct record key with its golden id and entity key."""
    assignments = with_entities(
        get_record_keys(records, scope), labels, settings, scope
    )
    return assignments.selectExpr(*scope, "golden_id", *RECORD_KEY, "entity_key")


def with_entities_by_value(
    current_records: DataFrame,
    value_expr: str,
    settings: Settings,
    max_group_size: int | None = None,
) -> DataFrame:
    """Assign entities by grouping current records that share ``value_expr`` across systems.

    With one value per key there are no transitive matches, so no graph is needed. Nulls and values
    shared by more than ``max_group_size`` keys create no links. The input is scanned twice.
    """
    records_with_value = current_records.selectExpr(
        "*", f"{value_expr} AS shared_value"
    )
    groups = aggregate(
        records_with_value.where("shared_value IS NOT NULL"),
        ["shared_value"],
        f"min({node_id()}) AS entity_key",
        "min(source_system) < max(source_system) AS spans_systems",
        "count(*) AS holders",
    ).where(f"spans_systems AND ifnull(holders <= {literal(max_group_size)}, true)")
    labelled = lookup_join(records_with_value, groups, ["shared_value"], "left")
    return with_golden_id(labelled, current_records.columns, settings)


def with_entity_size(assignments: DataFrame) -> DataFrame:
    """Add ``entity_size``, the number of record keys per entity. The input is scanned twice."""
    sizes = aggregate(assignments, ["entity_key"], "count(*) AS entity_size")
    return lookup_join(assignments, sizes, ["entity_key"])


def match_paths(nodes: DataFrame, links: DataFrame, settings: Settings) -> DataFrame:
    """Return each node's next hop on a shortest path to the minimum node in its component."""
    tree = shortest_path_tree(
        links_by_component(links, settings.systems), settings.systems
    )
    return nodes.join(tree, "node", "left").selectExpr(
        *nodes.columns,
        "coalesce(entity_key, node) AS entity_key",
        "coalesce(hops, 0) AS hops",
        "via_node",
        f"{_VIA_RULE} AS via_rule",
    )


def check_link_limit(
    nodes: DataFrame, links: DataFrame, settings: Settings
) -> DataFrame:
    """Count components, keys and entities assigned under the link limit, by component depth."""
    limited_labels = entity_labels(links, settings).selectExpr(
        "node", "entity_key AS limited_key"
    )
    components = aggregate(
        match_paths(nodes, links, settings).join(limited_labels, "node", "left"),
        ["entity_key"],
        "max(hops) AS rounds_needed",
        "count(*) AS keys",
        "count(DISTINCT coalesce(limited_key, node)) AS entities",
    )
    return aggregate(
        components,
        ["rounds_needed"],
        "count(*) AS component_count",
        "sum(keys) AS key_count",
        "sum(entities) AS assigned_entities",
    )


def find_weak_links(
    links: DataFrame, settings: Settings, min_keys: int = 2
) -> DataFrame:
    """Find bridges in the match graph with at least ``min_keys`` record keys on each side."""
    bridges = find_bridges(
        links_by_component(links, settings.systems), settings.systems, min_keys
    )
    node_is_left = f"{node_system('node')} < {node_system('via_node')}"
    return bridges.selectExpr(
        f"if({node_is_left}, node, via_node) AS left_node",
        f"if({node_is_left}, via_node, node) AS right_node",
        "entity_key",
        f"{_VIA_RULE} AS match_rule",
        f"if({node_is_left}, node_keys, via_keys) AS left_keys",
        f"if({node_is_left}, via_keys, node_keys) AS right_keys",
    )


def entity_cohesion(
    members: DataFrame, links: DataFrame, settings: Settings
) -> DataFrame:
    """Report link density and distinct name and birth date counts for each multi-key entity.

    The distinct counts suggest how many people an entity may combine. ``members`` contains the
    current records with their entity assignments.
    """
    members = materialize(
        members.selectExpr(
            f"{node_id()} AS node",
            "entity_key",
            "source_system",
            "nullif(name_norm, '') AS name",
            "date_of_birth",
        )
    )
    link_members = lookup_join(
        links, members.selectExpr("node", "entity_key"), ["node"]
    ).selectExpr(
        "entity_key",
        "'LINK' AS candidate_rule",
        "link_group AS candidate_key",
        "source_system",
        "node AS source_record_id",
    )
    pair_counts = distinct_pair_counts(
        materialize(link_members.distinct()), settings.systems, ["entity_key"]
    )
    link_counts = aggregate(pair_counts, ["entity_key"], "sum(pairs) AS links")
    distinct_counts = aggregate(
        members,
        ["entity_key"],
        "count(DISTINCT name) AS name_count",
        "count(DISTINCT date_of_birth) AS birth_date_count",
    )
    possible_pairs_expr = blocking.cross_source_pair_count(settings.systems, "double")
    return (
        blocking.count_by_system(members, ["entity_key"], settings.systems)
        .where("size > 1")
        .join(distinct_counts, "entity_key")
        .join(link_counts, "entity_key", "left")
        .selectExpr(
            "entity_key",
            f"{golden_id('entity_key', settings.id_width)} AS golden_id",
            "size AS key_count",
            "ifnull(links, 0) AS link_count",
            f"try_divide(ifnull(links, 0), {possible_pairs_expr}) AS density",
            "name_count",
            "birth_date_count",
        )
    )


def source_overlap(
    assignments: DataFrame, versions: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize entities by source system combination. ``assignments`` is scanned three times.

    An entity is held for review if one of its keys has a suspect match outside the entity.
    """
    rules = settings.rules_graded(SUSPECT)
    systems = settings.systems
    keys = assignments.select(*RECORD_KEY, "entity_key")
    all_suspects, intra_entity_suspects = run_in_parallel(
        keys.sparkSession,
        lambda: Census.of(versions, rules, systems),
        lambda: Census.of(
            materialize(lookup_join(versions, keys, RECORD_KEY)),
            rules,
            systems,
            ["entity_key"],
        ),
    )
    metric_inputs = [
        keys.select("entity_key", "source_system"),
        lookup_join(all_suspects.partners(), keys, RECORD_KEY).select(
            "entity_key", "pairs"
        ),
        intra_entity_suspects.terms.selectExpr("entity_key", "-2 * pairs AS pairs"),
    ]
    entities = aggregate(
        union_by_name(metric_inputs),
        ["entity_key"],
        f"concat_ws('+', {graph.aggregate_per_system('max', 'source_system', systems)}) AS sources",
        "count(source_system) AS keys",
        "sum(pairs) > 0 AS is_held",
    )
    combinations = aggregate(
        entities,
        ["sources"],
        "count(*) AS entity_count",
        "sum(keys) AS key_count",
        "max(keys) AS largest_entity",
        "count_if(is_held) AS held_for_review",
    )
    return with_share(combinations, "entity_count", "entity_share")


def shared_golden_ids(members: DataFrame) -> DataFrame:
    """Return golden ids shared by multiple entities, with their minimum and maximum entity keys."""
    min_max_exprs = [
        "min(entity_key) AS first_entity_key",
        "max(entity_key) AS last_entity_key",
    ]
    return aggregate(members, ["golden_id"], *min_max_exprs).where(
        "first_entity_key < last_entity_key"
    )


def golden_id_collisions(assignments: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Count the golden id collisions that would occur at each id width, in hex digits."""
    digests = (
        assignments.selectExpr("entity_key")
        .distinct()
        .selectExpr(
            "md5(entity_key) AS digest",
            f"explode(array({literal_list(widths)})) AS id_width",
        )
    )
    entities_per_id = aggregate(
        digests, ["id_width", "left(digest, id_width) AS id"], "count(*) AS entities"
    )
    all_widths = create_constant_table(
        assignments.sparkSession, [[w] for w in widths], "id_width int"
    )
    return aggregate(
        union_by_name([entities_per_id, all_widths]),
        ["id_width"],
        "ifnull(sum(entities), 0) AS entity_count",
        "count(entities) AS distinct_ids",
        "count_if(entities > 1) AS colliding_ids",
        "sum(if(entities > 1, entities, 0)) AS colliding_entities",
    )
