"""Apply data steward decisions: suspect pair reviews, merges, unmerges and detachments."""

from pyspark.sql import DataFrame

from kinfold.functions.identifiers import golden_id, node_id
from kinfold.functions.sql import case_when, literal, map_column_values
from kinfold.functions.temporal import seconds_between
from kinfold.model import RECORD_KEY, PAIR_KEY, SUSPECT
from kinfold.operators import entities, scoring
from kinfold.operators.census import Census, has_any, rules_of_pairs
from kinfold.operators.graph.components import connected_components
from kinfold.operators.graph.constraints import build_constrained_clusters
from kinfold.operators.graph.cuts import edges_without
from kinfold.operators.graph.links import RULE_RANKS, pairs_to_edges
from kinfold.operators.graph.paths import links_by_component
from kinfold.operators.joins import (
    aggregate,
    get_first_per_group,
    get_last_per_group,
    lookup_join,
    union_by_name,
    with_pair_columns,
)
from kinfold.scratch import materialize
from kinfold.settings import Settings

APPROVED = "decision = 'APPROVE'"
REJECTED = "decision = 'REJECT'"

VERDICT_COLUMNS = ["assigned_to", "decision", "decision_reason", "decided_ts"]
REVIEW_ORDER = ["decided_ts", "review_id"]

_STATUS = map_column_values(
    "decision", {"APPROVE": "APPROVED", "REJECT": "REJECTED"}, "OPEN"
)
_KEY_A = ["system_a", "record_id_a"]
_KEY_B = ["system_b", "record_id_b"]
_SECONDS_PER_DAY = 86_400


def _canonicalize_pairs(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Sort keys a and b into canonical left/right order, regardless of the order submitted."""
    a, b = (
        f"struct({system} AS system, {id_} AS id)" for system, id_ in (_KEY_A, _KEY_B)
    )
    return df.selectExpr(
        f"least({a}, {b}).system AS left_source_system",
        f"least({a}, {b}).id AS left_source_record_id",
        f"greatest({a}, {b}).system AS right_source_system",
        f"greatest({a}, {b}).id AS right_source_record_id",
        *extra_cols,
    )


def key_reviews_by_pair(reviews: DataFrame) -> DataFrame:
    """Key each review by its canonical pair key."""
    return _canonicalize_pairs(reviews, "review_id", *VERDICT_COLUMNS)


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review of each pair, preserving the key order the steward submitted."""
    return get_last_per_group(
        _canonicalize_pairs(reviews, "*"), PAIR_KEY, REVIEW_ORDER
    ).drop(*PAIR_KEY)


def standing_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per canonical pair key, even if it defers the decision."""
    return get_last_per_group(key_reviews_by_pair(reviews), PAIR_KEY, REVIEW_ORDER)


def build_review_items(suspects: DataFrame) -> DataFrame:
    """Build one review item per scored suspect pair, using its highest-scoring rule."""
    score_cols = ["match_score", "match_rule"]
    scored_pairs = suspects.selectExpr(*PAIR_KEY, *score_cols, "match_rule_version")
    best_matches = get_first_per_group(
        scored_pairs,
        PAIR_KEY,
        ["-match_score", map_column_values("match_rule", RULE_RANKS)],
    )
    return best_matches.selectExpr(
        f"{scoring.match_id()} AS suspect_id", *PAIR_KEY, *score_cols
    )


def add_review_status(items: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each review item to its latest verdict and derive its status."""
    reviewed = items.join(verdicts, PAIR_KEY, "left")
    return reviewed.selectExpr(*items.columns, f"{_STATUS} AS status", *VERDICT_COLUMNS)


def with_verdicts(
    queue: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    """Update a ``scoring.suspect_queue`` with the latest verdict for each pair."""
    review_cols = ["assigned_to", "decision", "decision_reason"]
    suspect_id_expr = (
        f"{scoring.match_id(literal(settings.rule_version))} AS suspect_id"
    )
    verdicts_by_id = get_last_per_group(
        verdicts.selectExpr("*", suspect_id_expr), ["suspect_id"], REVIEW_ORDER
    )
    reviewed = lookup_join(
        queue.drop("status", *review_cols), verdicts_by_id, ["suspect_id"], "left"
    )
    return reviewed.selectExpr("*", f"{_STATUS} AS status").select(*queue.columns)


def _rank_review_rules(settings: Settings) -> list[str]:
    """Return the rules that send pairs to review, sorted by descending weight."""
    rules = settings.rules_graded(SUSPECT)
    return sorted(rules, key=lambda rule: -settings.thresholds[rule].weight)


def compute_review_backlog(
    versions: DataFrame, records: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    """Count review items opened and closed per rule and week, along with the running backlog.

    An item opens once both of its record keys have been ingested, and can't close before that. Only
    items closed by a steward are enumerated; the rest are counted by their keys' ingestion weeks.
    """
    rules = _rank_review_rules(settings)
    rule_expr = case_when(
        {has_any([rule]): literal(rule) for rule in rules}, "string(NULL)"
    )
    first_seen = materialize(
        aggregate(records, RECORD_KEY, "min(ingestion_ts) AS arrived_ts")
    )
    first_seen_weeks = first_seen.selectExpr(
        *RECORD_KEY, "trunc(date(arrived_ts), 'week') AS week"
    )
    versions_with_week = materialize(
        lookup_join(versions, first_seen_weeks, RECORD_KEY)
    )
    opened_counts = Census.of(
        versions_with_week, rules, settings.systems, traits=["week"]
    ).terms.selectExpr(
        f"{rule_expr} AS match_rule",
        "greatest(left_week, right_week) AS week_start",
        "pairs",
    )

    decided_pairs = verdicts.where(f"{APPROVED} OR {REJECTED}").selectExpr(
        *PAIR_KEY, "decided_ts"
    )
    items = rules_of_pairs(decided_pairs, versions).where(has_any(rules))
    opened_ts = "greatest(left_arrived_ts, right_arrived_ts)"
    closed_ts = f"greatest(decided_ts, {opened_ts})"
    closed_items = with_pair_columns(items, first_seen).selectExpr(
        f"{rule_expr} AS match_rule",
        f"trunc(date({closed_ts}), 'week') AS week_start",
        f"{seconds_between(opened_ts, closed_ts)} / {_SECONDS_PER_DAY} AS days_to_close",
    )
    totals = aggregate(
        union_by_name([opened_counts, closed_items]),
        ["match_rule", "week_start"],
        "ifnull(sum(pairs), 0) AS opened",
        "count(days_to_close) AS closed",
        "avg(days_to_close) AS mean_days_to_close",
    )
    return totals.where("opened + closed > 0").selectExpr(
        "* EXCEPT (mean_days_to_close)",
        "sum(opened - closed) OVER (PARTITION BY match_rule ORDER BY week_start) AS backlog",
        "mean_days_to_close",
    )


def find_suspect_entity_pairs(
    versions: DataFrame, assignments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one review task per pair of entities that suspect record pairs would merge.

    The record pairs are counted without being enumerated.
    """
    rules = _rank_review_rules(settings)
    assignments_with_size = entities.with_entity_size(assignments).drop("entity_key")
    versions_with_entity = materialize(
        lookup_join(versions, assignments_with_size, RECORD_KEY)
    )
    census = Census.of(
        versions_with_entity,
        rules,
        settings.systems,
        traits=["golden_id", "entity_size"],
    )
    has_pairs = {
        rule: f"sum(pairs) FILTER (WHERE {has_any([rule])}) > 0" for rule in rules
    }
    score_cases = {
        has_pairs[rule]: literal(settings.thresholds[rule].weight) for rule in rules
    }
    rule_name_exprs = [
        f"if({has_pairs[rule]}, {literal(rule)}, NULL)" for rule in sorted(rules)
    ]
    tasks = aggregate(
        census.terms.where("left_golden_id != right_golden_id"),
        [
            "least(left_golden_id, right_golden_id) AS golden_id_a",
            "greatest(left_golden_id, right_golden_id) AS golden_id_b",
        ],
        "sum(pairs) AS suspect_pairs",
        f"{case_when(score_cases, 'int(NULL)')} AS best_score",
        f"concat_ws({', '.join([literal(','), *rule_name_exprs])}) AS match_rules",
        "max(left_entity_size + right_entity_size) AS merged_keys",
    )
    return tasks.where("suspect_pairs > 0")


def approved_pairs(verdicts: DataFrame, record_keys: DataFrame) -> DataFrame:
    """Return the approved pairs whose keys both exist in ``record_keys``, excluding self-pairs.

    ``record_keys`` must be distinct.
    """
    keys_differ = (
        "left_source_system != right_source_system"
        " OR left_source_record_id != right_source_record_id"
    )
    approved = verdicts.where(APPROVED).where(keys_differ).selectExpr(*PAIR_KEY)
    return with_pair_columns(approved, record_keys.selectExpr(*RECORD_KEY))


def compute_reviewed_labels(
    links: DataFrame, approved: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute entity labels with approved pairs linked and rejected pairs' direct edges removed."""
    remaining_edges = edges_without(
        links, pairs_to_edges(verdicts.where(REJECTED)), settings.systems
    )
    return connected_components(remaining_edges.union(pairs_to_edges(approved)))


def resolve_constrained_entities(
    nodes: DataFrame, links: DataFrame, forbidden_pairs: DataFrame, settings: Settings
) -> DataFrame:
    """Return each record key's connected component and its entity under cannot-link constraints.

    The two keys of a forbidden pair never share an entity, even through transitive links.
    """
    return split_components(
        nodes, links_by_component(links, settings.systems), forbidden_pairs
    )


def split_components(
    nodes: DataFrame, components: DataFrame, forbidden_pairs: DataFrame
) -> DataFrame:
    """Like ``resolve_constrained_entities``, but takes precomputed ``links_by_component`` output."""
    clusters = build_constrained_clusters(components, pairs_to_edges(forbidden_pairs))
    return nodes.join(clusters.hint("merge"), "node", "left").selectExpr(
        *RECORD_KEY,
        "coalesce(component_key, node) AS component_key",
        "coalesce(entity_key, node) AS entity_key",
    )


def get_valid_merge_requests(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the merge requests whose keys both exist, adding ``entity_a`` and ``entity_b``."""
    merges = requests.where("request_type = 'MERGE'").drop(
        "request_type", "revoked_request_id"
    )
    entity_lookup = assignments.selectExpr(*RECORD_KEY, "entity_key")
    with_entity_a = lookup_join(merges, entity_lookup.toDF(*_KEY_A, "entity_a"), _KEY_A)
    with_both_entities = lookup_join(
        with_entity_a, entity_lookup.toDF(*_KEY_B, "entity_b"), _KEY_B
    )
    return materialize(
        with_both_entities.selectExpr(*merges.columns, "entity_a", "entity_b")
    )


def merged_entities(merges: DataFrame) -> DataFrame:
    """Map each entity in ``merges`` to its ``merged_key``, resolving merges transitively."""
    labels = connected_components(
        merges.selectExpr("entity_a AS node", "entity_b AS neighbour")
    )
    return labels.toDF("entity_key", "merged_key")


def with_merged_id(
    df: DataFrame,
    merge_mapping: DataFrame,
    output_col: str,
    settings: Settings,
    entity_col: str = "entity_key",
) -> DataFrame:
    """Add ``output_col`` with the post-merge golden id of the entity in ``entity_col``."""
    joined = lookup_join(
        df,
        merge_mapping.withColumnRenamed("entity_key", entity_col),
        [entity_col],
        "left",
    )
    merged_id_expr = golden_id(f"coalesce(merged_key, {entity_col})", settings.id_width)
    return joined.selectExpr(
        "* EXCEPT (merged_key)", f"{merged_id_expr} AS {output_col}"
    )


def merge_entities(
    assignments: DataFrame, merge_mapping: DataFrame, settings: Settings
) -> DataFrame:
    """Return each key's golden id before and after merging, and the number of entities merged."""
    entity_counts = aggregate(merge_mapping, ["merged_key"], "count(*) AS joined")
    before = assignments.withColumnRenamed("golden_id", "previous_golden_id")
    after = with_merged_id(
        before,
        lookup_join(merge_mapping, entity_counts, ["merged_key"]),
        "golden_id",
        settings,
    )
    return after.selectExpr(
        *RECORD_KEY,
        "previous_golden_id",
        "golden_id",
        "ifnull(joined, 1) AS merged_entities",
    )


def build_merge_log(
    merges: DataFrame, merge_mapping: DataFrame, settings: Settings
) -> DataFrame:
    """Build the audit log of applied merge requests, with their golden ids before and after."""
    return with_merged_id(
        merges, merge_mapping, "merged_golden_id", settings, "entity_a"
    ).selectExpr(
        "* EXCEPT (entity_a, entity_b, merged_golden_id)",
        f"{golden_id('entity_a', settings.id_width)} AS golden_id_a",
        f"{golden_id('entity_b', settings.id_width)} AS golden_id_b",
        "merged_golden_id",
    )


def find_revocations(requests: DataFrame) -> DataFrame:
    """Return the unmerge requests that reference a merge requested at the same time or earlier."""
    merges = requests.where("request_type = 'MERGE'").selectExpr(
        "request_id AS revoked_request_id", "requested_ts AS merged_ts"
    )
    unmerges = lookup_join(
        requests.where("request_type = 'UNMERGE'"), merges, ["revoked_request_id"]
    )
    return unmerges.where("requested_ts >= merged_ts").selectExpr(*requests.columns)


def _exclude_revoked_merges(merges: DataFrame, revocations: DataFrame) -> DataFrame:
    revoked_ids = revocations.selectExpr("revoked_request_id AS request_id").distinct()
    return merges.join(revoked_ids, "request_id", "anti")


def unmerge_entities(
    assignments: DataFrame,
    merges: DataFrame,
    merge_mapping: DataFrame,
    revocations: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each key's golden id with all merges applied and with revoked merges excluded."""
    active_merge_mapping = merged_entities(_exclude_revoked_merges(merges, revocations))
    before = with_merged_id(
        assignments.drop("golden_id"), merge_mapping, "merged_golden_id", settings
    )
    return with_merged_id(
        before, active_merge_mapping, "golden_id", settings
    ).selectExpr(
        *RECORD_KEY,
        "merged_golden_id",
        "golden_id",
        "merged_golden_id != golden_id AS is_changed",
    )


def get_valid_detach_requests(requests: DataFrame, record_keys: DataFrame) -> DataFrame:
    """Return the detach requests whose key exists in ``record_keys``, which must be distinct."""
    existing_keys = record_keys.selectExpr(*RECORD_KEY).toDF(*_KEY_A)
    valid_requests = lookup_join(
        requests.where("request_type = 'DETACH'"), existing_keys, _KEY_A
    )
    return materialize(valid_requests.selectExpr(*requests.columns))


def detach_records(
    assignments: DataFrame,
    links: DataFrame,
    detach_requests: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Recompute all entity assignments after removing every link of the detached records.

    ``detach_requests`` is the output of ``get_valid_detach_requests``.
    """
    detached_keys = detach_requests.selectExpr(*_KEY_A).toDF(*RECORD_KEY).distinct()
    remaining_links = lookup_join(
        links, detached_keys.selectExpr(f"{node_id()} AS node"), ["node"], "anti"
    )
    labels = entities.entity_labels(materialize(remaining_links), settings)
    before = assignments.selectExpr(*RECORD_KEY, "golden_id AS previous_golden_id")
    return (
        entities.with_entities(before, labels, settings)
        .join(detached_keys.selectExpr("*", "true AS is_named"), RECORD_KEY, "left")
        .selectExpr(
            *RECORD_KEY,
            "previous_golden_id",
            "golden_id",
            "is_named IS TRUE AS is_detached",
        )
    )
