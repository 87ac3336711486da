"""The identity and crosswalk tables: building, querying, repairing and migrating them."""

from datetime import datetime

from pyspark.sql import DataFrame

from kinfold.functions.identifiers import golden_id
from kinfold.functions.sql import case_when, literal
from kinfold.functions.temporal import recency_sort_key
from kinfold.model import RECORD_KEY
from kinfold.operators.joins import aggregate, get_first_per_group, lookup_join
from kinfold.scratch import materialize
from kinfold.settings import Settings

LINK_KEY = ["golden_id", *RECORD_KEY]
IS_COMPLETE_LINK = "(" + " AND ".join(f"{name} IS NOT NULL" for name in LINK_KEY) + ")"

_TIMESTAMP_COLUMNS = ["first_seen_ts", "last_seen_ts", "created_ts", "updated_ts"]
_IS_ACTIVE_LINK = "is_current AND golden_id IS NOT NULL"

# Ids that must not collide with any stored id use the full digest.
_NEW_ID_WIDTH = 32


def identity(members: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one active, current link per member row, first and last seen at its update time."""
    return members.selectExpr(
        *LINK_KEY,
        "'ACTIVE' AS identity_status",
        *(f"source_updated_ts AS {name}" for name in ("first_seen_ts", "last_seen_ts")),
        "true AS is_current",
        *(f"{literal(run_ts)} AS {name}" for name in ("created_ts", "updated_ts")),
    )


def crosswalk(links: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the lookup table between record keys and golden ids, with one current row per link."""
    timestamp_exprs = (f"{literal(run_ts)} AS {name}" for name in _TIMESTAMP_COLUMNS)
    return links.selectExpr(*LINK_KEY, "true AS is_current", *timestamp_exprs)


def lookup_cross_system_ids(members: DataFrame, settings: Settings) -> DataFrame:
    """For each key, return its entity's key count and latest record id in every other system."""
    keys = materialize(
        aggregate(members, LINK_KEY, "max(source_updated_ts) AS updated_ts")
    )
    latest_record_expr = (
        f"min(struct({recency_sort_key('updated_ts')}, source_record_id))"
    )
    target_exprs = []
    for system in settings.systems:
        system_filter = f"FILTER (WHERE source_system = {literal(system)})"
        target_exprs.append(
            f"struct({literal(system)} AS target_system,"
            f" ({latest_record_expr} {system_filter}).source_record_id AS target_record_id,"
            f" count(*) {system_filter} AS target_count)"
        )
    entities = aggregate(
        keys, ["golden_id"], f"array({', '.join(target_exprs)}) AS targets"
    )
    return (
        lookup_join(keys, entities, ["golden_id"])
        .selectExpr(*LINK_KEY, "inline(targets)")
        .where("target_system != source_system")
        .selectExpr(
            *RECORD_KEY,
            "target_system",
            "golden_id",
            "target_record_id",
            "target_count",
        )
    )


def add_golden_ids(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``golden_id`` of each fact's key, or null if unknown. Duplicate links add no rows."""
    return lookup_join(
        facts,
        aggregate(links, RECORD_KEY, "min(golden_id) AS golden_id"),
        RECORD_KEY,
        "left",
    )


def compute_crosswalk_repairs(
    identity_df: DataFrame, crosswalk_df: DataFrame, run_ts: datetime
) -> DataFrame:
    """Reconcile the crosswalk with the identity table, adding each link's ``change_type``.

    A key's latest current identity row is the source of truth. All other links are retained as
    closed. Rows with a null in the link key are dropped.
    """
    current_links = identity_df.where(f"is_current AND {IS_COMPLETE_LINK}").selectExpr(
        *LINK_KEY, *_TIMESTAMP_COLUMNS
    )
    expected_links = get_first_per_group(
        current_links, RECORD_KEY, [recency_sort_key("updated_ts"), "golden_id"]
    ).selectExpr(*LINK_KEY, "struct(first_seen_ts, last_seen_ts) AS truth")
    stored_links = aggregate(
        crosswalk_df.where(IS_COMPLETE_LINK),
        LINK_KEY,
        "bool_or(is_current IS TRUE) AS was_current",
        "min(first_seen_ts) AS first_seen_ts",
        "max(last_seen_ts) AS last_seen_ts",
        "min(created_ts) AS created_ts",
        "max(updated_ts) AS updated_ts",
    )
    change_type_expr = """CASE
        WHEN was_current IS NULL THEN 'INSERTED'
        WHEN was_current = (truth IS NOT NULL) THEN 'KEPT'
        WHEN was_current THEN 'CLOSED'
        ELSE 'REOPENED'
    END"""
    return stored_links.join(expected_links, LINK_KEY, "full").selectExpr(
        *LINK_KEY,
        "truth IS NOT NULL AS is_current",
        "coalesce(first_seen_ts, truth.first_seen_ts) AS first_seen_ts",
        "coalesce(last_seen_ts, truth.last_seen_ts) AS last_seen_ts",
        f"coalesce(created_ts, {literal(run_ts)}) AS created_ts",
        f"if({change_type_expr} = 'KEPT', updated_ts, {literal(run_ts)}) AS updated_ts",
        f"{change_type_expr} AS change_type",
    )


def _find_primary_successors(
    old_links: DataFrame, keys: DataFrame, *entity_cols: str
) -> DataFrame:
    """For each old golden id, find the entity with most of its keys, and their count ``shared``."""
    overlap = aggregate(
        lookup_join(old_links, keys, RECORD_KEY),
        ["golden_id", *entity_cols],
        "count(*) AS shared",
    )
    return get_first_per_group(overlap, ["golden_id"], ["-shared", *entity_cols])


def assign_stable_golden_ids(
    previous: DataFrame, members: DataFrame, run_ts: datetime
) -> DataFrame:
    """Build the next identity table, preserving ids and first-seen times from ``previous``.

    Each old id is a candidate for the entity with most of its keys, and an entity retains its
    oldest candidate as ``kept_id``. Other entities get a new id, salted with a hash of all previous
    ids so that the part of a split entity that lost its id doesn't generate the same one again.
    """
    keys = materialize(
        aggregate(
            members, [*RECORD_KEY, "entity_key"], "min(ingestion_ts) AS loaded_ts"
        )
    )
    old_links = materialize(
        aggregate(
            previous.where(_IS_ACTIVE_LINK),
            LINK_KEY,
            "min(first_seen_ts) AS seen_ts",
            "min(created_ts) AS created_ts",
        )
    )
    creation_times = aggregate(
        old_links, ["golden_id"], "min(created_ts) AS created_ts"
    )
    candidate_ids = _find_primary_successors(old_links, keys, "entity_key").join(
        creation_times, "golden_id"
    )
    retained_ids = aggregate(
        candidate_ids, ["entity_key"], "min(struct(created_ts, golden_id)) AS kept"
    )

    old_ids = previous.selectExpr("golden_id").distinct()
    salt = old_ids.selectExpr("ifnull(bit_xor(xxhash64(golden_id)), 0)").first()[0]
    new_id_expr = golden_id(f"concat('{salt}/', entity_key)", _NEW_ID_WIDTH)
    with_first_seen = keys.join(
        aggregate(old_links, RECORD_KEY, "min(seen_ts) AS seen_ts"), RECORD_KEY, "left"
    )
    run_ts_expr = literal(run_ts)
    return lookup_join(
        with_first_seen, retained_ids, ["entity_key"], "left"
    ).selectExpr(
        f"coalesce(kept.golden_id, {new_id_expr}) AS golden_id",
        *RECORD_KEY,
        "'ACTIVE' AS identity_status",
        "coalesce(seen_ts, loaded_ts) AS first_seen_ts",
        f"{run_ts_expr} AS last_seen_ts",
        "true AS is_current",
        f"coalesce(kept.created_ts, {run_ts_expr}) AS created_ts",
        f"{run_ts_expr} AS updated_ts",
        "entity_key",
        "kept.golden_id AS kept_id",
    )


def id_redirects(previous: DataFrame, stable_ids: DataFrame) -> DataFrame:
    """Map each current id in ``previous`` to its successor from ``assign_stable_golden_ids``.

    An id is ``KEPT``, ``MERGED`` into the entity with most of its keys, or ``GONE`` if none remain.
    """
    old_links = materialize(
        previous.where(_IS_ACTIVE_LINK).selectExpr(*LINK_KEY).distinct()
    )
    keys = stable_ids.selectExpr(
        *RECORD_KEY, "entity_key", "golden_id AS new_golden_id"
    )
    status_expr = case_when(
        {"new_golden_id IS NULL": "'GONE'", "new_golden_id = golden_id": "'KEPT'"},
        "'MERGED'",
    )
    return (
        aggregate(old_links, ["golden_id"], "count(*) AS old_keys")
        .join(
            _find_primary_successors(old_links, keys, "entity_key", "new_golden_id"),
            "golden_id",
            "left",
        )
        .selectExpr(
            "golden_id AS old_golden_id",
            "new_golden_id",
            f"{status_expr} AS fate",
            "old_keys",
            "ifnull(shared, 0) AS forwarded_keys",
        )
    )


def accumulate_redirects(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Combine the ``latest`` run's ``id_redirects`` with earlier ones, resolved to active ids."""
    successors = latest.selectExpr(
        "old_golden_id AS new_golden_id", "new_golden_id AS live_id"
    )
    retired = previous.join(latest, "old_golden_id", "anti")
    resolved = lookup_join(retired, successors, ["new_golden_id"], "left").selectExpr(
        "old_golden_id",
        "live_id AS new_golden_id",
        "if(live_id IS NULL, 'GONE', 'MERGED') AS fate",
        "old_keys",
        "forwarded_keys",
    )
    return latest.union(resolved)


def add_new_id_origin(entities: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the origin columns of a newly issued id: ``founder_key`` and ``created_ts``."""
    return entities.selectExpr(
        "*", "entity_key AS founder_key", f"{literal(run_ts)} AS created_ts"
    )


def assign_persistent_ids(
    assignments: DataFrame, previous: DataFrame, issued_ids: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return one row per entity with its persistent ``golden_id``, id origin and ``key_count``.

    Each id in the ``previous`` run's assignments is a candidate for the entity with most of its
    keys, and an entity retains its oldest candidate. An entity without one gets its default id. If
    that is in ``issued_ids`` or another entity takes precedence, it gets a longer id salted with
    the run timestamp.
    """
    origin_cols = ["created_ts", "founder_key"]
    old_links = previous.select(*LINK_KEY, *origin_cols)
    candidate_ids = _find_primary_successors(
        old_links,
        assignments.select(*RECORD_KEY, "entity_key"),
        "entity_key",
        *origin_cols,
    )
    retained_ids = get_first_per_group(
        candidate_ids.drop("shared"), ["entity_key"], origin_cols
    )
    sizes = aggregate(
        assignments, ["entity_key", "golden_id AS usual_id"], "count(*) AS key_count"
    )
    entities = materialize(sizes.join(retained_ids, "entity_key", "left"))

    unassigned = entities.where("golden_id IS NULL").drop("golden_id", *origin_cols)
    # The empty string sorts before every key, so an already issued id is never reassigned.
    id_requests = unassigned.select("usual_id", "entity_key").union(
        issued_ids.selectExpr("golden_id", "''")
    )
    id_owners = aggregate(id_requests, ["usual_id"], "min(entity_key) AS claimant")
    fallback_id_expr = golden_id(
        f"concat('{run_ts.isoformat()}/', entity_key)", _NEW_ID_WIDTH
    )
    new_entities = add_new_id_origin(
        unassigned.join(id_owners, "usual_id"), run_ts
    ).selectExpr(
        "* EXCEPT (claimant)",
        f"if(claimant = entity_key, usual_id, {fallback_id_expr}) AS golden_id",
    )
    return (
        entities.where("golden_id IS NOT NULL")
        .unionByName(new_entities)
        .drop("usual_id")
    )


def compare_groupings(previous: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute pairwise and per-key (B-cubed) precision and recall against an old identity table.

    All metrics derive from the contingency table of old and new groups, so no pairs are enumerated.
    """
    old_groups = aggregate(
        previous.where(_IS_ACTIVE_LINK), RECORD_KEY, "min(golden_id) AS old_group"
    )
    common_keys = assignments.selectExpr(*RECORD_KEY, "entity_key AS new_group").join(
        old_groups, RECORD_KEY
    )
    contingency = aggregate(
        common_keys, ["old_group", "new_group"], "CAST(count(*) AS DECIMAL(16)) AS n"
    )
    unpivoted = contingency.selectExpr(
        "n", "stack(2, 'old', old_group, 'new', new_group) AS (side, name)"
    )
    group_stats = aggregate(
        unpivoted, ["side", "name"], "sum(n) AS size", "sum(n * n) AS squares"
    )

    def sum_for_side(side: str, metric_expr: str) -> str:
        return f"ifnull(sum({metric_expr}) FILTER (WHERE side = '{side}'), 0)"

    pair_count_expr = "size * (size - 1) DIV 2"
    agreement_expr = "double(squares) / double(size)"
    return group_stats.selectExpr(
        f"{sum_for_side('old', 'bigint(size)')} AS key_count",
        f"{sum_for_side('old', '1')} AS old_groups",
        f"{sum_for_side('new', '1')} AS new_groups",
        f"{sum_for_side('old', pair_count_expr)} AS old_pairs",
        f"{sum_for_side('new', pair_count_expr)} AS new_pairs",
        f"{sum_for_side('old', '(squares - size) DIV 2')} AS common_pairs",
        f"{sum_for_side('new', agreement_expr)} AS precise_keys",
        f"{sum_for_side('old', agreement_expr)} AS recalled_keys",
    ).selectExpr(
        "* EXCEPT (precise_keys, recalled_keys)",
        "try_divide(common_pairs, new_pairs) AS pair_precision",
        "try_divide(common_pairs, old_pairs) AS pair_recall",
        "try_divide(precise_keys, key_count) AS key_precision",
        "try_divide(recalled_keys, key_count) AS key_recall",
    )


def compute_entity_transitions(
    old_assignments: DataFrame, new_assignments: DataFrame
) -> DataFrame:
    """Classify the golden id transitions from ``old_assignments`` to ``new_assignments``."""
    id_mapping = new_assignments.selectExpr(
        *RECORD_KEY, "golden_id AS new_golden_id"
    ).join(
        old_assignments.selectExpr(*RECORD_KEY, "golden_id AS old_golden_id"),
        RECORD_KEY,
        "left",
    )
    key_counts = materialize(
        aggregate(id_mapping, ["old_golden_id", "new_golden_id"], "count(*) AS keys")
    )
    predecessor_counts = aggregate(
        key_counts, ["new_golden_id"], "count(old_golden_id) AS origins"
    )
    successor_counts = aggregate(key_counts, ["old_golden_id"], "count(*) AS heirs")
    transitions = lookup_join(key_counts, predecessor_counts, ["new_golden_id"]).where(
        "old_golden_id IS NOT NULL OR origins = 0"
    )
    transition_expr = """CASE
        WHEN origins = 0 THEN 'NEW'
        WHEN heirs > 1 THEN 'SPLIT'
        WHEN origins > 1 THEN 'MERGED'
        WHEN old_golden_id != new_golden_id THEN 'RENAMED'
        ELSE 'KEPT'
    END"""
    return lookup_join(
        transitions, successor_counts.where("heirs > 1"), ["old_golden_id"], "left"
    ).selectExpr(
        "old_golden_id",
        "new_golden_id",
        f"{transition_expr} AS transition",
        "keys AS key_count",
    )
