"""Jobs that resolve entities from transitive matches and report on the resulting clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinfold.model import RECORD_KEY
from kinfold.operators import entities
from kinfold.plans.build import Build
from kinfold.settings import PHONE_MERGE_SETTINGS, DEFAULT_SETTINGS, Settings


def connected_entities(
    spark: SparkSession, input_dir: str, settings: Settings = PHONE_MERGE_SETTINGS
) -> DataFrame:
    """Resolve record keys to connected components of the match graph, with no hop limit."""
    build = Build.read(spark, input_dir, settings)
    labels = entities.with_entity_size(entities.component_labels(build.links, settings))
    labeled_nodes = build.nodes.join(labels, "node", "left")
    return entities.with_golden_id(
        labeled_nodes, [*RECORD_KEY, "entity_size"], settings
    ).selectExpr(
        *RECORD_KEY, "entity_key", "golden_id", "ifnull(entity_size, 1) AS entity_size"
    )


def round_limit_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many hops full resolution needs and how many components the link limit splits."""
    build = Build.read(spark, input_dir, settings)
    return entities.check_link_limit(build.nodes, build.links, settings)


def match_paths(
    spark: SparkSession, input_dir: str, settings: Settings = PHONE_MERGE_SETTINGS
) -> DataFrame:
    """Explain transitive matches with each key's next hop on a shortest path to its anchor record."""
    build = Build.read(spark, input_dir, settings)
    return entities.match_paths(build.nodes, build.links, settings).drop("node")


def weak_links(
    spark: SparkSession, input_dir: str, settings: Settings = PHONE_MERGE_SETTINGS
) -> DataFrame:
    """Find bridge edges between groups of records, which are the most likely false merges."""
    return entities.find_weak_links(
        Build.read(spark, input_dir, settings).links, settings
    )


def entity_cohesion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how densely each entity is linked and flag entities that may be over-merged."""
    build = Build.read(spark, input_dir, settings)
    members = entities.with_entities(build.current, build.labels, settings)
    return entities.entity_cohesion(members, build.links, settings)


def source_overlap(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count record keys and resolved customers for each combination of source systems."""
    build = Build.read(spark, input_dir, settings).prepare(
        "fixed_assignments", "versions"
    )
    return entities.source_overlap(build.fixed_assignments, build.versions, settings)


def golden_id_collisions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    widths: Sequence[int] = (4, 6, 8, 10, 12, 16),
) -> DataFrame:
    """Check for golden ID collisions between entities when the hash is truncated to each width."""
    return entities.golden_id_collisions(
        Build.read(spark, input_dir, settings).assignments, widths
    )
