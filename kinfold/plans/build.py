"""Pipeline layers for a single mastering run and for multi-run backfills."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import literal, literal_list
from kinfold.model import ATTRIBUTES, RECORD_KEY, RUN, RUNS, SUSPECT
from kinfold.operators import (
    blocking,
    entities,
    identity,
    scoring,
    staging,
    survivorship,
)
from kinfold.operators.graph.links import build_graph_nodes
from kinfold.operators.joins import (
    aggregate,
    coalesce_checkpoint,
    apply_per_group,
    sparse_lookup_join,
    repeat_rows,
)
from kinfold.plans.schedule import YEAR_END
from kinfold.scratch import materialize
from kinfold.session import map_in_parallel
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.inputs import read_raw


def read_staged(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read, stage and union the raw tables of all configured sources."""
    return staging.union_sources(read_raw(spark, input_dir, settings.sources))


@dataclass(frozen=True, eq=False)
class Build:
    """Pipeline layers from staged rows to golden records, each planned lazily on first access.

    A job computes only the layers it uses, and shared layers are computed once. With
    ``eager=False``, planning the candidates, scores and decisions triggers no Spark jobs, which
    makes them suitable for views.
    """

    staged: DataFrame
    settings: Settings = DEFAULT_SETTINGS
    run_ts: datetime = YEAR_END
    eager: bool = True

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        run_ts: datetime = YEAR_END,
    ) -> "Build":
        """Create a build from the raw tables in ``input_dir``."""
        return cls(read_staged(spark, input_dir, settings), settings, run_ts)

    def prepare(self, *layers: str) -> "Build":
        """Materialize the checkpoints of independent layers in parallel."""
        map_in_parallel(
            self.records.sparkSession, lambda layer: getattr(self, layer), layers
        )
        return self

    @cached_property
    def records(self) -> DataFrame:
        """All staged rows with normalized columns and fingerprints."""
        return staging.normalized_records(self.staged)

    @cached_property
    def current(self) -> DataFrame:
        """The latest record for each record key."""
        return staging.normalized_records(staging.latest_versions(self.staged))

    @cached_property
    def versions(self) -> DataFrame:
        """The versions of each record key, deduplicated on the columns used for scoring."""
        return scoring.deduplicate_versions(self.records)

    @cached_property
    def candidates(self) -> DataFrame:
        """Cross-source candidate pairs that share an exact blocking key."""
        block_members = blocking.assign_blocking_keys(self.records).distinct()
        block_members = materialize(block_members) if self.eager else block_members
        pairs = blocking.match_candidates(
            block_members, self.settings.systems, self.eager
        )
        return pairs.selectExpr("*", f"{literal(self.run_ts)} AS created_ts")

    @cached_property
    def scores(self) -> DataFrame:
        """Graded match scores for every row combination of each candidate pair."""
        pairs = blocking.candidate_pairs(self.candidates)
        evidence = scoring.compute_match_evidence(pairs, self.records, self.eager)
        return scoring.match_scores(evidence, self.settings)

    @cached_property
    def decisions(self) -> DataFrame:
        """The audit log of match decisions, derived from the scores."""
        return scoring.match_decisions(self.scores, self.run_ts)

    @cached_property
    def suspects(self) -> DataFrame:
        """Match scores that need manual review, with duplicate row counts in ``copies``."""
        rules = self.settings.rules_graded(SUSPECT)
        matches = scoring.find_matches_decided_by(
            self.versions, rules, self.settings.systems
        )
        return scoring.score_matches(matches, self.settings)

    @cached_property
    def suspect_queue(self) -> DataFrame:
        """The review queue, with one open item per suspect decision."""
        scores = repeat_rows(scoring.match_explanation(self.suspects))
        return scoring.suspect_queue(
            scoring.match_decisions(scores, self.run_ts), self.run_ts
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The match graph nodes, one per distinct record key."""
        return build_graph_nodes(self.staged)

    @cached_property
    def links(self) -> DataFrame:
        """The link groups of the auto-merge matches."""
        return entities.build_auto_merge_links(self.records, self.settings)

    @cached_property
    def labels(self) -> DataFrame:
        """The entity key of each linked node."""
        return entities.entity_labels(self.links, self.settings)

    @cached_property
    def assignments(self) -> DataFrame:
        """The entity assigned to each record key."""
        return entities.entity_assignments(self.staged, self.labels, self.settings)

    @cached_property
    def fixed_assignments(self) -> DataFrame:
        """The assignments, materialized for jobs that read them more than once."""
        return materialize(self.assignments)

    @cached_property
    def members(self) -> DataFrame:
        """All staged rows that have a record id, with their assigned entity."""
        return entities.with_entities(
            self.staged, self.labels, self.settings, is_stored=True
        )

    @cached_property
    def contenders(self) -> DataFrame:
        """Member attributes with a unique ``row_id``, materialized for reuse across the marts."""
        columns = [
            "golden_id",
            "entity_key",
            *RECORD_KEY,
            "source_updated_ts",
            *ATTRIBUTES,
        ]
        with_row_id = self.members.selectExpr(
            *columns, "monotonically_increasing_id() AS row_id"
        )
        return materialize(with_row_id)

    @cached_property
    def judged(self) -> DataFrame:
        """``contenders`` with survivor flags and an ``is_shared`` flag for golden id collisions."""
        is_shared = "min(entity_key) < max(entity_key) AS is_shared"
        return materialize(
            survivorship.flag_surviving_members(
                self.contenders, self.settings, [is_shared]
            )
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The survivor for each entity and attribute. Reuses ``judged`` if already computed."""
        if "judged" in vars(self):
            return self.judged.where("winners IS NOT NULL").select(
                "golden_id", "winners.*"
            )
        select_survivors = partial(survivorship.survivors, settings=self.settings)
        return materialize(
            apply_per_group(self.contenders, ["golden_id"], select_survivors)
        )

    @cached_property
    def identity(self) -> DataFrame:
        """The identity table."""
        return identity.identity(self.contenders, self.run_ts)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The crosswalk table."""
        return identity.crosswalk(self.identity, self.run_ts)

    @cached_property
    def lineage(self) -> DataFrame:
        """The attribute lineage table."""
        return survivorship.attribute_lineage(self.judged, self.settings, self.run_ts)

    @cached_property
    def golden(self) -> DataFrame:
        """The golden table."""
        return survivorship.build_golden_records(
            survivorship.golden_values(self.winners), self.run_ts
        )


@dataclass(frozen=True, eq=False)
class Backfill:
    """Multiple historical runs over the same staged rows, resolved in one set of shuffles.

    Each run includes the rows ingested before its timestamp. The last run includes all rows.
    """

    staged: DataFrame
    settings: Settings
    run_times: Sequence[datetime]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: Settings,
        run_times: Sequence[datetime],
    ) -> "Backfill":
        """Create a backfill from the raw tables in ``input_dir``."""
        return cls(
            read_staged(spark, input_dir, settings), settings, sorted(set(run_times))
        )

    @cached_property
    def records_with_runs(self) -> DataFrame:
        """One row per record, with the runs that include it in ``run_times``."""
        return self._with_runs(staging.normalized_records(self.staged))

    @cached_property
    def records(self) -> DataFrame:
        """The records, exploded to one row per ``run_ts`` that includes them."""
        return staging.explode_run_times(self.records_with_runs)

    @cached_property
    def labels(self) -> DataFrame:
        """The entity key of each linked node in each run."""
        links = entities.build_auto_merge_links(self.records, self.settings, RUN)
        return materialize(entities.entity_labels(links, self.settings, RUN))

    @cached_property
    def contenders(self) -> DataFrame:
        """The attributes of each row with an id, once per entity, with that membership's ``run_times``.

        Each row is joined to the labels of all its runs at once, so it is shuffled only once. Rows
        whose own node is the entity key in every run skip the shuffle.
        """
        keys_by_run_expr = (
            "map_from_entries(collect_list(struct(run_ts, entity_key))) AS entity_keys"
        )
        nodes = staging.add_qualified_record_id(
            self.staged.where(staging.HAS_ID), "node"
        )
        non_root_labels = aggregate(
            self.labels.where("entity_key != node"), ["node"], keys_by_run_expr
        )
        joined = sparse_lookup_join(nodes, non_root_labels, ["node"])
        entity_key_expr = "explode(array_distinct(transform(run_times, t -> entity_keys[t]))) AS entity_key"
        run_times_expr = (
            "filter(run_times, t -> entity_keys[t] <=> entity_key) AS run_times"
        )
        labeled = self._with_runs(joined).selectExpr("*", entity_key_expr)
        columns = [*RECORD_KEY, "source_updated_ts", *ATTRIBUTES, run_times_expr]
        assigned = entities.with_golden_id(labeled, columns, self.settings)
        return materialize(assigned.drop("entity_key"))

    @cached_property
    def members(self) -> DataFrame:
        """``contenders`` exploded to one row per ``run_ts``."""
        return staging.explode_run_times(self.contenders)

    @cached_property
    def assignments(self) -> DataFrame:
        """The entity assigned to each record key in each run."""
        assigned = entities.entity_assignments(
            self.records, self.labels, self.settings, RUN
        )
        return materialize(assigned)

    @cached_property
    def golden_values(self) -> DataFrame:
        """The golden values of each entity in each run."""

        def select_survivors(df: DataFrame) -> DataFrame:
            return survivorship.survivors(
                staging.explode_run_times(df), self.settings, RUN
            )

        survivors_df = apply_per_group(self.contenders, ["golden_id"], select_survivors)
        return materialize(survivorship.golden_values(survivors_df))

    def assignments_at(self, run_ts: datetime) -> DataFrame:
        """Return the entity assignments for the given run."""
        return _filter_to_run(self.assignments, run_ts)

    def golden_at(self, run_ts: datetime) -> DataFrame:
        """Return the golden table for the given run."""
        values = _filter_to_run(coalesce_checkpoint(self.golden_values), run_ts)
        return survivorship.build_golden_records(values, run_ts)

    def _with_runs(self, df: DataFrame) -> DataFrame:
        run_predicate = f"t -> ingestion_ts < t OR t = {literal(max(self.run_times))}"
        run_times_expr = (
            f"filter(array({literal_list(self.run_times)}), {run_predicate})"
        )
        return df.selectExpr("*", run_times_expr).toDF(*df.columns, *RUNS)


def _filter_to_run(df: DataFrame, run_ts: datetime) -> DataFrame:
    return df.where(f"run_ts = {literal(run_ts)}").drop(*RUN)
