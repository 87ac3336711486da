"""Streaming jobs that normalize, match and master records as they arrive.

These jobs use no watermark, because a customer record is valid however late it arrives. A single
record can merge or split entities, so matching state can't be partitioned by key and is stored in
tables. Each micro-batch reads only the affected keys, emails or blocks from those tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.model import BLOCK_KEY, RECORD_KEY, PAIR_KEY, RIGHT_KEY, SUSPECT
from kinfold.operators import (
    blocking,
    identity,
    incremental,
    scoring,
    staging,
    stewardship,
    survivorship,
)
from kinfold.operators.incremental import EMAIL_INDEX_COLUMNS, GOLDEN_ID_CHANGED
from kinfold.operators.joins import (
    aggregate,
    broadcast_if_small,
    get_last_per_group,
    apply_per_group,
    union_by_name,
)
from kinfold.operators.staging import HAS_ID, LACKS_ID
from kinfold.plans.schedule import utc_now
from kinfold.scratch import materialize
from kinfold.session import map_in_parallel
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.systems import LOADER_COLUMNS
from kinfold.sources.warehouse import Append, Change, Merge, Warehouse
from kinfold.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob


def stream_normalized_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stage and normalize incoming rows, deduplicating replayed record versions.

    Streaming state holds one digest per version. Rows without an ID are quarantined.
    """
    job = StreamJob("normalized_records", input_dir, Warehouse(spark, output_dir), pace)
    staged = job.staged(settings.sources)
    content = ", ".join(
        f"string({name})" for name in staged.columns if name not in LOADER_COLUMNS
    )
    digest_expr = f"unhex(sha2(to_json(array({content})), 256)) AS digest"
    versions = (
        staged.where(HAS_ID).selectExpr("*", digest_expr).dropDuplicates(["digest"])
    )

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        new_versions = staging.normalized_records(batch.where(HAS_ID)).drop(
            *LOADER_COLUMNS
        )
        return {
            tables.RECORD_VERSIONS: Append(new_versions),
            tables.ROWS_WITHOUT_ID: Append(batch.where(LACKS_ID)),
        }

    job.run(versions.drop("digest").union(staged.where(LACKS_ID)), build_changes)
    return job.warehouse.read(tables.RECORD_VERSIONS)


def stream_match_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Emit each candidate pair once, in the micro-batch where its second record arrives."""
    job = StreamJob("match_candidates", input_dir, Warehouse(spark, output_dir), pace)
    block_index = job.state_table("block_members")

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        existing_members = job.warehouse.fetch(
            block_index, batch.select(*BLOCK_KEY), like=batch
        )
        new_members, candidates = blocking.match_batch(
            batch, existing_members, settings.systems
        )
        return {
            block_index: blocking.cluster_by_block_key(new_members),
            tables.CANDIDATES: Append(candidates.drop("new_side")),
        }

    records = staging.normalized_records(job.staged(settings.sources).where(HAS_ID))
    job.run(blocking.assign_blocking_keys(records), build_changes)
    return job.warehouse.read(tables.CANDIDATES)


def stream_golden_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the identity, crosswalk and golden tables as new versions merge and split entities.

    Only the latest version of each key is used. Keys from different systems that share a raw email
    form an entity. Each micro-batch regroups only the records that share an old or new email with
    a changed key.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("golden_customers", input_dir, warehouse, pace)
    latest_table = job.state_table("latest_versions")
    email_index = job.state_table("email_holders")

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        warehouse.require_in_step(
            latest_table, tables.IDENTITY, tables.CROSSWALK, tables.GOLDEN
        )
        now = utc_now()
        schema_template = batch.selectExpr("*", "'' AS golden_id")
        current = warehouse.fetch(
            latest_table, batch.select(*RECORD_KEY), like=schema_template
        )
        changed = materialize(
            staging.find_superseding_versions(batch, current, ["email", "golden_id"])
        )
        lookup_keys = changed.selectExpr("explode(array(email, old_email)) AS email")
        # The email index is only used for partition pruning, so skip it if nothing can be pruned.
        if warehouse.has(latest_table) and not warehouse.is_spread_over(
            latest_table, changed
        ):
            lookup_keys = warehouse.fetch(
                email_index, lookup_keys, like=batch.select(*EMAIL_INDEX_COLUMNS)
            )
        related_records = warehouse.fetch(
            latest_table, lookup_keys, like=schema_template
        )
        members = incremental.regroup_by_email(changed, related_records, settings)

        select_survivors = partial(survivorship.survivors, settings=settings)
        survivors = apply_per_group(members, ["golden_id"], select_survivors)
        rebuilt = survivorship.build_golden_records(
            survivorship.golden_values(survivors), now
        )
        existing = warehouse.fetch(
            tables.GOLDEN, incremental.get_affected_ids(members), like=rebuilt
        )
        golden_changes = incremental.golden_changes(existing, rebuilt)
        updated = members.where(f"is_changed OR {GOLDEN_ID_CHANGED}")
        reassigned = members.where(GOLDEN_ID_CHANGED)
        return {
            latest_table: incremental.build_key_merge(
                updated.selectExpr(*current.columns), updated
            ),
            email_index: incremental.build_email_index_append(changed),
            tables.IDENTITY: incremental.build_key_merge(
                identity.identity(updated, now), updated
            ),
            tables.CROSSWALK: incremental.build_key_merge(
                identity.crosswalk(reassigned, now), reassigned
            ),
            tables.GOLDEN: incremental.build_golden_merge(golden_changes, now),
        }

    job.run(job.staged(settings.sources).where(HAS_ID), build_changes)
    key_counts = aggregate(
        warehouse.read(tables.CROSSWALK), ["golden_id"], "count(*) AS key_count"
    )
    golden = warehouse.read(tables.GOLDEN).selectExpr(
        "golden_id", *survivorship.GOLDEN_VALUES
    )
    return golden.join(key_counts, "golden_id")


def stream_suspect_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the queue of open suspect pairs as records and reviews arrive.

    A pair is removed when it is approved or rejected, or when a newer record version means it is
    no longer a suspect. Each micro-batch re-evaluates only pairs with a changed or reviewed key.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("suspect_queue", input_dir, warehouse, pace)
    latest_table = job.state_table("latest_versions")
    reviews_table = job.state_table("standing_reviews")
    block_index = job.state_table("block_members")

    def build_blocks(versions: DataFrame) -> DataFrame:
        return scoring.build_agreement_blocks(versions, settings.rules_graded(SUSPECT))

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        records = batch.where("record IS NOT NULL").selectExpr("record.*")
        reviews = batch.where("review IS NOT NULL").selectExpr("review.*")
        reviewed_keys = reviews.selectExpr(*RIGHT_KEY)
        lookup_keys = records.select(*RECORD_KEY).union(reviewed_keys)
        current = materialize(warehouse.fetch(latest_table, lookup_keys, like=records))
        new_versions = materialize(staging.find_superseding_versions(records, current))
        version_merge = Merge(new_versions, RECORD_KEY, is_computed=True)
        affected_keys = broadcast_if_small(
            version_merge.keys().union(reviewed_keys).distinct()
        )

        old_blocks = build_blocks(current.join(version_merge.rows, RECORD_KEY, "semi"))
        block_merge = Merge(
            build_blocks(new_versions),
            [*BLOCK_KEY, *RECORD_KEY],
            removed=old_blocks,
            by=BLOCK_KEY,
            is_computed=True,
        )
        block_keys = build_blocks(current.unionByName(version_merge.rows)).select(
            *BLOCK_KEY
        )
        existing_members = warehouse.fetch(
            block_index, block_keys, like=block_merge.rows
        )
        # The pre-merge blocks yield every potentially stale pair, which avoids scanning the queue.
        stale_suspects, suspects = map_in_parallel(
            spark,
            lambda members: materialize(
                incremental.find_suspects_for_keys(affected_keys, members, settings)
            ),
            incremental.get_blocks_before_and_after(
                existing_members, block_merge, settings
            ),
        )

        pair_keys = suspects.select(*PAIR_KEY).union(reviews.select(*PAIR_KEY))
        all_reviews = reviews.unionByName(
            warehouse.fetch(reviews_table, pair_keys, like=reviews)
        )
        latest_reviews = materialize(
            get_last_per_group(all_reviews, PAIR_KEY, stewardship.REVIEW_ORDER)
        )
        queue = stewardship.add_review_status(suspects, latest_reviews)
        open_suspects = queue.where("status = 'OPEN'").selectExpr(
            *suspects.columns, "assigned_to"
        )
        return {
            latest_table: version_merge,
            block_index: block_merge,
            reviews_table: Merge(
                latest_reviews.join(reviews, PAIR_KEY, "semi"), PAIR_KEY
            ),
            tables.OPEN_SUSPECTS: Merge(
                open_suspects, PAIR_KEY, removed=stale_suspects
            ),
        }

    normalized = staging.normalized_records(job.staged(settings.sources))
    record_stream = scoring.select_comparison_values(normalized, staging.VERSION_ORDER)
    review_stream = stewardship.key_reviews_by_pair(job.table("suspect_reviews"))
    streams = [
        record_stream.selectExpr("struct(*) AS record"),
        review_stream.selectExpr("struct(*) AS review"),
    ]
    job.run(union_by_name(streams), build_changes)
    return warehouse.read(tables.OPEN_SUSPECTS)
