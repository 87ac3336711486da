"""Incremental updates to the golden records and review items affected by a batch."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from kinfold.model import AUTO_MATCH, BLOCK_KEY, RECORD_KEY
from kinfold.operators import (
    blocking,
    entities,
    history,
    scoring,
    stewardship,
    survivorship,
)
from kinfold.operators.staging import normalized_records
from kinfold.scratch import materialize
from kinfold.settings import Settings
from kinfold.sources.warehouse import Append, Merge, KeyedReplace

GOLDEN_ID_CHANGED = "NOT golden_id <=> old_golden_id"
EMAIL_INDEX_COLUMNS = ["email", *RECORD_KEY]


def get_affected_ids(keys: DataFrame) -> DataFrame:
    """Return the current and previous (``old_golden_id``) golden ids of ``keys``."""
    return keys.selectExpr("explode(array(golden_id, old_golden_id)) AS golden_id")


def golden_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compute the change feed from stored to rebuilt golden rows for ids from ``get_affected_ids``.

    Each change also includes the ``created_ts`` of the row it changes.
    """
    value_cols = survivorship.GOLDEN_VALUES
    return materialize(
        history.change_feed(stored, rebuilt, ["golden_id"], value_cols, ["created_ts"])
    )


def build_golden_merge(changes: DataFrame, run_ts: datetime) -> Merge:
    """Build a golden table merge from ``golden_changes``. Unchanged rows keep their timestamps."""
    upserts = changes.where("change_type != 'DELETE'").drop("change_type")
    golden_records = survivorship.build_golden_records(upserts, run_ts)
    outdated = changes.where("change_type != 'INSERT'")
    return KeyedReplace(
        golden_records, ["golden_id"], removed=outdated, is_computed=True
    )


def build_key_merge(rows: DataFrame, keys: DataFrame) -> Merge:
    """Build a merge of ``rows`` for computed keys. Keys with an ``old_golden_id`` already exist."""
    return KeyedReplace(
        rows,
        RECORD_KEY,
        removed=keys.where("old_golden_id IS NOT NULL"),
        is_computed=True,
    )


def build_link_block_members(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build distinct block memberships such that any two auto-matching keys share a block."""
    comparison_values = scoring.select_comparison_values(normalized_records(staged))
    blocks = scoring.build_agreement_blocks(
        comparison_values, settings.rules_graded(AUTO_MATCH)
    )
    return blocks.select(*RECORD_KEY, *BLOCK_KEY).distinct()


def build_email_index_append(changed: DataFrame) -> Append:
    """Build an email index append for new latest versions whose email differs from ``old_email``.

    Stale entries are retained so that the index is never rewritten. Look up versions by both email
    and record key to exclude them.
    """
    new_entries = changed.where("email IS NOT NULL AND NOT email <=> old_email")
    return Append(new_entries.select(*EMAIL_INDEX_COLUMNS), by=["email"])


def regroup_by_email(
    changed: DataFrame, email_matches: DataFrame, settings: Settings
) -> DataFrame:
    """Return the latest versions whose entity a batch can affect, with old and new golden ids.

    These are the ``changed`` keys, flagged ``is_changed``, and the stored ``email_matches`` that
    have the previous or current email of a changed key.
    """
    columns = [name for name in email_matches.columns if name != "golden_id"]
    affected = changed.selectExpr(
        *columns, "old_golden_id", "true AS is_changed"
    ).union(
        email_matches.join(changed, RECORD_KEY, "anti").selectExpr(
            *columns, "golden_id", "false"
        )
    )
    return materialize(
        entities.with_entities_by_value(materialize(affected), "email", settings)
    )


def get_blocks_before_and_after(
    block_members: DataFrame, merge: Merge, settings: Settings
) -> list[DataFrame]:
    """Return stored block members before and after ``merge``, excluding blocks with no pairs."""
    combined = materialize(block_members).selectExpr("*", "false AS arrives")
    combined = combined.unionByName(merge.rows.selectExpr("*", "true AS arrives"))
    cross_source = materialize(
        blocking.filter_cross_source_blocks(combined, settings.systems)
    )
    before, incoming = (
        cross_source.where(condition).drop("arrives")
        for condition in ("NOT arrives", "arrives")
    )
    return [before, replace(merge, rows=incoming).applied_to(before)]


def find_suspects_for_keys(
    keys: DataFrame, block_members: DataFrame, settings: Settings
) -> DataFrame:
    """Build review items for ``keys``, given all their blocks from ``build_agreement_blocks``."""
    flagged = block_members.join(
        keys.selectExpr(*RECORD_KEY, "true AS is_touched"), RECORD_KEY, "left"
    )
    members = materialize(
        flagged.selectExpr(*block_members.columns, "is_touched IS TRUE AS is_new")
    )
    pairs = scoring.filter_pairs_decided_in_block(
        blocking.pairs_involving(members, "is_new", settings.systems)
    )
    return stewardship.build_review_items(
        scoring.score_matches(pairs.where("is_candidate"), settings)
    )
