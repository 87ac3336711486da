"""Jobs for candidate generation, match scoring and match rule tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.functions.sql import literal
from kinfold.model import BLOCK_KEY, RECORD_KEY
from kinfold.operators import blocking, rule_evaluation, scoring, similarity, staging
from kinfold.operators.staging import HAS_ID
from kinfold.plans.build import Build
from kinfold.plans.schedule import LAST_MONTH, YEAR_END, loaded_before
from kinfold.plans.stewardship import read_verdicts
from kinfold.scratch import materialize, stash
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.configuration import rule_sets
from kinfold.sources.inputs import read_table
from kinfold.sources.systems import CRM, ERP
from kinfold.sources.warehouse import Append, Warehouse

MATCH_KEYS = {
    "email_phone_key": ("email_norm", "phone_norm"),
    "name_dob_key": ("name_norm", "date_of_birth"),
    "name_postal_key": ("name_norm", "postal_code"),
}

# Only these two sources have birth dates and street addresses.
_WITH_ADDRESSES = Settings(sources=(CRM, ERP))
_CRM_AND_ERP_IDS = [
    "left_source_record_id AS crm_record_id",
    "right_source_record_id AS erp_record_id",
]


def match_candidates(
    spark: SparkSession,
    input_dir: str,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find cross-source candidate pairs that match exactly on email, phone, or name and birth date."""
    return Build.read(spark, input_dir, settings, run_ts).candidates


def match_scores(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the score, match status and explanation for each candidate pair."""
    return Build.read(spark, input_dir, settings).scores


def match_decisions(
    spark: SparkSession,
    input_dir: str,
    run_ts: datetime = YEAR_END,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the match decision log, with deterministic IDs that are stable across runs."""
    return Build.read(spark, input_dir, settings, run_ts).decisions


def match_keys(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Mapping[str, Sequence[str]] = MATCH_KEYS,
) -> DataFrame:
    """Return each record's qualified ID and one hashed blocking key per entry in ``keys``."""
    records = staging.add_qualified_record_id(
        Build.read(spark, input_dir, settings).records
    )
    return staging.add_match_keys(records, keys).selectExpr(
        *RECORD_KEY, "qualified_id", *keys
    )


def normalized_matches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match the latest record versions on normalized values, ignoring case and formatting."""
    normalized = scoring.select_normalized_values(
        Build.read(spark, input_dir, settings).current
    )
    return scoring.match_normalized(materialize(normalized), settings)


def fuzzy_name_matches(
    spark: SparkSession,
    input_dir: str,
    suspect_min: int = similarity.FUZZY_SUSPECT_MIN,
    auto_match_min: int = similarity.FUZZY_AUTO_MIN,
) -> DataFrame:
    """Fuzzy-match CRM and ERP names by edit distance, blocking on birth date and postal code.

    This job is report-only and does not merge records.
    """
    current = Build.read(spark, input_dir, _WITH_ADDRESSES).current
    blocking_columns = ["date_of_birth", "postal_code"]
    systems = _WITH_ADDRESSES.systems
    scored_pairs = similarity.fuzzy_match(
        current, blocking_columns, systems, suspect_min, auto_match_min
    )
    return scored_pairs.selectExpr(
        *_CRM_AND_ERP_IDS, "edit_distance", "name_score", "match_status"
    )


def approx_similar_records(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    band_width: int = similarity.BAND_WIDTH,
) -> DataFrame:
    """Find CRM and ERP records with similar names and addresses, without an exact join key."""
    current = Build.read(spark, input_dir, _WITH_ADDRESSES).current
    eligible_records = current.where("name_norm != '' AND address_line_1 != ''")
    text_expr = "concat_ws('', full_name, address_line_1, postal_code)"
    systems = _WITH_ADDRESSES.systems
    pairs = similarity.find_similar_texts(
        eligible_records, text_expr, systems, threshold, band_width
    )
    return pairs.selectExpr(*_CRM_AND_ERP_IDS, "similarity")


def block_size_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each block's size and candidate pair count to estimate the cost of matching."""
    records = Build.read(spark, input_dir, settings).records.where(HAS_ID)
    return blocking.block_size_profile(
        blocking.assign_blocking_keys(records).distinct(), settings.systems
    )


def capped_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    max_block_size: int = 20,
) -> DataFrame:
    """Generate candidate pairs, skipping oversized blocks such as placeholders and shared mailboxes.

    The skipped blocks and their sizes are written to the warehouse.
    """
    members = blocking.block_members(
        Build.read(spark, input_dir, settings).records.where(HAS_ID)
    )
    candidates, skipped_blocks = blocking.capped_candidates(
        members, settings.systems, max_block_size
    )
    Warehouse(spark, output_dir).publish({tables.SKIPPED_BLOCKS: skipped_blocks})
    return candidates


def within_source_duplicates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate accounts within a source system, which cross-source matching never compares."""
    return blocking.find_within_source_duplicates(
        Build.read(spark, input_dir, settings).current
    )


def match_against_block_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batch_from: datetime = LAST_MONTH,
) -> DataFrame:
    """Find the new candidate pairs for rows loaded since ``batch_from``, and store the batch.

    The block store is clustered by blocking key and is bootstrapped from earlier rows if it does
    not exist. Candidates are stored with the batch so that a rerun returns the same pairs.
    """
    records = Build.read(spark, input_dir, settings).records.where(HAS_ID)
    is_before_batch = loaded_before(batch_from)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(tables.BLOCK_MEMBERS):
        initial_members = blocking.block_members(records.where(is_before_batch))
        warehouse.publish(
            {tables.BLOCK_MEMBERS: blocking.cluster_by_block_key(initial_members)}
        )

    batch_members = stash(
        blocking.assign_blocking_keys(
            records.where(f"NOT {is_before_batch}")
        ).distinct()
    )
    stored_members = warehouse.fetch(
        tables.BLOCK_MEMBERS, batch_members.select(*BLOCK_KEY), like=batch_members
    )
    new_members, candidates = blocking.match_batch(
        batch_members, stored_members, settings.systems
    )
    batch_from_sql = literal(batch_from)
    warehouse.publish(
        {
            tables.BLOCK_MEMBERS: blocking.cluster_by_block_key(new_members),
            tables.BATCH_CANDIDATES: Append(
                candidates.selectExpr("*", f"{batch_from_sql} AS batch_from")
            ),
        }
    )
    return (
        warehouse.read(tables.BATCH_CANDIDATES)
        .where(f"batch_from = {batch_from_sql}")
        .drop("batch_from")
    )


def rule_set_trials(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate how each proposed set of thresholds would affect match decisions and entities."""
    proposed_rule_sets = rule_sets(read_table(spark, input_dir, "match_rule_sets"))
    trial_settings = {
        name: replace(settings, thresholds=rules)
        for name, rules in proposed_rule_sets.items()
    }
    versions = Build.read(spark, input_dir, settings).versions
    return rule_evaluation.rule_set_trials(versions, trial_settings, settings.systems)


def blocking_recall(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each blocking rule's reduction in comparisons and its recall on approved pairs."""
    versions = Build.read(spark, input_dir, settings).versions
    verdicts = read_verdicts(spark, input_dir)
    return rule_evaluation.compute_blocking_recall(versions, verdicts, settings.systems)


def rule_precision(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each match rule's precision per source pair, using steward verdicts as ground truth."""
    versions = Build.read(spark, input_dir, settings).versions
    verdicts = read_verdicts(spark, input_dir)
    return rule_evaluation.compute_rule_precision(versions, verdicts, settings.systems)
