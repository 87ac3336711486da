"""Compare candidate pairs, score them and log the match decisions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from kinfold.functions.cleaning import folded
from kinfold.functions.identifiers import null_propagating_hash
from kinfold.functions.sql import case_when, literal, map_column_values
from kinfold.model import (
    BLOCK_KEY,
    EMAIL_EXACT,
    RECORD_KEY,
    MATCH_RULES,
    NAME_DOB,
    NO_MATCH,
    NO_RULE,
    PAIR_KEY,
    PHONE_EXACT,
    SUSPECT,
)
from kinfold.operators import blocking
from kinfold.operators.joins import (
    aggregate,
    broadcast_if_small,
    get_last_per_group,
    lookup_join,
    union_by_name,
    with_pair_rows,
)
from kinfold.operators.staging import HAS_ID
from kinfold.scratch import materialize
from kinfold.settings import Settings

ENGINE_VERSION = "v1"

RULE_FLAGS = ["email_match", "phone_match", "name_match", "dob_match"]
FLAGS = [*RULE_FLAGS, "address_match"]

# Maps each match flag to the ``select_normalized_values`` column it compares.
NORMALIZED_FLAGS = {
    "email_match": "email_key",
    "phone_match": "phone_key",
    "name_match": "name",
    "dob_match": "born",
    "address_match": "address_key",
}

_RULE_CONDITIONS = {
    EMAIL_EXACT: "email_match",
    PHONE_EXACT: "phone_match",
    NAME_DOB: "name_match AND dob_match",
}

# SQL expressions for the values that the match rules compare.
_COMPARISON_EXPRS = {
    "email_key": blocking.EXACT_VALUES[EMAIL_EXACT],
    "phone_key": blocking.EXACT_VALUES[PHONE_EXACT],
    "name_dob_key": blocking.EXACT_VALUES[NAME_DOB],
    "has_phone": "phone IS NOT NULL",
    "name": "nullif(name_norm, '')",
    "born": "date_of_birth",
}

# Two flags are nullable: phone_match when neither side has a phone, and dob_match when only the
# left side has a birth date.
_EVIDENCE_EXPRS = [
    "(left_email_key = right_email_key) IS TRUE AS email_match",
    "if(left_has_phone OR right_has_phone, (left_phone_key = right_phone_key) IS TRUE, NULL)"
    " AS phone_match",
    "(left_name = right_name) IS TRUE AS name_match",
    "if(left_born IS NULL, false, left_born = right_born) AS dob_match",
]

# Per rule, the exact blocking key and the key that two records share when they satisfy the rule.
_EXACT_KEYS = {
    EMAIL_EXACT: "email_key",
    PHONE_EXACT: "phone_key",
    NAME_DOB: "name_dob_key",
}
AGREEMENT_KEYS = _EXACT_KEYS | {NAME_DOB: "concat(name, string(born))"}

# Records that share this value match on a higher-priority rule than their block's rule.
_STRONGER_RULE_VALUE = f"""CASE candidate_rule
    WHEN '{PHONE_EXACT}' THEN email_key
    WHEN '{NAME_DOB}' THEN coalesce(concat('email ', email_key), concat('phone ', phone_key))
END"""


def select_comparison_values(
    records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the record key and comparison values of each record with a non-null id."""
    value_exprs = (f"{sql} AS {name}" for name, sql in _COMPARISON_EXPRS.items())
    return records.where(HAS_ID).selectExpr(*extra_cols, *RECORD_KEY, *value_exprs)


def deduplicate_versions(
    records: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the ``select_comparison_values`` rows, counting occurrences in ``copies``."""
    values = select_comparison_values(records, scope_cols)
    return materialize(aggregate(values, values.columns, "count(*) AS copies"))


def build_version_blocks(
    versions: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct record keys per exact block, given ``deduplicate_versions`` output."""
    return blocking.assign_blocking_keys(
        versions, _EXACT_KEYS, [*scope_cols, *RECORD_KEY]
    ).distinct()


def build_candidate_blocks(
    values: DataFrame, systems: Sequence[str], extra_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign the record key of each row to every exact block that can produce a pair.

    ``values`` is the output of ``select_comparison_values`` and is scanned twice. Returns the
    members of oversized blocks, then the members of the remaining blocks.
    """
    members = blocking.assign_blocking_keys(
        values, _EXACT_KEYS, [*extra_cols, *RECORD_KEY]
    )
    return blocking.split_oversized_blocks(members, BLOCK_KEY, systems)


def compute_match_evidence(
    pairs: DataFrame, records: DataFrame, eager: bool = True
) -> DataFrame:
    """Compute the five match flags for every combination of each pair's left and right rows."""
    values = select_comparison_values(
        records, ["if(address_line_1 IS NULL, NULL, address_hash) AS address"]
    )
    address_match_expr = "(left_address = right_address) IS TRUE AS address_match"
    return with_pair_rows(pairs, values, eager=eager).selectExpr(
        *PAIR_KEY, *_EVIDENCE_EXPRS, address_match_expr
    )


def match_rule(evidence: DataFrame) -> DataFrame:
    """Add ``match_rule``, the highest-priority rule the flags satisfy. The address is ignored."""
    rule_cases = {
        condition: literal(rule) for rule, condition in _RULE_CONDITIONS.items()
    }
    return evidence.selectExpr(
        "*", f"{case_when(rule_cases, literal(NO_RULE))} AS match_rule"
    )


def score_matches(matches: DataFrame, settings: Settings) -> DataFrame:
    """Add the score, rule version and status. The score is one rule's weight, never a sum."""
    configured_rules = [rule for rule in MATCH_RULES if rule in settings.thresholds]
    weights = {rule: settings.thresholds[rule].weight for rule in configured_rules}
    statuses = {rule: settings.status_of(rule) for rule in configured_rules}
    return matches.selectExpr(
        "*",
        f"{map_column_values('match_rule', weights, 0)} AS match_score",
        f"{literal(settings.rule_version)} AS match_rule_version",
        f"{map_column_values('match_rule', statuses, NO_MATCH)} AS match_status",
    )


def match_explanation(scores: DataFrame) -> DataFrame:
    """Add an explanation listing the rule and the four rule flags, or null if any flag is null."""
    template = "Matched on %s (email=%s, phone=%s, name=%s, dob=%s)"
    flags_not_null = " AND ".join(f"{flag} IS NOT NULL" for flag in RULE_FLAGS)
    explanation_expr = (
        f"format_string('{template}', match_rule, {', '.join(RULE_FLAGS)})"
    )
    return scores.selectExpr(
        "*", f"if({flags_not_null}, {explanation_expr}, NULL) AS match_explanation"
    )


def match_scores(evidence: DataFrame, settings: Settings) -> DataFrame:
    """Add the match rule, score, rule version, status and explanation to each evidence row."""
    return match_explanation(score_matches(match_rule(evidence), settings))


def build_agreement_blocks(values: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Assign comparison values to blocks in which every pair satisfies the block's rule."""
    if not rules:
        return build_agreement_blocks(values, MATCH_RULES).where("false")
    return blocking.assign_blocking_keys(
        values, {rule: AGREEMENT_KEYS[rule] for rule in rules}, ["*"]
    )


def filter_pairs_decided_in_block(pairs: DataFrame) -> DataFrame:
    """Add match evidence and keep the pairs whose highest-priority rule is their block's rule.

    ``pairs`` must be generated from ``build_agreement_blocks``. Each pair is kept in only one
    block, so no shuffle is needed to deduplicate. ``is_candidate`` is false for pairs that exact
    blocking would miss because their raw names differ.
    """
    is_candidate = (
        f"candidate_rule != '{NAME_DOB}' OR left_name_dob_key = right_name_dob_key"
    )
    evidence = pairs.selectExpr(
        "*", *_EVIDENCE_EXPRS, f"{is_candidate} AS is_candidate"
    )
    return match_rule(evidence).where("match_rule = candidate_rule")


def _generate_undecided_pairs(
    members: DataFrame, block_cols: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Generate pairs within agreement blocks, pruning many that match a higher-priority rule.

    In an oversized block, members that share the most frequent value of a higher-priority rule
    (such as duplicates of one person) are not paired with each other.
    """
    oversized, regular = blocking.split_oversized_blocks(members, block_cols, systems)
    pairs = blocking.cross_source_pairs(
        regular, regular, systems, block_cols, tiled=False
    )
    if oversized.isEmpty():
        return pairs
    with_stronger_value = oversized.selectExpr(
        "*", f"{_STRONGER_RULE_VALUE} AS stronger"
    )
    counts = aggregate(
        with_stronger_value,
        [*block_cols, "stronger AS commonest"],
        "count(stronger) AS holders",
    )
    with_mode = materialize(
        lookup_join(
            with_stronger_value,
            get_last_per_group(counts, block_cols, ["holders", "commonest"]),
            block_cols,
        )
    )
    differs_from_mode = "(stronger = commonest) IS NOT TRUE"
    return union_by_name(
        [
            pairs,
            blocking.pairs_involving(with_mode, differs_from_mode, systems, block_cols),
        ]
    )


def find_matches_decided_by(
    versions: DataFrame,
    rules: Sequence[str],
    systems: Sequence[str],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return evidence for the candidate rows whose highest-priority matching rule is in ``rules``.

    Each row represents ``copies`` identical rows of ``compute_match_evidence``. Only blocks for the
    given rules are paired, so listing suspects never generates the pairs of a hot email key.
    Versions that differ in any of ``scope_cols`` are not compared.
    """
    pairs = _generate_undecided_pairs(
        build_agreement_blocks(versions, rules), [*scope_cols, *BLOCK_KEY], systems
    )
    evidence_cols = [*scope_cols, *PAIR_KEY, *RULE_FLAGS, "match_rule"]
    matches = filter_pairs_decided_in_block(pairs).selectExpr(
        "*", "left_copies * right_copies AS copies"
    )
    if NAME_DOB not in rules:
        return matches.where("is_candidate").selectExpr(*evidence_cols, "copies")

    matches = materialize(matches.selectExpr(*evidence_cols, "copies", "is_candidate"))
    exact_matches = matches.where("is_candidate").drop("is_candidate")
    # Names that match only after normalization count if their record keys share another exact block.
    normalized_matches = aggregate(
        matches.where("NOT is_candidate"), evidence_cols, "sum(copies) AS copies"
    )
    exact_members = blocking.assign_blocking_keys(
        versions, _EXACT_KEYS, [*scope_cols, *RECORD_KEY]
    )
    shared_block_matches = blocking.find_shared_blocks(
        broadcast_if_small(normalized_matches), exact_members, scope_cols
    )
    return exact_matches.union(shared_block_matches.drop(*BLOCK_KEY).distinct())


def match_id(rule_version: str = "match_rule_version") -> str:
    """Return the SQL expression for a pair's id, stable across runs for a given rule version."""
    return null_propagating_hash([*PAIR_KEY, rule_version])


def match_decisions(scores: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the audit log of all scored pairs, regardless of status."""
    return scores.selectExpr(
        f"{match_id()} AS match_id",
        "left_source_system AS source_record_id_a_system",
        "left_source_record_id AS source_record_id_a",
        "right_source_system AS source_record_id_b_system",
        "right_source_record_id AS source_record_id_b",
        "match_score",
        "match_status",
        "match_rule",
        "match_rule_version",
        "match_explanation",
        f"{literal(run_ts)} AS decision_ts",
        f"{literal(ENGINE_VERSION)} AS decision_engine_version",
    )


def suspect_queue(decisions: DataFrame, run_ts: datetime) -> DataFrame:
    """Build a queue of open, unassigned review items from the suspect match decisions."""
    review_cols = ["assigned_to", "decision", "decision_reason"]
    return decisions.where(f"match_status = '{SUSPECT}'").selectExpr(
        "match_id AS suspect_id",
        "source_record_id_a",
        "source_record_id_b",
        "match_score",
        "match_rule",
        "match_rule_version",
        "match_explanation",
        "'OPEN' AS status",
        *(f"CAST(NULL AS STRING) AS {name}" for name in review_cols),
        *(f"{literal(run_ts)} AS {name}" for name in ("created_ts", "updated_ts")),
    )


def select_normalized_values(
    current_records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select each current record's five normalized match values, with null for unusable ones."""
    street = folded("address_line_1")
    postal_code = folded("postal_code")
    return current_records.selectExpr(
        *RECORD_KEY,
        f"{blocking.NORMALIZED_RULES[EMAIL_EXACT]} AS email_key",
        f"{blocking.NORMALIZED_RULES[PHONE_EXACT]} AS phone_key",
        "nullif(name_norm, '') AS name",
        "date_of_birth AS born",
        f"concat(md5(nullif({street}, '')), nullif({postal_code}, '')) AS address_key",
        *extra_cols,
    )


def match_normalized(
    values: DataFrame,
    settings: Settings,
    scope_cols: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Find and score the cross-source pairs whose normalized values satisfy a match rule.

    ``values`` is the output of ``select_normalized_values`` and is scanned several times. A flag is
    null unless both records have a usable value. Both records must match on ``scope_cols``.
    ``extra_cols`` adds expressions over the ``left_*`` and ``right_*`` columns, evaluated in the
    same task that generates the pair.
    """
    members = build_agreement_blocks(values, MATCH_RULES)
    pairs = blocking.cross_source_pairs(
        members, members, settings.systems, [*scope_cols, *BLOCK_KEY]
    )
    evidence = pairs.selectExpr(
        *PAIR_KEY,
        *(
            f"left_{column} = right_{column} AS {flag}"
            for flag, column in NORMALIZED_FLAGS.items()
        ),
        *extra_cols,
        "candidate_rule",
    )
    matches = match_rule(evidence).where("match_rule = candidate_rule")
    return score_matches(matches, settings).drop("candidate_rule", "match_rule_version")
