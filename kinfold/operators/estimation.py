"""Unsupervised estimation of match weights and source trust.

Both models depend only on agreement patterns, of which there are few. Spark counts the patterns
once, and the iterations run on those counts instead of rescanning the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from kinfold.model import MATCH_RULES
from kinfold.operators import scoring
from kinfold.operators.graph.links import aggregate_per_system
from kinfold.operators.joins import aggregate
from kinfold.operators.pair_counts import agreement_counts
from kinfold.operators.scoring import FLAGS
from kinfold.operators.survivorship import (
    ENTITY_ATTRIBUTE_KEY,
    build_attribute_candidates,
    survivor_rank_sql,
)
from kinfold.scratch import materialize
from kinfold.settings import Settings
from kinfold.sources.inputs import create_constant_table

# Initial EM parameters: the match prior and agreement probabilities for matches and non-matches.
_INITIAL_PRIOR = 0.5
_INITIAL_M_U_PROBABILITIES = (0.9, 0.1)


def count_match_patterns(current_records: DataFrame, settings: Settings) -> DataFrame:
    """Count normalized matches among current records for each combination of agreement flags."""
    members = scoring.build_agreement_blocks(
        materialize(scoring.select_normalized_values(current_records)), MATCH_RULES
    )
    counts = agreement_counts(members, scoring.NORMALIZED_FLAGS, settings.systems)
    deduplicated_counts = scoring.match_rule(counts).where(
        "match_rule = candidate_rule"
    )
    return aggregate(deduplicated_counts, FLAGS, "sum(pairs) AS pairs")


def fit_match_weights(patterns: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit the Fellegi-Sunter model to ``count_match_patterns`` output by expectation maximization.

    Flags are assumed conditionally independent given match status, and null flags are ignored.
    All estimates use Laplace (add-one) smoothing.
    """
    counts = np.array(sorted(patterns.collect(), key=str), dtype=float).reshape(
        -1, len(FLAGS) + 1
    )
    agrees = counts[:, :-1] == 1
    disagrees = counts[:, :-1] == 0
    pair_counts = counts[:, -1]
    compared = agrees | disagrees

    prior, m_u_probs = _INITIAL_PRIOR, np.outer(
        _INITIAL_M_U_PROBABILITIES, np.ones(len(FLAGS))
    )
    for _ in range(iterations):
        likelihood = np.exp(
            np.log(m_u_probs) @ agrees.T + np.log1p(-m_u_probs) @ disagrees.T
        )
        joint = likelihood * [[prior], [1 - prior]]
        weights = pair_counts * joint / joint.sum(axis=0)
        prior = (weights[0].sum() + 1) / (pair_counts.sum() + 2)
        m_u_probs = (weights @ agrees + 1) / (weights @ compared + 2)

    rows = [
        (
            flag.removesuffix("_match"),
            int(compared_pairs),
            *map(float, (prior, m, u, np.log2(m / u))),
        )
        for flag, compared_pairs, m, u in zip(
            FLAGS, pair_counts @ compared, *m_u_probs, strict=True
        )
    ]
    schema = """field_name string, compared_pairs bigint, match_prior double,
        m_probability double, u_probability double, agree_weight double"""
    return create_constant_table(patterns.sparkSession, rows, schema)


def estimate_source_trust(
    members: DataFrame,
    attributes: Sequence[str],
    settings: Settings,
    iterations: int = 10,
) -> DataFrame:
    """Estimate a trust score from 0 to 1 per system and attribute, based on cross-source agreement.

    A system's claim is its best-ranked value for an entity. A claim's support is the trust-weighted
    fraction of claiming systems that agree with it, and a system's trust is its mean support.
    """
    systems = settings.systems
    top_ranked_expr = aggregate_per_system("min", survivor_rank_sql(settings), systems)
    candidates = build_attribute_candidates(members, settings, attributes)
    claims = aggregate(
        candidates, ENTITY_ATTRIBUTE_KEY, f"{top_ranked_expr}.attribute_value AS claims"
    )
    # Encode each claim as the position of its first occurrence, or 0 if there is no claim.
    pattern_expr = (
        "transform(claims, claim -> ifnull(array_position(claims, claim), 0)) AS camps"
    )
    multi_source_claims = claims.where("size(array_compact(claims)) > 1")
    patterns = sorted(
        aggregate(
            multi_source_claims, ["attribute_name", pattern_expr], "count(*) AS n"
        ).collect()
    )

    rows = []
    for attribute in sorted({pattern.attribute_name for pattern in patterns}):
        attr_patterns = [
            pattern for pattern in patterns if pattern.attribute_name == attribute
        ]
        counts, scores = _compute_trust_scores(
            np.array([p.camps for p in attr_patterns]),
            [p.n for p in attr_patterns],
            iterations,
        )
        rows += [
            (attribute, system, int(count), float(trust))
            for system, count, trust in zip(systems, counts, scores, strict=True)
            if count
        ]
    schema = "attribute_name string, source_system string, contest_count bigint, trust double"
    return create_constant_table(members.sparkSession, rows, schema)


def _compute_trust_scores(
    patterns: np.ndarray, pattern_counts: Sequence[int], iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each system's comparison count and trust score from agreement pattern counts."""
    has_claim = patterns > 0
    agrees = (patterns[:, :, None] == patterns[:, None, :]) & has_claim[:, :, None]
    counts = np.dot(pattern_counts, has_claim)
    trust = np.ones(patterns.shape[1])
    for _ in range(iterations):
        support = (agrees @ trust) / (has_claim @ trust)[:, None]
        trust = np.dot(pattern_counts, support) / np.maximum(counts, 1)
    return counts, trust
