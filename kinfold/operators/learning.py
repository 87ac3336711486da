"""Train a model on steward decisions to predict whether two records are the same person.

Each pair gets one level per comparison, and the model is a logistic regression on those levels.
Spark counts the decisions per combination of levels. The number of combinations is bounded by the
levels below regardless of data volume, so the fit itself is small and deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cleaning import folded
from kinfold.functions.identifiers import golden_id
from kinfold.functions.sql import case_when, literal, total, map_column_values
from kinfold.model import RECORD_KEY, PAIR_KEY
from kinfold.operators import blocking, scoring, stewardship
from kinfold.operators.graph.links import (
    build_graph_nodes,
    pairs_to_link_groups,
    aggregate_per_system,
)
from kinfold.operators.graph.paths import links_by_component
from kinfold.operators.joins import (
    aggregate,
    broadcast_if_small,
    lookup_join,
    with_pair_columns,
)
from kinfold.operators.staging import add_qualified_record_id
from kinfold.scratch import materialize
from kinfold.settings import Settings
from kinfold.sources.configuration import config_rows
from kinfold.sources.inputs import create_constant_table

TRAIN, TEST, UNLABELLED = "TRAIN", "TEST", "NONE"

# Pairs above the first threshold are linked; pairs at or below the second cannot share an entity.
MIN_LINK_PROBABILITY = 0.5
MAX_CANNOT_LINK_PROBABILITY = 0.2

# Maximum number of records with a value for it to count as "rare" or "shared", respectively.
_RARE_VALUE_FREQUENCY = 3
_SHARED_VALUE_FREQUENCY = 8

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
_INTERCEPT = ("intercept", "always")


def _build_frequency_levels(column: str) -> dict[str, str]:
    """Build levels by value frequency, since agreement on a common value is weaker evidence."""
    return {
        "missing": f"left_{column} IS NULL OR right_{column} IS NULL",
        "differs": f"left_{column} != right_{column}",
        "rare": f"left_{column}_holders IS NULL",
        "shared": f"left_{column}_holders <= {_SHARED_VALUE_FREQUENCY}",
        "common": "true",
    }


def _build_word_levels(column: str) -> dict[str, str]:
    left, right = f"left_{column}", f"right_{column}"
    return {
        "missing": f"{left} IS NULL OR {right} IS NULL",
        "equal": f"array_contains(right_words, {left}) AND array_contains(left_words, {right})",
        "shortened": f"startswith({left}, {right}) OR startswith({right}, {left})",
        "close": f"levenshtein({left}, {right}, 2) >= 0",
        "differs": "true",
    }


# The levels of each comparison and their SQL conditions. The first matching level applies.
COMPARISONS = {
    "email": _build_frequency_levels("email_key"),
    "phone": _build_frequency_levels("phone_key"),
    "given_name": _build_word_levels("given_name"),
    "family_name": _build_word_levels("family_name"),
    "birth_date": {
        "missing": "left_born IS NULL OR right_born IS NULL",
        "equal": "left_born = right_born",
        "close": "levenshtein(string(left_born), string(right_born), 2) >= 0",
        "differs": "true",
    },
    "place": {
        "same_address": "left_address_key = right_address_key",
        "same_postal_code": "left_postal_code = right_postal_code",
        "other_country": "left_country != right_country",
        "other_postal_code": "left_postal_code != right_postal_code",
        "unknown": "true",
    },
}


@dataclass(frozen=True)
class MatchModel:
    """Log-odds weights per ``(comparison, level)``. With no weights, every pair scores 0.5."""

    weights: Mapping[tuple[str, str], float]

    @classmethod
    def fit(cls, training_pairs: DataFrame) -> "MatchModel":
        """Fit to ``compare_pairs`` rows that have a ``label``; both classes must be present."""
        agg_exprs = ["sum(label) AS matches", "count(*) AS pairs"]
        patterns = sorted(
            aggregate(training_pairs, list(COMPARISONS), *agg_exprs).collect()
        )
        match_counts = np.array([pattern.matches for pattern in patterns])
        pair_counts = np.array([pattern.pairs for pattern in patterns])
        if not 0 < match_counts.sum() < pair_counts.sum():
            return cls({})

        terms = [
            (name, level) for name, levels in COMPARISONS.items() for level in levels
        ]
        design = np.array(
            [[1, *(p[name] == level for name, level in terms)] for p in patterns]
        )
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = 1 / (1 + np.exp(-design @ weights))
            gradient = (
                design.T @ (match_counts - pair_counts * probs)
                - _RIDGE_PENALTY * weights
            )
            hessian = (design.T * (pair_counts * probs * (1 - probs))) @ design
            step = np.linalg.solve(
                hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
            )
            weights += step / max(1, np.abs(step).max())
        return cls(
            dict(zip([_INTERCEPT, *terms], weights.round(9).tolist(), strict=True))
        )

    @property
    def probability(self) -> str:
        """SQL for ``match_probability``, over the ``left_*`` and ``right_*`` features of a pair."""
        terms = [literal(self.weights.get(_INTERCEPT, 0.0))]
        for name, levels in COMPARISONS.items():
            weights = (
                literal(self.weights.get((name, level), 0.0)) for level in levels
            )
            terms.append(case_when(dict(zip(levels.values(), weights, strict=True))))
        return f"1 / (1 + exp(-{total(terms)})) AS match_probability"

    def score(self, pairs: DataFrame, features: DataFrame) -> DataFrame:
        """Add ``match_probability`` to pairs with both keys in ``build_record_features`` output."""
        return with_pair_columns(pairs, features).selectExpr(
            *pairs.columns, self.probability
        )

    def score_matches(
        self, features: DataFrame, settings: Settings, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return normalised matches that agree on ``within``, with their ``match_probability``.

        Pairs are scored in the task that generates them, so those filtered out are never shuffled.
        """
        matches = scoring.match_normalized(
            features, settings, within, [self.probability]
        )
        return matches.select(*PAIR_KEY, "match_probability")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame for storage."""
        rows = [(*term, weight) for term, weight in self.weights.items()]
        return create_constant_table(
            spark, rows, "comparison string, level string, weight double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "MatchModel":
        """Load a model from a weights table produced by ``as_table``."""
        return cls(
            {(row.comparison, row.level): row.weight for row in config_rows(table)}
        )


def build_record_features(current_records: DataFrame) -> DataFrame:
    """Build the comparison features for each current record.

    These include email and phone frequencies, which are null for rare values.
    """
    name_tokens = "array_remove(split(name_norm, ' '), '')"
    features = materialize(
        scoring.select_normalized_values(
            current_records,
            [
                f"{name_tokens} AS words",
                f"try_element_at({name_tokens}, 1) AS given_name",
                f"try_element_at({name_tokens}, -1) AS family_name",
                *(
                    f"nullif({folded(name)}, '') AS {name}"
                    for name in ("postal_code", "country")
                ),
            ],
        )
    )
    with_counts = features
    for column in ("email_key", "phone_key"):
        value_counts = aggregate(features, [column], f"count(*) AS {column}_holders")
        frequent_values = broadcast_if_small(
            value_counts.where(f"{column}_holders > {_RARE_VALUE_FREQUENCY}")
        )
        with_counts = lookup_join(with_counts, frequent_values, [column], "left")
    return materialize(with_counts)


def get_reviewed_pairs(decisions: DataFrame, test_start: datetime) -> DataFrame:
    """Return reviewed cross-source pairs with a ``label`` and a ``data_split`` by decision time."""
    reviewed = decisions.where(f"{stewardship.APPROVED} OR {stewardship.REJECTED}")
    return reviewed.where("left_source_system != right_source_system").selectExpr(
        *PAIR_KEY,
        f"int({stewardship.APPROVED}) AS label",
        f"if(decided_ts < {literal(test_start)}, '{TRAIN}', '{TEST}') AS data_split",
    )


def label_pairs(matches: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Combine ``get_reviewed_pairs`` output with the remaining rule matches, left unlabelled."""
    return (
        matches.select(*PAIR_KEY)
        .join(reviewed, PAIR_KEY, "full")
        .fillna({"data_split": UNLABELLED})
    )


def compare_pairs(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Add comparison levels to pairs with both keys in ``build_record_features`` output."""
    level_exprs = (
        f"{case_when({condition: literal(level) for level, condition in levels.items()})} AS {name}"
        for name, levels in COMPARISONS.items()
    )
    return with_pair_columns(pairs, features).selectExpr(*pairs.columns, *level_exprs)


def resolve_entities_with_model(
    model: MatchModel, features: DataFrame, settings: Settings
) -> DataFrame:
    """Cluster record keys into entities, linking the highest-probability matches first.

    Low-probability pairs become cannot-link constraints that also block transitive matches, so a
    sparse record cannot merge two relatives or colleagues. Constraints are computed only within
    connected components, so unrelated pairs that share a placeholder value are never stored.
    """
    scored = model.score_matches(features, settings)
    likely_matches = scored.where(
        f"match_probability > {literal(MIN_LINK_PROBABILITY)}"
    )
    links = materialize(
        pairs_to_link_groups(likely_matches, "int(100 * (1 - match_probability))")
    )
    components = links_by_component(links, settings.systems)

    non_clique_nodes = _find_non_clique_components(components, settings.systems)
    non_clique_features = materialize(
        add_qualified_record_id(features, "node").join(non_clique_nodes, "node")
    )
    rescored = model.score_matches(non_clique_features, settings, within=["entity_key"])
    cannot_link_pairs = materialize(
        rescored.where(f"match_probability <= {literal(MAX_CANNOT_LINK_PROBABILITY)}")
    )
    clustered = stewardship.split_components(
        build_graph_nodes(features), components, cannot_link_pairs
    )
    return clustered.selectExpr(
        *RECORD_KEY,
        "entity_key",
        f"{golden_id('entity_key', settings.id_width)} AS golden_id",
    )


def _find_non_clique_components(
    components: DataFrame, systems: Sequence[str]
) -> DataFrame:
    """Return ``(node, entity_key)`` for components where a cross-source pair has no direct link."""
    nodes = aggregate(
        components, ["entity_key", "source_system", "node"], "count(*) AS links"
    )
    nodes = materialize(nodes)
    sizes_expr = f"{aggregate_per_system('count', 'node', systems)} AS sizes"
    possible_pair_count = blocking.cross_source_pair_count(systems, "double")
    totals = aggregate(nodes, ["entity_key"], sizes_expr, "sum(links) AS ends")
    return lookup_join(
        nodes, totals.where(f"ends < 2 * {possible_pair_count}"), ["entity_key"], "semi"
    ).select("node", "entity_key")
