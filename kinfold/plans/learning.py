"""Jobs that learn match probabilities, match weights and source trust from the data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold import tables
from kinfold.model import PAIR_KEY
from kinfold.operators import estimation, learning, scoring
from kinfold.operators.learning import TRAIN, MatchModel
from kinfold.plans.build import Build
from kinfold.plans.schedule import LAST_QUARTER
from kinfold.plans.stewardship import read_verdicts
from kinfold.scratch import materialize
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.warehouse import Warehouse

# Attributes present in every source.
COMMON_ATTRIBUTES = ("full_name", "email", "phone", "country")


def _train_model(features: DataFrame, reviewed_pairs: DataFrame) -> MatchModel:
    """Fit a match model on the training split of the reviewed pairs."""
    return MatchModel.fit(
        learning.compare_pairs(
            reviewed_pairs.where(f"data_split = '{TRAIN}'"), features
        )
    )


def learned_match_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    test_from: datetime = LAST_QUARTER,
) -> DataFrame:
    """Train a match probability model on steward verdicts, save it and score every pair.

    Verdicts from ``test_from`` onward are held out as a test set for evaluating the scores.
    """
    features = learning.build_record_features(
        Build.read(spark, input_dir, settings).current
    )
    reviewed_pairs = materialize(
        learning.get_reviewed_pairs(read_verdicts(spark, input_dir), test_from)
    )
    model = _train_model(features, reviewed_pairs)
    Warehouse(spark, output_dir).publish({tables.MATCH_MODEL: model.as_table(spark)})
    pairs = learning.label_pairs(
        scoring.match_normalized(features, settings), reviewed_pairs
    )
    return model.score(pairs, features).select(
        *PAIR_KEY, "label", "data_split", "match_probability"
    )


def score_with_stored_model(
    warehouse: Warehouse,
    current_records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the normalized matches among ``current_records`` with the latest saved model."""
    model = MatchModel.from_table(warehouse.read(tables.MATCH_MODEL))
    return model.score_matches(
        learning.build_record_features(current_records), settings
    )


def learned_entities(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    test_from: datetime = LAST_QUARTER,
) -> DataFrame:
    """Resolve entities from model scores without transitively merging relatives and colleagues."""
    features = learning.build_record_features(
        Build.read(spark, input_dir, settings).current
    )
    model = _train_model(
        features,
        learning.get_reviewed_pairs(read_verdicts(spark, input_dir), test_from),
    )
    return learning.resolve_entities_with_model(model, features, settings)


def unsupervised_match_weights(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each attribute's agreement weight for match scoring from unlabeled data."""
    current_records = Build.read(spark, input_dir, settings).current
    return estimation.fit_match_weights(
        estimation.count_match_patterns(current_records, settings)
    )


def source_trust(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    attributes: Sequence[str] = COMMON_ATTRIBUTES,
) -> DataFrame:
    """Estimate a trust score per source and attribute from cross-source agreement."""
    members = Build.read(spark, input_dir, settings).members
    return estimation.estimate_source_trust(members, attributes, settings)
