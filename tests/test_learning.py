"""Tests for the ML jobs against held-out labels and a reference EM fit. All data is synthetic."""

import math
from collections import defaultdict

import pytest

from kinfold.model import PAIR_KEY
from kinfold.operators.scoring import FLAGS
from kinfold.plans import learning
from kinfold.plans.build import Build
from tests.support import (
    assert_valid_clusters,
    crm,
    erp,
    review,
    collect_sorted_rows,
    get_reference_dicts,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def pair_to_nodes(pair):
    left_system, left_id, right_system, right_id = (pair[column] for column in PAIR_KEY)
    return f"{left_system}:{left_id}", f"{right_system}:{right_id}"


def entity_keys(df):
    return dict(
        collect_sorted_rows(
            df, "concat(source_system, ':', source_record_id)", "entity_key"
        )
    )


def test_model_meets_held_out_auc_and_reloads_with_same_scores(
    spark, folder, warehouse
):
    scored = learning.learned_match_model(spark, folder, warehouse.root).collect()
    held_out = defaultdict(list)
    for row in scored:
        if row.data_split == "TEST":
            held_out[row.label].append(row.match_probability)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in held_out[1] for neg in held_out[0]
    )
    assert min(map(len, held_out.values())) >= 50
    assert u_statistic / (len(held_out[0]) * len(held_out[1])) >= 0.85

    probabilities = {pair_to_nodes(row): row.match_probability for row in scored}
    matches = {
        pair_to_nodes(row) for row in get_reference_dicts("normalized_matches", folder)
    }
    rescored = learning.score_with_stored_model(
        warehouse, Build.read(spark, folder).current
    ).collect()
    assert {pair_to_nodes(row): row.match_probability for row in rescored} == {
        pair: probabilities[pair] for pair in matches
    }


def test_learned_entities_agree_with_held_out_reviews(spark, folder):
    clusters = entity_keys(learning.learned_entities(spark, folder))
    same_entity = defaultdict(list)
    for review_row in get_reference_dicts("standing_reviews", folder):
        a = review_row["left_node"]
        b = review_row["right_node"]
        is_held_out = review_row["decided_ts"] >= learning.LAST_QUARTER
        if (
            is_held_out
            and review_row["system_a"] != review_row["system_b"]
            and {a, b} <= clusters.keys()
        ):
            same_entity[review_row["decision"]].append(clusters[a] == clusters[b])
    assert sum(same_entity["APPROVE"]) >= 0.7 * len(same_entity["APPROVE"]) > 0
    assert sum(same_entity["REJECT"]) <= 0.2 * len(same_entity["REJECT"])

    matches = get_reference_dicts("normalized_matches", folder)
    assert_valid_clusters(clusters, [pair_to_nodes(pair) for pair in matches])


def test_model_does_not_learn_from_single_class_or_held_out_labels(spark, tmp_path):
    rows = [
        make_row(n, email=f"{n}@test.example") for make_row in (crm, erp) for n in "123"
    ]
    rows += [
        review(1, "ERP:1", "CRM:1", "APPROVE"),
        review(2, "CRM:2", "ERP:3", "REJECT", "10-01"),
    ]
    input_dir = write_tables(tmp_path, rows)
    columns = ["data_split", "label", "match_probability"]
    assert collect_sorted_rows(
        learning.learned_match_model(spark, input_dir), *columns
    ) == [
        *[("NONE", None, 0.5)] * 2,
        ("TEST", 0, 0.5),
        ("TRAIN", 1, 0.5),
    ]
    assert (
        len(set(entity_keys(learning.learned_entities(spark, input_dir)).values())) == 6
    )


def test_match_weights_equal_reference_em_fit(spark, awkward_dir):
    pairs = get_reference_dicts("normalized_matches", awkward_dir)
    prior, m, u = 0.5, dict.fromkeys(FLAGS, 0.9), dict.fromkeys(FLAGS, 0.1)

    def likelihood(pair, probs):
        non_null_flags = (flag for flag in FLAGS if pair[flag] is not None)
        return math.prod(
            probs[flag] if pair[flag] else 1 - probs[flag] for flag in non_null_flags
        )

    def estimate_agreement_prob(weights, flag):
        observed = [
            (w, pair[flag]) for w, pair in zip(weights, pairs) if pair[flag] is not None
        ]
        return (sum(w for w, agrees in observed if agrees) + 1) / (
            sum(w for w, _ in observed) + 2
        )

    for _ in range(20):
        joint_probs = [
            (prior * likelihood(p, m), (1 - prior) * likelihood(p, u)) for p in pairs
        ]
        weights = [match / (match + non_match) for match, non_match in joint_probs]
        prior = (sum(weights) + 1) / (len(pairs) + 2)
        m = {flag: estimate_agreement_prob(weights, flag) for flag in FLAGS}
        u = {
            flag: estimate_agreement_prob([1 - weight for weight in weights], flag)
            for flag in FLAGS
        }

    actual = learning.unsupervised_match_weights(spark, awkward_dir).collect()
    for flag, row in zip(FLAGS, actual, strict=True):
        compared_count = sum(pair[flag] is not None for pair in pairs)
        expected = (
            compared_count,
            prior,
            m[flag],
            u[flag],
            math.log2(m[flag] / u[flag]),
        )
        assert (f"{row.field_name}_match", row[1:]) == (flag, pytest.approx(expected))
