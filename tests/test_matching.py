"""Tests for blocking, pair scoring and pair counting. All data is synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, permutations

import pytest

from kinfold.model import AUTO_MATCH, MATCH_RULES, PAIR_KEY
from kinfold.operators import blocking, estimation, joins, scoring, similarity
from kinfold.operators.graph.links import LEFT_NODE, RIGHT_NODE
from kinfold.plans import matching
from kinfold.plans.build import Build
from kinfold.settings import DEFAULT_SETTINGS, Threshold
from tests.support import (
    assert_matches_reference,
    to_multiset,
    create_build,
    crm,
    erp,
    frame,
    find_connected_components,
    collect_sorted_rows,
    run_reference_sql,
    get_reference_dicts,
    stripe,
    write_tables,
)

SYSTEMS = DEFAULT_SETTINGS.systems
BIRTH_DATE = "1990-01-01"
MEMBER_SCHEMA = """source_system string, source_record_id string, candidate_rule string,
    candidate_key string, size bigint"""


def generate_overlapping_rows(seed, num_keys=25):
    """Generate raw rows with several versions per key and low-cardinality values, so many match."""
    rng = random.Random(seed)
    rows = []
    for _ in range(4 * num_keys):
        make_row = rng.choice([crm, erp, stripe])
        values = {
            "email": rng.choice(
                [None, *(f"{n}@test.example" for n in range(2 * num_keys))]
            ),
            "phone": rng.choice(
                [None, "1", *(f"555010{n:04}" for n in range(2 * num_keys))]
            ),
        }
        if make_row is not stripe:
            name = rng.choice([None, "Ada", "ADA", "Bo"])
            birth_date = rng.choice([None, BIRTH_DATE, "1991-01-01"])
            values |= {
                "first_name": name,
                "last_name": "Quill",
                "date_of_birth": birth_date,
            }
        rows += [make_row(str(rng.randrange(num_keys)), **values)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def generate_skewed_block_members(seed):
    """Generate members of a few large, overlapping blocks and many small ones."""
    rng = random.Random(seed)
    blocks = ["hot", "hot", "warm", *map(str, range(6))]
    return sorted(
        {
            (system, str(i), rule, rng.choice(blocks), 1 + i % 3)
            for system in SYSTEMS
            for i in range(15)
            for rule in ("A", "A", "B")
        }
    )


def test_null_match_flags_produce_null_explanation(spark):
    rows = [
        crm("left born", email="a", date_of_birth=BIRTH_DATE, phone="1"),
        erp("1", email="a"),
        crm("right born", email="b", phone="1"),
        erp("2", email="b", date_of_birth="1970-07-07"),
        crm("no phones", email="c"),
        erp("3", email="c"),
    ]
    columns = ["left_source_record_id", "phone_match", "dob_match", "match_explanation"]
    explanation = (
        "Matched on EMAIL_EXACT (email=true, phone=false, name=false, dob=false)"
    )
    assert collect_sorted_rows(create_build(spark, rows).scores, *columns) == [
        ("left born", False, None, None),
        ("no phones", None, False, None),
        ("right born", False, False, explanation),
    ]


def test_rule_without_thresholds_scores_zero(spark):
    rows = [crm("C000000000", email="a"), erp("E000000000", email="a")]
    build = create_build(spark, rows, replace(DEFAULT_SETTINGS, thresholds={}))
    assert collect_sorted_rows(
        build.decisions, "match_id", "match_score", "match_status"
    ) == [("af9e339ec8ddd8fbcd856bf1cc78f6e2", 0, "NO_MATCH")]
    assert build.golden.count() == 2
    assert build.suspect_queue.isEmpty()


@pytest.mark.parametrize("tile_side", [1, 128])
def test_scoring_by_rule_matches_scoring_all_candidates(spark, monkeypatch, tile_side):
    monkeypatch.setattr(joins, "TILE_SIDE", tile_side)
    build = create_build(spark, generate_overlapping_rows(1))
    columns = [*PAIR_KEY, *scoring.RULE_FLAGS, "match_rule"]
    by_rule_df = joins.repeat_rows(
        scoring.find_matches_decided_by(build.versions, MATCH_RULES, SYSTEMS)
    )
    assert collect_sorted_rows(by_rule_df, *columns) == collect_sorted_rows(
        build.scores.where("match_rule != 'NO_RULE'"), *columns
    )


@pytest.mark.parametrize("merging", [["PHONE_EXACT"], ["EMAIL_EXACT", "NAME_DOB"]])
def test_entity_assignments_follow_auto_matches_with_custom_thresholds(spark, merging):
    thresholds = {
        rule: Threshold(50, 50 if rule in merging else 60, 0) for rule in MATCH_RULES
    }
    build = create_build(
        spark,
        generate_overlapping_rows(2),
        replace(DEFAULT_SETTINGS, thresholds=thresholds, link_limit=2),
    )
    edges = collect_sorted_rows(
        build.scores.where(f"match_status = '{AUTO_MATCH}'"), LEFT_NODE, RIGHT_NODE
    )
    labels = {node: node for (node,) in collect_sorted_rows(build.nodes, "node")}
    components = find_connected_components(labels, edges)
    for _ in range(2):
        previous_labels = dict(labels)
        for src, dst in edges:
            labels[src] = min(labels[src], previous_labels[dst])
            labels[dst] = min(labels[dst], previous_labels[src])
    node_expr = "concat(source_system, ':', source_record_id)"
    assert (
        dict(collect_sorted_rows(build.assignments, node_expr, "entity_key"))
        == labels
        != components
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_tiled_blocks_yield_each_pair_once(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "TILE_SIDE", 2)
    monkeypatch.setattr(joins, "MAX_STRIPS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    members = generate_skewed_block_members(3)
    expected = [
        (*a[:2], *b[:2], a[3], a[2])
        for a, b in combinations(members, 2)
        if a[0] < b[0] and a[2:4] == b[2:4]
    ]
    candidates_df = blocking.match_candidates(
        frame(spark, MEMBER_SCHEMA, members), SYSTEMS
    )
    assert to_multiset(candidates_df.collect()) == to_multiset(expected)


def test_match_pattern_counts_are_exact_for_large_blocks(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(joins, "TILE_SIDE", 1)
    patterns_df = estimation.count_match_patterns(
        Build.read(spark, awkward_dir).current, DEFAULT_SETTINGS
    )
    matches = get_reference_dicts("normalized_matches", awkward_dir)
    expected = to_multiset([pair[flag] for flag in scoring.FLAGS] for pair in matches)
    assert {row[:-1]: row.pairs for row in patterns_df.collect()} == expected


def test_rule_set_trials_support_any_weight_order(spark, tmp_path):
    thresholds = {"auto_match_min": 2, "suspect_min": 1}
    rule_sets = [
        {
            "rule_version": "".join(map(str, weights)),
            "rule_name": rule,
            "weight": weight,
            **thresholds,
        }
        for weights in permutations(range(3))
        for rule, weight in zip(MATCH_RULES, weights, strict=True)
    ]
    rows = [
        *generate_overlapping_rows(5),
        *(("match_rule_sets", row) for row in rule_sets),
    ]
    input_dir = write_tables(tmp_path, rows)
    assert_matches_reference(
        matching.rule_set_trials(spark, input_dir), "rule_set_trials", input_dir
    )


def test_repeat_rows_expands_counts_larger_than_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_RUN", 4)
    copies = {"one": 1, "full run": 4, "two runs": 8, "ragged": 11}
    repeated_df = joins.repeat_rows(
        frame(spark, "name string, copies bigint", copies.items())
    )
    assert Counter(row.name for row in repeated_df.collect()) == copies


def test_fuzzy_matches_require_review_unless_auto_match_is_enabled(spark):
    shared = {
        "last_name": "Quillington",
        "date_of_birth": BIRTH_DATE,
        "postal_code": "1",
    }
    rows = [crm("1", first_name="Ada", **shared), erp("1", first_name="da", **shared)]
    current_df = create_build(spark, rows).current
    blocking_keys = ["date_of_birth", "postal_code"]
    columns = ["edit_distance", "name_score", "match_status"]
    assert collect_sorted_rows(
        similarity.fuzzy_match(current_df, blocking_keys, SYSTEMS), *columns
    ) == [(1, 93, "SUSPECT")]
    auto_match_df = similarity.fuzzy_match(
        current_df, blocking_keys, SYSTEMS, auto_match_min=90
    )
    assert collect_sorted_rows(auto_match_df, *columns) == [(1, 93, AUTO_MATCH)]


def test_approx_similar_records_has_no_false_positives_and_high_recall(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    actual = to_multiset(matching.approx_similar_records(spark, input_dir).collect())
    expected = to_multiset(run_reference_sql("similar_records", input_dir)[1])
    false_negatives = expected - actual
    assert not actual - expected
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(score < 1 for *_, score in false_negatives)


@pytest.mark.parametrize("width", [3, similarity.BAND_WIDTH, 10])
def test_lsh_band_count_bounds_miss_rate_for_any_width(width):
    assert (1 - 0.7**width) ** similarity.compute_band_count(
        0.7, width
    ) <= similarity.MAX_MISS_RATE
