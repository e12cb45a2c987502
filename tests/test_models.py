"""Tests for model properties not covered by the full-table comparisons."""

import pytest
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.models import carries, field_value, opponents, propagation, styles
from tests.support.build import make_event, make_dataframe
from tests.support.compare import rows


def test_field_position_value_is_probability_of_reaching_attacking_third(spark):
    # Of four passes, two lead to a kick and one to another pass. One of the two kicks reaches the attacking third.
    sequences = [["pass", "pass", "kick", None], ["pass", "kick"], ["pass"]]
    events = [
        make_event(
            match_id=match_id,
            event_id=n,
            event_type=event_type or "ruck",
            x_coord=50.0 if event_type else 90.0,
        )
        for match_id, sequence in enumerate(sequences)
        for n, event_type in enumerate(sequence)
    ]
    values = field_value.field_position_value(
        make_dataframe(spark, schemas.EVENT, events)
    )
    assert dict(rows(values, "event_type", "reach_chance")) == pytest.approx(
        {"kick": 1 / 2, "pass": 1 / 3}
    )


def test_propagate_raises_when_not_converged(spark):
    constants = spark.createDataFrame([(1, 1.0)], "node long, constant double")
    weights = spark.createDataFrame(
        [(1, 1, 1.0)], "node long, source long, weight double"
    )
    with pytest.raises(propagation.ConvergenceError):
        propagation.propagate(constants, weights, tolerance=1e-3, max_passes=2)


def test_effect_is_split_between_player_and_sole_opponent(spark):
    billion = 10**9
    matchups = spark.createDataFrame(
        [(1, 8, billion, billion * 8 // 10), (2, 9, billion, billion * 2 // 10)],
        "player_id long, opponent int, carries long, wins long",
    )
    adjusted = rows(opponents.adjusted_gain_line(matchups), "player_id", "adjusted_pct")
    assert dict(adjusted) == pytest.approx({1: 65.0, 2: 35.0}, rel=1e-5)


def predict_distinct_probabilities(spark, gain_lines_by_match):
    """Return the distinct predicted probabilities for carries from one location, holding out match 0."""
    events = [
        make_event(
            event_type="carry",
            match_id=match_id,
            event_id=event_id,
            gain_line=gain_line,
        )
        for match_id, gain_lines in enumerate(gain_lines_by_match)
        for event_id, gain_line in enumerate(gain_lines)
    ]
    scored = carries.score_with_holdout(
        make_dataframe(spark, schemas.EVENT, events), F.col("match_id") == 0
    )
    return [probability for (probability,) in set(rows(scored, "probability"))]


def test_holdout_carries_are_excluded_from_training(spark):
    assert predict_distinct_probabilities(spark, [[1, 1]]) == [0.5]
    assert predict_distinct_probabilities(
        spark, [[-1] * 50, [1, 1, 0]]
    ) == pytest.approx([3 / 5])


def test_training_counts_all_carries_regardless_of_ids(spark):
    with_repeated_ids = [[0], *[[1, 1, 0]] * 10]
    with_unique_ids = [[0], [1, 1, 0] * 10]
    assert predict_distinct_probabilities(spark, with_repeated_ids) == pytest.approx(
        [21 / 32]
    )
    assert predict_distinct_probabilities(spark, with_unique_ids) == pytest.approx(
        [21 / 32]
    )


def test_expected_wins_are_conditioned_on_carry_location(spark):
    # Of 1,000 carries each, 900 succeed near the own goal line and 100 near the opponent's: both as expected.
    events = [
        make_event(
            event_type="carry", player_id=player_id, x_coord=x, gain_line=int(n < wins)
        )
        for player_id, x, wins in [(1, 10.0, 900), (2, 90.0, 100)]
        for n in range(1_000)
    ]
    result = carries.gain_line_over_expected(
        make_dataframe(spark, schemas.EVENT, events)
    )
    assert dict(rows(result, "player_id", "expected_wins")) == pytest.approx(
        {1: 1_000 * 901 / 1_002, 2: 1_000 * 101 / 1_002}
    )


@pytest.mark.parametrize(
    "kinds", [["pass"], ["kick", "ruck"], ["kick", "ruck", "scrum", "carry"]]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, kinds):
    player_event_types = kinds + kinds[:1] * 5
    events = [
        make_event(player_id=n, event_type=event_type)
        for n, event_type in enumerate(player_event_types)
        for _ in range(20)
    ]
    clusters = styles.style_clusters(
        styles.action_profiles(make_dataframe(spark, schemas.EVENT, events))
    )
    assert len(set(rows(clusters, "cluster"))) == len(kinds)
    assert rows(clusters, "distance") == [(0.0,)] * len(player_event_types)
