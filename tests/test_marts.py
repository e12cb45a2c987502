"""Example-based tests for KPIs, pitch zones, marts and charts."""

import pytest
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.kpis import exact_ratio, success_pct
from rucklens.functions.zones import Pitch
from rucklens.operators import charts, marts, pitch, reports
from tests.support.build import make_event, make_dataframe, make_player
from tests.support.compare import rows


@pytest.fixture
def inputs(spark):
    def make_inputs(events, players=(make_player(),)):
        return make_dataframe(spark, schemas.EVENT, events), make_dataframe(
            spark, schemas.PLAYER, players
        )

    return make_inputs


def make_carries(*gain_lines, **fields):
    return [
        make_event(event_type="carry", gain_line=gain_line, **fields)
        for gain_line in gain_lines
    ]


def attempts(event_type, successes, total, **fields):
    outcomes = ["success"] * successes + ["fail"] * (total - successes)
    return [
        make_event(event_type=event_type, outcome=outcome, **fields)
        for outcome in outcomes
    ]


def test_computes_gain_line_offload_and_tackle_kpis(inputs):
    events = make_carries(1, 1, 1, 1, 1, 1, 0, 0, -1, -1)
    events += attempts("offload", 9, 12) + attempts("tackle", 42, 50)
    assert rows(marts.player_match_metrics(*inputs(events))) == [
        (
            1,
            10,
            "Ёж Тестов",
            1,
            "Стрела",
            "lock",
            "forwards",
            10,
            6,
            60,
            12,
            9,
            75,
            50,
            42,
            84,
        )
    ]


def test_carry_success_depends_only_on_gain_line(inputs):
    events = (
        make_carries(1, outcome="fail")
        + make_carries(2, -128)
        + [make_event(event_type="Carry", gain_line=1)]
    )
    metrics = marts.player_match_metrics(*inputs(events))
    assert rows(metrics, "carry_attempts", "gain_line_wins") == [(1, 1)]


def test_success_pct_rounds_half_even_and_is_zero_without_attempts(spark):
    halfway_cases = [(1, 32, 3.12), (3, 32, 9.38), (23, 4000, 0.57)]
    cases = sorted([(0, 0, 0.0), (1, 3, 33.33), (2, 3, 66.67), *halfway_cases])
    counts = spark.createDataFrame([case[:2] for case in cases], "won long, tried long")
    assert (
        rows(counts.select("*", success_pct(F.col("won"), F.col("tried")).alias("pct")))
        == cases
    )


def test_exact_ratio_distinguishes_values_beyond_double_precision(spark):
    counts = spark.range(10**12, 10**12 + 2).selectExpr("id - 1 AS won", "id AS tried")
    assert counts.selectExpr("won / tried").distinct().count() == 1
    assert (
        counts.select(exact_ratio(F.col("won"), F.col("tried"))).distinct().count() == 2
    )


def test_exact_ratio_handles_large_numerator(spark):
    ratio = exact_ratio(F.lit(9 * 10**18 + 10**11), F.lit(4 * 10**11))
    assert spark.range(1).select(ratio).first()[0] == 22_500_000.25


def test_pass_only_player_has_metrics_row_but_is_inactive(inputs):
    metrics = marts.player_match_metrics(*inputs([make_event()]))
    assert rows(metrics, "carry_attempts", "tackle_completion_pct") == [(0, 0.0)]
    assert marts.filter_active_players(metrics).isEmpty()


def test_roster_join_drops_unknown_players_and_fans_out_on_duplicates(inputs):
    roster = [
        make_player(),
        make_player(),
        make_player(position="wing"),
        make_player(player_id=12),
    ]
    events, players = inputs(make_carries(1, 1) + make_carries(1, player_id=11), roster)
    metrics = marts.player_match_metrics(events, players)
    assert rows(metrics, "position", "carry_attempts") == [("lock", 4), ("wing", 2)]
    assert rows(marts.player_zone_activity(events, players), "events_count") == [(6,)]
    assert rows(reports.event_row_count(events)) == [("match_events rows", 3)]


def test_assigns_zones_at_boundaries(inputs):
    x_coords = [32.9, 33.0, 66.9, 67.0, 67.1, float("nan")]
    events, _ = inputs(
        [
            make_event(team_id=team_id, x_coord=x)
            for team_id in (1, 2, 3)
            for x in x_coords
        ]
    )
    zone_rows = rows(
        pitch.with_zone_columns(events),
        "team_id",
        "x_coord",
        "field_zone",
        "absolute_zone",
    )
    home_zones = ["own_22", "midfield", "midfield", "opp_22", "opp_22", "opp_22"]
    away_zones = ["opp_22", "midfield", "midfield", "midfield", "own_22", "midfield"]
    assert [row[2] for row in zone_rows] == home_zones + away_zones + ["midfield"] * 6
    assert [row[3] for row in zone_rows] == home_zones * 3


def test_zone_uses_event_team_and_team_name_uses_roster_team(inputs):
    input_dfs = inputs(
        [make_event(team_id=2, x_coord=10.0)],
        [make_player(team_id=1), make_player(team_id=3)],
    )
    assert rows(marts.player_zone_activity(*input_dfs), "team_name", "field_zone") == [
        ("Команда 3", "opp_22"),
        ("Стрела", "opp_22"),
    ]


def test_team_names_and_pitch_are_configurable(inputs):
    reversed_pitch = Pitch(22, 78, attacks_upwards=2, attacks_downwards=1)
    input_dfs = inputs([make_event(x_coord=10.0), make_event(x_coord=30.0)])
    activity = marts.player_zone_activity(
        *input_dfs, team_names={1: "Testers"}, pitch=reversed_pitch
    )
    assert rows(activity, "team_name", "field_zone") == [
        ("Testers", "midfield"),
        ("Testers", "opp_22"),
    ]


def test_charts_average_per_match_percentages_including_zeros(inputs):
    events = (
        make_carries(1, match_id=1)
        + make_carries(*[0] * 9, match_id=2)
        + [make_event(match_id=3)]
    )
    chart = charts.gain_line_chart(marts.player_match_metrics(*inputs(events)))
    assert rows(chart) == [(1, "Ёж Тестов", 100 / 3)]


def test_team_filter_applies_before_grouping_by_player_name(inputs):
    same_name_players = [make_player(), make_player(player_id=11, team_id=9)]
    input_dfs = inputs(
        make_carries(1) + make_carries(0, player_id=11), same_name_players
    )
    metrics = marts.player_match_metrics(*input_dfs)
    activity = marts.player_zone_activity(*input_dfs)
    for teams, expected_mean, expected_events in (
        ([], 50.0, 2),
        (["Стрела"], 100.0, 1),
    ):
        dashboard = charts.build_dashboard_charts(metrics, activity, teams)
        assert rows(dashboard["gain_line_chart"], "avg_gain_line_pct") == [
            (expected_mean,)
        ]
        assert rows(dashboard["zone_heatmap"], "events") == [(expected_events,)]


def test_tied_heatmap_cells_get_average_rank(spark):
    cells = spark.createDataFrame(
        [
            (name, "midfield", event_count)
            for name, event_count in zip("abcd", (1, 2, 2, 5))
        ],
        "player_name string, field_zone string, events long",
    )
    normalized = rows(charts.normalize_heatmap(cells), "share", "percentile")
    assert normalized == [(0.1, 0.25), (0.2, 0.625), (0.2, 0.625), (0.5, 1.0)]


def test_team_tackles_are_pooled_not_averaged(inputs):
    events = attempts("tackle", 8, 9) + attempts("tackle", 0, 1, player_id=11)
    metrics = marts.player_match_metrics(
        *inputs(events, [make_player(), make_player(player_id=11)])
    )
    result = reports.check_team_tackle_completion(metrics)
    assert rows(result, "tackle_completion_pct", "meets_yardstick") == [(80.0, True)]
