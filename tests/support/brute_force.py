"""Validate queries that have no SQL equivalent against exact single-machine computations."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pytest import approx

from rucklens import schemas
from rucklens.models.styles import ACTIONS
from rucklens.plans.definitions import build_sql_definition
from tests.support.compare import assert_same_rows, collect_records, rows, run_sql


def event_publish(answer: pa.Table, data_dir: str) -> None:
    assert_same_rows(
        answer.drop_columns("value"), run_sql(data_dir, "FROM match_events")
    )
    for row in collect_records(answer):
        message = json.loads(row["value"])
        assert "\n" not in row["value"]
        assert list(message) == schemas.EVENT.names
        assert message["event_time"] == f"{row['event_time']:%Y-%m-%d %H:%M:%S}"
        assert all(
            message[name] == row[name]
            for name in ("player_id", "event_type", "gain_line")
        )


def approx_active_players(answer: pa.Table, data_dir: str) -> None:
    expected = run_sql(
        data_dir,
        """SELECT season, competition, count(*) AS events, count(DISTINCT player_id) AS players
           FROM match_events
           JOIN (SELECT DISTINCT match_id, competition, season FROM matches) USING (match_id)
           GROUP BY season, ROLLUP (competition)""",
    )
    assert_same_rows(answer.drop_columns("players"), expected.drop_columns("players"))
    assert [row[-1] for row in rows(answer)] == approx(
        [row[-1] for row in rows(expected)], rel=0.03
    )


def approx_gauge_quantiles(answer: pa.Table, data_dir: str) -> None:
    hourly_samples = run_sql(
        data_dir,
        f"""SELECT metric, date_trunc('hour', ts) AS hour_start,
                   list(value ORDER BY value) AS levels
            FROM ({build_sql_definition("clean_samples")})
            WHERE starts_with(metric, 'ClickHouseMetrics_') GROUP BY ALL""",
    )
    gauge_values = {
        (row["metric"], row["hour_start"]): row["levels"]
        for row in collect_records(hourly_samples)
    }
    assert rows(answer, "metric", "hour_start") == sorted(gauge_values)
    for row in collect_records(answer):
        values = gauge_values[row["metric"], row["hour_start"]]
        assert row["samples"] == len(values)
        tolerance = 0.005 * len(values) + 1
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def pass_network_influence(answer: pa.Table, data_dir: str) -> None:
    order_by = "match_id, event_time, event_id, team_id, player_id, event_type, outcome"
    events = collect_records(
        run_sql(data_dir, f"FROM match_events ORDER BY {order_by}")
    )
    edges = [
        (event["player_id"], next_event["player_id"])
        for event, next_event in pairwise(events)
        if event["event_type"] in ("pass", "offload")
        and event["outcome"] == "success"
        and _is_same_match_and_team(event, next_event)
        and event["player_id"] != next_event["player_id"]
    ]
    players = sorted({player for edge in edges for player in edge})
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert [row[:3] for row in rows(answer)] == [
        (p, out_degree[p], in_degree[p]) for p in players
    ]

    num_players = len(players)
    player_index = {player: i for i, player in enumerate(players)}
    transition_matrix = np.zeros((num_players, num_players))
    for passer, receiver in edges:
        transition_matrix[player_index[receiver], player_index[passer]] += (
            1 / out_degree[passer]
        )
    for player in set(players) - set(out_degree):
        transition_matrix[:, player_index[player]] = 1 / num_players
    pagerank = np.linalg.solve(
        np.identity(num_players) - 0.85 * transition_matrix,
        np.full(num_players, 0.15) / num_players,
    )
    assert [row[3] for row in rows(answer)] == approx(pagerank, rel=1e-3)


def field_position_value(answer: pa.Table, data_dir: str) -> None:
    events = run_sql(
        data_dir,
        """SELECT *, if(team_id = 1, x_coord >= 67, x_coord < 33) AS attacking,
                  floor(if(team_id = 1, x_coord::DOUBLE, 100 - x_coord::DOUBLE) / 10)::INT AS band
           FROM match_events WHERE team_id IN (1, 2) AND x_coord BETWEEN 0 AND 100
           ORDER BY match_id, event_time, event_id, team_id, outcome, event_type, x_coord""",
    )
    events = [
        row | {"state": (row["event_type"], row["band"])}
        for row in collect_records(events)
    ]
    visits = Counter(row["state"] for row in events if not row["attacking"])
    state_index = {state: i for i, state in enumerate(sorted(visits))}
    matrix = np.diag([float(visits[state]) for state in state_index])
    attacking_entries = np.zeros(len(state_index))
    for event, next_event in pairwise(events):
        if (
            event["attacking"]
            or event["outcome"] == "turnover"
            or not _is_same_match_and_team(event, next_event)
        ):
            continue
        if next_event["attacking"]:
            attacking_entries[state_index[event["state"]]] += 1
        else:
            matrix[state_index[event["state"]], state_index[next_event["state"]]] -= 1
    assert [row[:3] for row in rows(answer)] == [
        (*state, visits[state]) for state in state_index
    ]
    assert [row[3] for row in rows(answer)] == approx(
        np.linalg.solve(matrix, attacking_entries), rel=1e-6
    )


def opponent_adjusted_gain_line(answer: pa.Table, data_dir: str) -> None:
    carries = run_sql(
        data_dir,
        """SELECT player_id, if(team_id = 1, away_team_id, home_team_id) AS club,
                  (gain_line = 1)::INT AS won
           FROM match_events
           JOIN (SELECT DISTINCT match_id, home_team_id, away_team_id FROM matches) USING (match_id)
           WHERE event_type = 'carry' AND gain_line IN (-1, 0, 1) AND team_id IN (1, 2)""",
    )
    players, player_indices = np.unique(carries["player_id"], return_inverse=True)
    clubs, club_indices = np.unique(carries["club"], return_inverse=True)
    successes = np.array(carries["won"])
    counts = list(
        zip(
            players, np.bincount(player_indices), np.bincount(player_indices, successes)
        )
    )
    assert [row[:3] for row in rows(answer)] == counts

    mean = successes.sum() / max(len(successes), 1)
    effect_indices = (player_indices, len(players) + club_indices)
    normal_matrix = 20 * np.identity(len(players) + len(clubs))
    rhs = np.zeros(len(normal_matrix))
    for row_indices in effect_indices:
        np.add.at(rhs, row_indices, successes - mean)
        for column_indices in effect_indices:
            np.add.at(normal_matrix, (row_indices, column_indices), 1)
    effects = np.linalg.solve(normal_matrix, rhs)[: len(players)]
    assert [row[3] for row in rows(answer)] == approx(100 * (mean + effects), rel=1e-4)


def carry_success_model(answer: pa.Table, data_dir: str) -> None:
    baseline = run_sql(
        data_dir,
        f"""SELECT match_id, event_id, player_id, event_time, crossed, match_id % 5 = 0 AS held_out,
                   (1 + count(*) FILTER (crossed AND NOT held_out) OVER same_zone)
                       / (2 + count(*) FILTER (NOT held_out) OVER same_zone) AS probability
            FROM ({build_sql_definition("scored_events")}) WHERE carried
            WINDOW same_zone AS (PARTITION BY field_zone)""",
    )
    assert_same_rows(
        answer.drop_columns("probability"), baseline.drop_columns("probability")
    )
    assert all(0 < probability < 1 for probability in answer["probability"].to_pylist())

    def compute_holdout_log_losses(predictions: pa.Table) -> list[float]:
        outcomes = rows(predictions, "held_out", "crossed", "probability")
        return [
            -math.log(p if crossed else 1 - p)
            for held_out, crossed, p in outcomes
            if held_out
        ]

    if len(compute_holdout_log_losses(answer)) >= 1_000:
        assert np.mean(compute_holdout_log_losses(answer)) < np.mean(
            compute_holdout_log_losses(baseline)
        )


def gain_line_over_expected(answer: pa.Table, data_dir: str) -> None:
    career_totals = run_sql(
        data_dir,
        f"FROM ({build_sql_definition('career_records')}) WHERE kpi = 'gain_line'",
    )
    players = rows(answer)
    assert [row[:3] for row in players] == rows(
        career_totals, "player_id", "attempts", "successes"
    )
    assert sum(row[3] for row in players) == approx(
        sum(row[2] for row in players), rel=0.02
    )
    for _, carries, successes, expected, percentage_points in players:
        assert 0 < expected < carries
        assert percentage_points == approx(100 * (successes - expected) / carries)


def player_style_clusters(answer: pa.Table, data_dir: str) -> None:
    share_exprs = ", ".join(
        f"avg((event_type = '{action}')::INT) AS {action}" for action in ACTIONS
    )
    players = run_sql(
        data_dir,
        f"""SELECT player_id, count(*) AS events, {share_exprs} FROM match_events
            WHERE event_type IN {ACTIONS} GROUP BY player_id HAVING count(*) >= 20""",
    )
    assert rows(answer, "player_id", "events") == rows(players, "player_id", "events")
    if not players:
        return
    features = np.array([row[2:] for row in rows(players)])
    labels, distances = (
        np.array([row[column] for row in rows(answer)]) for column in (2, 3)
    )
    assert set(labels) <= {0, 1, 2, 3}
    assert len(set(labels)) == min(4, len(np.unique(features, axis=0)))

    centroids = {label: features[labels == label].mean(axis=0) for label in set(labels)}
    assert distances == approx(
        np.linalg.norm(features - [centroids[c] for c in labels], axis=1)
    )
    min_distances = np.min(
        [np.linalg.norm(features - c, axis=1) for c in centroids.values()], axis=0
    )
    assert np.mean(min_distances < distances - 1e-9) <= 0.05

    pass_share = features[:, ACTIONS.index("pass")]
    baseline_clusters = [
        features[mask]
        for mask in (pass_share > pass_share.mean(), pass_share <= pass_share.mean())
    ]
    baseline_inertia = sum(
        len(cluster) * cluster.var(axis=0).sum()
        for cluster in baseline_clusters
        if len(cluster)
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-12


def reloaded_run_separation(answer: pa.Table, data_dir: str) -> None:
    assert_same_rows(
        answer.select(schemas.EVENT.names), run_sql(data_dir, "FROM match_events")
    )
    runs = set(rows(answer, "match_id", "runs", "run_no"))
    assert runs == {
        (match_id, n, run_no) for match_id, n, _ in runs for run_no in range(1, n + 1)
    }

    assigned_by_sequence = answer.filter(
        pa.array(np.isin(answer["placed_by"], ["sequence"]))
    )
    sorted_events = sorted(
        set(rows(assigned_by_sequence, "match_id", "run_no", "event_time", "event_id"))
    )
    for event, next_event in pairwise(sorted_events):
        assert event[:2] != next_event[:2] or event[3] < next_event[3]


def latest_run_metrics(answer: pa.Table, data_dir: str) -> None:
    reloaded_ids = run_sql(
        data_dir,
        """SELECT DISTINCT match_id FROM (SELECT DISTINCT * FROM match_events WHERE event_id >= 1)
           GROUP BY match_id, event_id HAVING count(*) > 1""",
    )["match_id"].to_pylist()
    all_metrics = rows(run_sql(data_dir, build_sql_definition("player_match_metrics")))
    latest_metrics = rows(answer)
    assert [r for r in latest_metrics if r[0] not in reloaded_ids] == [
        r for r in all_metrics if r[0] not in reloaded_ids
    ]
    carries_by_key = {row[:7]: row[7] for row in all_metrics}
    assert all(row[7] <= carries_by_key[row[:7]] for row in latest_metrics)
    assert not reloaded_ids or sum(row[7] for row in latest_metrics) < sum(
        carries_by_key.values()
    )
    assert {row[0] for row in latest_metrics} == {row[0] for row in all_metrics}


def _is_same_match_and_team(event: dict, next_event: dict) -> bool:
    return all(event[name] == next_event[name] for name in ("match_id", "team_id"))


CHECKS = {
    check.__name__: check
    for check in (
        event_publish,
        approx_active_players,
        approx_gauge_quantiles,
        pass_network_influence,
        field_position_value,
        opponent_adjusted_gain_line,
        carry_success_model,
        gain_line_over_expected,
        player_style_clusters,
        reloaded_run_separation,
        latest_run_metrics,
    )
}
