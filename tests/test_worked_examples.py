"""Tests that check named queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from rucklens.plans.catalog import QUERIES
from tests.support import awkward
from tests.support.build import (
    timestamp_at,
    make_event,
    match,
    messages,
    make_player,
    sample,
)
from tests.support.compare import rows


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, awkward.write_tables(tmp_path, tables, 1)
    )


def make_carries(*gain_lines, **fields):
    return [
        make_event(event_type="carry", gain_line=gain_line, **fields)
        for gain_line in gain_lines
    ]


def test_league_table(answer):
    def make_result(match_id, home_id, away_id, home_score, away_score, **fields):
        teams = {"home_team_id": home_id, "away_team_id": away_id}
        scores = {"home_score": home_score, "away_score": away_score}
        return match(match_id=match_id, **teams, **scores, **fields)

    matches = [
        make_result(1, 1, 2, 20, 13),
        make_result(2, 2, 3, 9, 9),
        make_result(3, 3, 1, 30, 22),
    ]
    duplicates = [
        matches[0],
        make_result(1, 1, 2, 0, 50, season=2025, match_date=date(2025, 3, 1)),
    ]
    assert rows(answer("league_table", matches=matches + duplicates)) == [
        ("Test Cup", 2026, 1, 1, 0, 1, -1, 4, 2),
        ("Test Cup", 2026, 2, 0, 1, 1, -7, 3, 3),
        ("Test Cup", 2026, 3, 1, 1, 0, 8, 6, 1),
    ]


def test_club_season_profile(answer):
    matches = [match(home_team_id=7, away_team_id=8), match(match_id=2, away_team_id=7)]
    events = [
        *make_carries(1, 0),
        *make_carries(1, match_id=2, team_id=2),
        *make_carries(1, match_id=3),
    ]
    events += [
        *make_carries(-1, team_id=2),
        make_event(team_id=2, event_type="penalty_won"),
    ]
    profiles_df = answer(
        "club_season_profile", matches=matches * 2, match_events=events
    )
    columns = (
        "matches_tagged",
        "carry_attempts",
        "gain_line_success_pct",
        "penalties_won",
    )
    assert rows(profiles_df, "club_id", *columns) == [
        (7, 2, 3, 66.67, 0),
        (8, 1, 1, 0.0, 1),
    ]


def test_misattributed_players(answer):
    roster = [
        make_player(),
        make_player(player_id=11),
        make_player(player_id=11, team_id=2),
    ]
    away_events = [
        make_event(team_id=2, player_id=player_id) for player_id in (10, 10, 11, 99)
    ]
    events = [
        make_event(),
        *away_events,
        make_event(team_id=3),
        make_event(team_id=2, match_id=5),
    ]
    result_df = answer(
        "miscredited_players", players=roster, matches=[match()], match_events=events
    )
    assert rows(result_df, "match_id", "team_id", "player_id", "events") == [
        (1, 2, 10, 2)
    ]


def test_feed_retries(answer):
    feed_messages = messages(["{}", "x", " ", "{}", " ", None, None, "{} ", "{}"])
    assert rows(answer("feed_retries", event_messages=feed_messages)) == [
        (0, 8, 3, 8.0)
    ]


def test_counter_resets(answer):
    series = {
        "ProfileEvents_A": [5, 9, 2, 1],
        "ProfileEvents_B": [0, 3, 0, 4],
        "Metrics_C": [9, 1],
    }
    samples = [
        sample(15 * i, value, f"ClickHouse{name}")
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    result_df = answer("counter_resets", metric_samples=samples)
    resets = rows(result_df, "ts", "counters_reset", "counters_running")
    assert resets == [(timestamp_at(30), 2, 2), (timestamp_at(45), 1, 1)]


def test_duplicate_event_ids(answer):
    events = [
        make_event(),
        make_event(),
        make_event(event_time=timestamp_at(9)),
        *[make_event(event_id=3)] * 2,
    ]
    events += [make_event(event_id=2), make_event(match_id=2, event_id=2)]
    assert rows(answer("duplicate_event_ids", match_events=events)) == [
        (1, 1, 3, 2, timestamp_at(0), timestamp_at(9)),
        (1, 3, 2, 1, timestamp_at(0), timestamp_at(0)),
    ]


def test_outcome_profile(answer):
    tackles = [
        make_event(event_type="tackle", outcome=outcome)
        for outcome in ["success"] * 3 + ["Fail"]
    ]
    profile_df = answer(
        "outcome_profile", match_events=tackles + make_carries(1, 1, 1, 0, 2)
    )
    assert rows(
        profile_df.filter("event_type = 'tackle' OR measure = 'gain_line'")
    ) == [
        ("gain_line", "carry", "-1", 0, 0.0, 20.0),
        ("gain_line", "carry", "0", 1, 20.0, 25.0),
        ("gain_line", "carry", "1", 3, 60.0, 55.0),
        ("gain_line", "carry", "2", 1, 20.0, None),
        ("outcome", "tackle", "Fail", 1, 25.0, None),
        ("outcome", "tackle", "fail", 0, 0.0, 16.0),
        ("outcome", "tackle", "success", 3, 75.0, 84.0),
    ]


def test_set_piece_flags(answer):
    cases = [("scrum", 1), ("lineout", 0), ("scrum ", 1), ("pass", 0), ("scrum", 2)]
    events = [
        make_event(event_id=event_id, event_type=event_type, is_set_piece=flag)
        for event_id, (event_type, flag) in enumerate(cases)
    ]
    flags = rows(
        answer("set_piece_flags", match_events=events),
        "event_id",
        "is_set_piece",
        "differs",
    )
    assert flags == [
        (0, 1, False),
        (1, 1, True),
        (2, 0, True),
        (3, 0, False),
        (4, 1, True),
    ]


def test_zone_shares(answer):
    roster = [make_player(player_name="A"), make_player(player_id=11, player_name="B")]
    events = [make_event(x_coord=10.0), *[make_event()] * 3]
    events += [make_event(player_id=11), make_event(player_id=11, x_coord=5.0)]
    assert rows(answer("zone_shares", players=roster, match_events=events)) == [
        ("A", "midfield", 3, 0.75, 1, 0.75, 1),
        ("A", "own_22", 1, 0.25, 2, 0.5, 1),
        ("B", "midfield", 1, 0.5, 1, 0.25, 2),
        ("B", "own_22", 1, 0.5, 1, 0.5, 1),
    ]


def test_player_form(answer):
    matches = [match(match_id=n, match_date=date(2026, 3, 9 - n)) for n in range(1, 7)]
    events = [*make_carries(1, match_id=6), *make_carries(0, 0, 1, match_id=5)]
    events += [make_event(match_id=n) for n in range(1, 5)]
    form_df = answer("player_form", matches=matches, match_events=events)
    assert rows(form_df, "match_id", "matches_counted", "gain_line_success_pct") == [
        *[(1, 5, 33.33), (2, 5, 50.0), (3, 4, 50.0)],
        *[(4, 3, 50.0), (5, 2, 50.0), (6, 1, 100.0)],
    ]


def test_position_benchmarks(answer):
    gain_lines_by_player = {1: (0,), 2: (1, 0), 3: (1, 1), 4: (1,), 5: ()}
    events = [
        row
        for player_id, gain_lines in gain_lines_by_player.items()
        for row in make_carries(*gain_lines, player_id=player_id)
    ]
    roster = [make_player(player_id=player_id) for player_id in gain_lines_by_player]
    result_df = answer("position_benchmarks", players=roster * 2, match_events=events)
    assert rows(
        result_df, "player_id", "success_pct", "position_median_pct", "share_below"
    ) == [
        (1, 0.0, 75.0, 0.0),
        (2, 50.0, 75.0, 0.25),
        (3, 100.0, 75.0, 0.5),
        (4, 100.0, 75.0, 0.5),
    ]


def test_target_uptime(answer):
    readings = [(0, 1), (0, 0), (15, 0), (30, None), (90.5, 0), (105, 1), (120, 0)]
    uptime_df = answer(
        "target_uptime", metric_samples=[sample(*reading) for reading in readings]
    )
    assert rows(uptime_df) == [("clickhouse", "db.invalid:1", 5, 3, 40.0, 2, 2, 75.5)]


def test_latest_run_metrics(answer):
    def make_run_events(start_seconds, *gain_lines):
        numbered_carries = enumerate(make_carries(*gain_lines), 1)
        return [
            row | {"event_id": n, "event_time": timestamp_at(start_seconds + n)}
            for n, row in numbered_carries
        ]

    events = (
        make_run_events(0, 0, 0, 0, 0, 0)
        + make_run_events(9_000, 1, 1, 0)
        + make_carries(1, match_id=2)
    )
    metrics_df = answer(
        "latest_run_metrics", players=[make_player()], match_events=events
    )
    assert rows(metrics_df, "match_id", "carry_attempts", "gain_line_wins") == [
        (1, 3, 2),
        (2, 1, 1),
    ]


def scrapes(*bodies, job="clickhouse"):
    return [
        {
            "scrape_id": n,
            "job": job,
            "instance": "a",
            "scraped_at": timestamp_at(300 * n),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def test_failed_scrape_report(answer):
    scrape_records = scrapes(None, "", "# note\nx NaN", "x 1\n\n oops \r\ny\ny 2")
    result_df = answer("failed_scrape_report", metric_scrapes=scrape_records).drop(
        "job", "instance"
    )
    assert rows(result_df) == [
        (0, timestamp_at(0), "no_answer", 0, None, None),
        (3, timestamp_at(900), "invalid_page", 2, 3, " oops \r"),
    ]


def test_monitoring_end_to_end(answer):
    body = 'relay_queue_length{z="1",instance="b",q="2"} 21\nrelay_queue_length{instance="b"} 20'
    result_df = answer("monitoring_end_to_end", metric_scrapes=scrapes(body, body))
    assert rows(
        result_df.filter(result_df.ts == timestamp_at(300)),
        "name",
        "instance",
        "labels",
        "state",
    ) == [
        ("RelayBacklog", "b", 'q="2",z="1"', "firing"),
        ("availability", "a", "", None),
        ("relay_queue", "b", "", None),
        ("relay_queue", "b", 'q="2",z="1"', None),
    ]
