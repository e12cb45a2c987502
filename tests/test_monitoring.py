"""Example-based tests for gauges, counters, alerts and scrape parsing.

The malformed scrapes in these tests are synthetic.
"""

import json
from datetime import timedelta
from random import Random

import pytest

from rucklens import schemas
from rucklens.functions import server_metrics
from rucklens.functions.clock import MINUTE
from rucklens.operators import alerts, health, scrapes, timeseries
from rucklens.operators.timeseries import Grid
from rucklens.plans.definitions import build_sql_definition
from rucklens.sources.inputs import Inputs
from tests.support import awkward
from tests.support.build import timestamp_at, make_dataframe, sample
from tests.support.compare import assert_same_rows, rows, run_sql

NAN = float("nan")
COUNTER_CASES = {
    "steady": ({0: 100, 15: 115, 30: 130, 45: 145, 60: 160}, 60),
    "restarted": ({0: 100, 15: 115, 30: 3, 45: 18, 60: 30}, 45),
    "extended to both ends": ({5: 100, 20: 115, 35: 130, 50: 145}, 60),
    "not extended below zero": ({6: 0, 21: 15, 36: 30, 51: 45}, 54),
    "began within the range": ({45: 100, 60: 130}, 45),
    "ends exactly 1.1 spacings early": ({13.5: 100, 28.5: 115, 43.5: 130}, 51),
    "flat after a huge outlier": ({-1: 1e300, 0: 7, 60: 7}, 0),
    "a single sample": ({30: 100}, None),
}


def make_series_df(spark, points, metric="up"):
    return make_dataframe(
        spark,
        schemas.SAMPLE,
        [sample(second, value, metric) for second, value in points],
    )


def history(samples, rules, end_second):
    return alerts.alert_history(
        samples, rules, Grid(timestamp_at(end_second), alerts.EVALUATION_INTERVAL)
    )


def test_counter_rate_matches_expected_increases(spark):
    samples = [
        sample(second, value, name)
        for name, (points, _) in COUNTER_CASES.items()
        for second, value in points.items()
    ]
    single_step_grid = Grid(timestamp_at(60), start=timestamp_at(60))
    rates = timeseries.counter_rate(
        make_dataframe(spark, schemas.SAMPLE, samples), single_step_grid, MINUTE
    )
    expected = {
        name: increase / 60
        for name, (_, increase) in COUNTER_CASES.items()
        if increase is not None
    }
    assert dict(rows(rates, "metric", "value")) == pytest.approx(expected)


def test_gauge_forward_fills_max_finite_value_for_five_minutes(spark):
    samples = make_series_df(spark, [(0, 1), (0, 2), (100, None), (200, NAN), (460, 3)])
    resampled = timeseries.gauge_series(
        samples, Grid(timestamp_at(599), step=timedelta(seconds=100))
    )
    assert rows(resampled, "ts", "value") == [
        *((timestamp_at(s), 2) for s in (0, 100, 200, 300)),
        (timestamp_at(500), 3),
    ]


def test_extra_columns_are_treated_as_labels(spark):
    samples = make_series_df(spark, [(0, 1), (0, 2)]).selectExpr(
        "*", "string(value) AS disk"
    )
    assert rows(timeseries.gauge_series(samples, Grid(timestamp_at(0))), "disk") == [
        ("1.0",),
        ("2.0",),
    ]


def test_dashboard_ignores_samples_after_end_time(spark):
    points = [(second, second**2) for second in range(0, 900, 15)]
    samples = make_series_df(spark, points, server_metrics.INSERTS).union(
        make_series_df(spark, points)
    )
    truncated_samples = timeseries.select_series(samples, end=timestamp_at(600))
    dashboard = health.monitoring_dashboard(
        samples, timestamp_at(300), timestamp_at(600)
    )
    assert_same_rows(
        dashboard,
        health.monitoring_dashboard(
            truncated_samples, timestamp_at(300), timestamp_at(600)
        ),
    )
    assert rows(dashboard.groupBy("panel").count()) == [
        ("availability", 1),
        ("query_rate", 21),
    ]


def test_alert_transitions_from_pending_to_firing_to_resolved(spark):
    samples = make_series_df(spark, [(0, 0), (30, 0), (60, 0), (90, 1), (120, 0)])
    assert rows(
        history(samples, [alerts.TARGET_DOWN], 120), "ts", "active_since", "state"
    ) == [
        (timestamp_at(0), timestamp_at(0), "pending"),
        (timestamp_at(30), timestamp_at(0), "pending"),
        (timestamp_at(60), timestamp_at(0), "firing"),
        (timestamp_at(120), timestamp_at(120), "pending"),
    ]


def test_memory_alert_fires_after_five_minutes_strictly_above_limit(spark):
    limit = server_metrics.MEMORY_LIMIT_BYTES
    samples = make_series_df(
        spark, [(-90, limit), (0, limit + 1)], server_metrics.MEMORY
    )
    firing_alerts = history(samples, alerts.STANDARD_RULES, 900).filter(
        "state = 'firing'"
    )
    assert rows(firing_alerts, "ts", "active_since") == [
        (timestamp_at(300), timestamp_at(0))
    ]


def test_alert_episode_keeps_start_time_across_days(crowded):
    samples = make_series_df(
        crowded, [(second, 0) for second in range(-600, 200_000, 240)]
    )
    grid = alerts.evaluation_grid(samples)
    alert_history = alerts.alert_history(samples, alerts.STANDARD_RULES, grid)
    episodes = alerts.alert_episodes(alert_history, grid)
    assert rows(episodes, "active_since", "fired_at", "ongoing") == [
        (timestamp_at(-600), timestamp_at(-540), True)
    ]


def test_json_rules_can_share_a_metric(spark):
    common_fields = {"metric": "load", "severity": "info"}
    rules = [
        {
            "name": "Busy",
            "comparison": ">=",
            "threshold": 5,
            "hold": 30,
            **common_fields,
        },
        {"name": "Alive", "comparison": "!=", "threshold": 0, **common_fields},
        {
            "name": "Elsewhere",
            "comparison": ">",
            "threshold": 0,
            "job": "other",
            **common_fields,
        },
        {
            "name": "Rising",
            "comparison": ">",
            "threshold": 3,
            "increase_over": 30,
            **common_fields,
        },
    ]
    samples = make_series_df(spark, [(0, 1), (30, 5)], "load")
    alert_history = history(samples, alerts.rules_from_json(json.dumps(rules)), 30)
    assert rows(alert_history, "alert", "state") == [
        ("Alive", "firing"),
        ("Alive", "firing"),
        ("Busy", "pending"),
        ("Rising", "firing"),
    ]
    for invalid_rules in ([], rules * 2, [rules[0] | {"comparison": "~"}]):
        with pytest.raises(ValueError):
            alerts.rules_from_json(json.dumps(invalid_rules))


def test_large_scrape_is_parsed_to_last_line(spark):
    metadata = {"job": "clickhouse", "instance": "own", "scraped_at": timestamp_at(0)}
    body = "# made up\nreading 1\n" * 100_000
    scrape_rows = [
        metadata | {"scrape_id": 1, "body": body},
        metadata | {"scrape_id": 2, "body": body + "cut"},
    ]
    parsed = scrapes.parse_scrapes(make_dataframe(spark, schemas.SCRAPE, scrape_rows))
    assert rows(parsed.groupBy("scrape_id").count()) == [(1, 100_001), (2, 1)]


def test_fuzzed_scrape_parsing_matches_line_by_line_sql(spark, tmp_path):
    rng = Random(5)

    def make_fuzzed_body() -> str:
        text = "\n".join(rng.choices(awkward.SCRAPE_LINES, k=2))
        position = rng.randrange(len(text) + 1)
        noise = rng.choice([*'1.e+-"\\,={}# \t\r\n\u2028\x85я$', ""])
        return text[:position] + noise + text[position + rng.randrange(2) :]

    metadata = {"job": "clickhouse", "instance": "own", "scraped_at": timestamp_at(0)}
    scrape_rows = [
        metadata | {"scrape_id": scrape_id, "body": make_fuzzed_body()}
        for scrape_id in range(20_000)
    ]
    input_dir = awkward.write_tables(tmp_path, {"metric_scrapes": scrape_rows})
    parsed = scrapes.parse_scrapes(Inputs(spark, input_dir).scrapes)
    assert_same_rows(parsed, run_sql(input_dir, build_sql_definition("scrape_ingest")))


def test_scrapes_with_large_label_sets_parse_or_fail_atomically(spark):
    # Synthetic scrapes: 50,000 labels with escapes on one line, and the same line truncated.
    labels = ",".join(['note="a\\"b"'] * 50_000) + ',instance="last"'
    bodies = [f"first 1\nlong{{{labels}}} 2", f"first 1\nlong{{{labels}", ""]
    metadata = {"job": "clickhouse", "instance": "own", "scraped_at": timestamp_at(0)}
    scrape_rows = [
        metadata | {"scrape_id": scrape_id, "body": body}
        for scrape_id, body in enumerate(bodies)
    ]
    parsed = scrapes.parse_scrapes(make_dataframe(spark, schemas.SCRAPE, scrape_rows))
    assert rows(
        parsed, "scrape_id", "line_no", "metric", "instance", "labels", "value"
    ) == [
        (0, 0, "up", "own", "", 1),
        (0, 1, "first", "own", "", 1),
        (0, 2, "long", "last", labels, 2),
        (1, 0, "up", "own", "", 0),
        (2, 0, "up", "own", "", 1),
    ]
