"""Tests for assigning the events of a reloaded match to separate runs."""

from collections import Counter
from random import Random

import pytest

from rucklens import schemas
from rucklens.functions.clock import EPOCH
from rucklens.operators import reloads
from rucklens.sources.inputs import Inputs
from tests.support.build import timestamp_at, make_event, make_dataframe
from tests.support.compare import rows, run_sql


def make_run(last_id, start=0, pace=6, pause_after=None, without=()):
    """Build a run's events up to ``last_id``, with an optional 35-minute pause of the match clock."""
    return [
        make_event(
            event_id=n,
            phase_number=1 + n // 9,
            minute=1 + n * pace // 60,
            event_time=timestamp_at(
                start + n * pace + 2_100 * (n > (pause_after or last_id))
            ),
        )
        for n in range(1, last_id + 1)
        if n not in without
    ]


def append_correction(run, event_id, **overrides):
    return [*run, run[event_id - 1] | {"outcome": "fail"} | overrides]


# Scenario name -> (input events, expected event count per run).
RELOAD_SCENARIOS = {
    "a corrected row": (append_correction(make_run(400), 5), [401]),
    "a corrected first row": (append_correction(make_run(400), 1), [401]),
    "a first row corrected a day later": (
        append_correction(make_run(40), 1, event_time=timestamp_at(90_000)),
        [41],
    ),
    "a stray event": (
        append_correction(make_run(30), 7, event_time=timestamp_at(50_000)),
        [31],
    ),
    "a long break": (append_correction(make_run(400, pause_after=200), 5), [401]),
    "seven hours over midnight": (
        append_correction(make_run(400, -5 * 3_600, pace=63), 5),
        [401],
    ),
    "a short last run": (make_run(400) + make_run(19, 9_000), [400, 19]),
    "a restart that lost its first event": (
        make_run(50) + make_run(50, 9_000, without=[1]),
        [50, 49],
    ),
    "a long gap where an older run ended": (
        make_run(120) + make_run(300, 900_000, without=range(90, 122)),
        [120, 268],
    ),
    "a correction beyond an older run's end": (
        make_run(100) + append_correction(make_run(300, 900_000), 102),
        [100, 301],
    ),
    "a run in another's break": (
        make_run(400, pause_after=200) + make_run(90, 1_500),
        [400, 90],
    ),
    "an impossible minute while two runs overlap": (
        [
            row | {"minute": 84} if row["event_id"] == 90 else row
            for row in make_run(100)
        ]
        + make_run(100, 300),
        [100, 100],
    ),
    "a crowd of runs in step": (
        [row for start in range(300) for row in make_run(20, start)],
        [20] * 300,
    ),
}


@pytest.fixture(scope="module", params=["spark", "crowded"])
def run_sizes(request):
    event_rows = [
        row | {"match_id": match_id}
        for match_id, (scenario_rows, _) in enumerate(RELOAD_SCENARIOS.values())
        for row in scenario_rows
    ]
    events = make_dataframe(
        request.getfixturevalue(request.param), schemas.EVENT, event_rows
    )
    return rows(
        reloads.assign_runs(events).groupBy("match_id", "runs", "run_no").count()
    )


@pytest.mark.parametrize("match_id, name", list(enumerate(RELOAD_SCENARIOS)))
def test_new_run_starts_only_when_event_ids_reset(run_sizes, match_id, name):
    sizes = RELOAD_SCENARIOS[name][1]
    expected = [
        (match_id, len(sizes), run_no, size) for run_no, size in enumerate(sizes, 1)
    ]
    assert [row for row in run_sizes if row[0] == match_id] == expected


def test_exhibition_match_has_one_run_per_first_event_version(spark, given_dir):
    version_counts = run_sql(
        given_dir,
        """SELECT match_id, count(*) AS runs
           FROM (SELECT DISTINCT * FROM match_events WHERE event_id = 1)
           GROUP BY match_id HAVING runs > 1""",
    )
    reloaded_events = reloads.assign_runs(Inputs(spark, given_dir).events).filter(
        "runs > 1"
    )
    assert rows(reloaded_events.select("match_id", "runs").distinct()) == rows(
        version_counts
    )


def generate_noisy_run(rng, run_no, start, length, pace):
    """Generate a run with dropped rows, duplicates and missing timestamps.

    ``y_coord`` holds the ground-truth run number.
    """
    events = []
    phase = 1
    x = 50.0
    elapsed_seconds = 0.0
    for event_id in range(1, length + 1):
        event_time = (
            EPOCH if rng.random() < 0.01 else timestamp_at(start + int(elapsed_seconds))
        )
        row = make_event(
            event_id=event_id, phase_number=phase, minute=1 + int(elapsed_seconds) // 60
        )
        row |= {"x_coord": x, "y_coord": float(run_no), "event_time": event_time}
        events += [row] * rng.choice([1] * 50 + [0, 2])
        phase += rng.random() < 0.12
        x = min(100.0, max(0.0, x + rng.uniform(-9, 9)))
        elapsed_seconds += rng.expovariate(1 / pace)
    return events


def test_separates_runs_that_overlap_overtake_and_cross_midnight(spark):
    rng = Random(3)
    overlapping_specs = [(-1_500, 400, 12), (-1_100, 900, 5), (-1_050, 1200, 2)]
    run_specs = [(-200_000, 300, 2), *overlapping_specs, (9_000, 90, 9)]
    reloaded_rows = [
        row
        for run_no, spec in enumerate(run_specs, 1)
        for row in generate_noisy_run(rng, run_no, *spec)
    ]
    single_run_rows = [
        row | {"match_id": 2} for row in generate_noisy_run(rng, 1, 0, 200, 5)
    ]
    events = make_dataframe(spark, schemas.EVENT, reloaded_rows + single_run_rows)

    events_with_runs = reloads.assign_runs(events)
    assignments = rows(
        events_with_runs, "match_id", "runs", "y_coord", "run_no", "placed_by"
    )
    assert Counter(row[:2] for row in assignments) == {
        (1, 5): len(reloaded_rows),
        (2, 1): len(single_run_rows),
    }
    outcome_counts = Counter(
        (method, true_run_no == run_no)
        for _, _, true_run_no, run_no, method in assignments
    )
    assert outcome_counts["only_run", True] == len(single_run_rows)
    assert outcome_counts["sequence", True] > 0.98 * len(reloaded_rows)
    assert outcome_counts["sequence", False] <= 0.002 * len(reloaded_rows)
    assert outcome_counts["vacancy", True] > 10 * outcome_counts["vacancy", False]
    assert {row[0] for row in rows(reloads.filter_latest_runs(events), "y_coord")} == {
        1.0,
        5.0,
    }
