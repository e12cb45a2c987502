"""Tests that task size stays bounded as input grows. All test data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.clock import MINUTE
from rucklens.operators import timeseries
from rucklens.operators.timeseries import Grid
from rucklens.plans.store import queries as store
from rucklens.streaming.marts import LiveZoneActivity
from tests.support import awkward
from tests.support.build import (
    timestamp_at,
    make_event,
    make_dataframe,
    make_event_line,
    match,
    messages,
    make_player,
    sample,
)
from tests.support.compare import rows

TASK_ROWS = 200
EVENT_IDS = range(1_500)


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a Spark session with a low rows-per-task setting."""
    session = spark.newSession()
    session.conf.set("spark.rucklens.rowsPerTask", TASK_ROWS)
    return session


@pytest.fixture(scope="module")
def long_match(tmp_path_factory):
    """Write inputs where the event log and the feed each contain all events of one long match."""
    tables = {
        "match_events": [make_event(event_id=event_id) for event_id in EVENT_IDS],
        "event_messages": messages(
            make_event_line(event_id=event_id) for event_id in EVENT_IDS
        ),
        "players": [make_player()],
        "matches": [match()],
    }
    return awkward.write_tables(tmp_path_factory.mktemp("long_match"), tables)


def assert_sorted_in_small_tasks(df: DataFrame) -> None:
    """Assert that each file (one task's output for a single match) is sorted and bounded in size."""
    ids_by_file = [
        pq.read_table(file)["event_id"].to_pylist() for file in df.inputFiles()
    ]
    assert ids_by_file and all(
        ids == sorted(ids) and len(ids) <= 2 * TASK_ROWS for ids in ids_by_file
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(rows(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


def test_counter_rate_bounds_task_size_for_long_series(cramped):
    seconds = range(0, 30_000, 15)
    samples_df = make_dataframe(
        cramped, schemas.SAMPLE, [sample(second, 2 * second) for second in seconds]
    )
    rates_df = timeseries.counter_rate(
        samples_df, Grid(timestamp_at(seconds[-1]), start=timestamp_at(60)), MINUTE
    )
    assert rows(rates_df, "ts", "value") == [
        (timestamp_at(second), 2) for second in seconds[4:]
    ]
    assert get_max_partition_rows(rates_df) <= 2 * TASK_ROWS


def test_initial_load_sorts_with_bounded_task_size(cramped, long_match):
    inventory_df = store.warehouse_setup(cramped, long_match)
    assert ("match_events", len(EVENT_IDS)) in rows(
        inventory_df, "object_name", "row_count"
    )
    assert_sorted_in_small_tasks(cramped.table("match_events"))


def test_live_zone_activity_aggregates_with_bounded_task_size(cramped, tmp_path):
    job = LiveZoneActivity(
        make_dataframe(cramped, schemas.PLAYER, [make_player()]), str(tmp_path)
    )
    batch_df = make_dataframe(
        cramped,
        schemas.EVENT,
        [make_event(match_id=match_id) for match_id in range(1_000)],
    )
    for label in ("first", "second"):
        job.take_in(batch_df, label)
    assert rows(job.result(), "match_id", "events_count") == [
        (n, 2) for n in range(1_000)
    ]
    assert get_max_partition_rows(job.counts.read()) <= TASK_ROWS


def test_full_refresh_sorts_with_bounded_task_size(cramped, long_match):
    stored_df = store.event_load_fresh(cramped, long_match)
    assert rows(stored_df, "event_id") == list(zip(EVENT_IDS))
    assert_sorted_in_small_tasks(stored_df)


def test_compaction_sorts_globally_with_bounded_task_size(cramped, long_match):
    stored_df = store.event_table_consolidation(cramped, long_match)
    ids_by_file = [
        pq.read_table(file)["event_id"].to_pylist()
        for file in sorted(stored_df.inputFiles())
    ]
    assert [event_id for ids in ids_by_file for event_id in ids] == list(EVENT_IDS)
    assert_sorted_in_small_tasks(stored_df)


def test_scan_returns_all_events_of_match_split_across_files(cramped, long_match):
    scanned_df = store.match_event_scan(cramped, long_match)
    assert rows(scanned_df, "event_id") == list(zip(EVENT_IDS))
    event_files = [file for file in scanned_df.inputFiles() if "/match_events/" in file]
    assert_sorted_in_small_tasks(cramped.read.parquet(*event_files))


def test_append_sorts_event_log_and_backlog_with_bounded_task_size(cramped, long_match):
    stored_df = store.event_load_append(cramped, long_match)
    assert rows(stored_df, "event_id") == sorted(zip([*EVENT_IDS, *EVENT_IDS]))
    assert_sorted_in_small_tasks(stored_df)
