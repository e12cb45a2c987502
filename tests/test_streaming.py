"""Tests that streaming jobs match their batch operators.

Results must agree after every micro-batch, regardless of arrival order or crashes.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.operators import (
    alerts,
    feed_health,
    health,
    marts,
    possessions,
    reports,
    wire,
)
from rucklens.operators.scrapes import parse_scrapes
from rucklens.operators.timeseries import Grid, availability_status
from rucklens.sources.inputs import Inputs
from rucklens.sources.monitoring import MonitoringStore
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming import marts as live_marts
from rucklens.streaming.ingest import EventIngest, ScrapeIngest
from rucklens.streaming.job import LiveJob, Pace
from rucklens.streaming.monitoring import LiveAlerts, LiveAvailability, LiveCounters
from rucklens.streaming.possessions import LivePossessions
from rucklens.streaming.replay import Inbox, split_into_batches
from rucklens.streaming.sessions import LiveFeedSessions
from tests.support.build import timestamp_at, make_dataframe, make_event_line, sample
from tests.support.compare import assert_same_rows, rows


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job, its input rows, and the batch operator whose output it must match."""

    job: Callable[[Inputs, str], LiveJob]
    rows: Callable[[Inputs], DataFrame]
    batch: Callable[[DataFrame, Inputs], DataFrame]


CASES = {
    "events": StreamingCase(
        lambda inputs, folder: EventIngest(
            Warehouse(inputs.spark, folder, feed_positions=True)
        ),
        lambda inputs: inputs.messages,
        lambda df, _: wire.enrich_events(wire.decode_events(df)).drop("received_at"),
    ),
    "scrapes": StreamingCase(
        lambda inputs, folder: ScrapeIngest(MonitoringStore(inputs.spark, folder)),
        lambda inputs: inputs.scrapes,
        lambda df, _: parse_scrapes(df),
    ),
    "player metrics": StreamingCase(
        lambda inputs, folder: live_marts.LivePlayerMetrics(inputs.players, folder),
        lambda inputs: inputs.events,
        lambda df, inputs: marts.player_match_metrics(df, inputs.players),
    ),
    "merged metrics": StreamingCase(
        lambda inputs, folder: live_marts.MartMerge(inputs.players, folder),
        lambda inputs: inputs.events,
        lambda df, inputs: marts.player_match_metrics(df, inputs.players),
    ),
    "zone activity": StreamingCase(
        lambda inputs, folder: live_marts.LiveZoneActivity(inputs.players, folder),
        lambda inputs: inputs.events,
        lambda df, inputs: marts.player_zone_activity(df, inputs.players),
    ),
    "leaderboards": StreamingCase(
        lambda inputs, folder: live_marts.LiveLeaderboards(inputs.players, folder),
        lambda inputs: inputs.events,
        lambda df, inputs: reports.build_match_leaderboards(
            marts.player_match_metrics(df, inputs.players)
        ),
    ),
    "possessions": StreamingCase(
        lambda inputs, folder: LivePossessions(inputs.spark, folder),
        lambda inputs: inputs.events,
        lambda df, _: possessions.possession_summary(df),
    ),
    "sessions": StreamingCase(
        lambda inputs, folder: LiveFeedSessions(inputs.spark, folder),
        lambda inputs: wire.decode_events(inputs.messages),
        lambda df, _: feed_health.merge_sessions(feed_health.aggregate_bursts(df)),
    ),
    "availability": StreamingCase(
        lambda inputs, folder: LiveAvailability(inputs.spark, folder),
        lambda inputs: inputs.samples,
        lambda df, _: availability_status(df),
    ),
    "counters": StreamingCase(
        lambda inputs, folder: LiveCounters(inputs.spark, folder),
        lambda inputs: inputs.samples,
        lambda df, _: health.compute_counter_measures(df, Grid.covering(df)).select(
            *schemas.COUNTER_GROWTH.names
        ),
    ),
    "alerts": StreamingCase(
        lambda inputs, folder: LiveAlerts(inputs.spark, folder),
        lambda inputs: inputs.samples,
        lambda df, _: alerts.alert_history(
            df, alerts.STANDARD_RULES, alerts.evaluation_grid(df)
        ),
    ),
}


def crash_after_writing(job: LiveJob, stream: DataFrame) -> None:
    """Crash the job after it writes a micro-batch but before Spark commits it to the checkpoint."""
    original_write = job.write

    def write_then_fail(batch: DataFrame, label: str) -> None:
        original_write(batch, label)
        raise RuntimeError("planned crash")

    job.write = write_then_fail
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.drain(stream)


def crash_between_writes(job: LiveJob, stream: DataFrame) -> None:
    """Crash the job after it writes a micro-batch to every table except the last."""

    def fail_append(*_: object) -> None:
        raise RuntimeError("planned crash")

    job.tables[-1].append = fail_append
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.drain(stream)


def drill(case: StreamingCase, inputs: Inputs, folder: Path) -> None:
    source_df = case.rows(inputs)
    hash_bucket = F.pmod(F.xxhash64(*source_df.columns), F.lit(3))
    inbox = Inbox(inputs.spark, source_df.schema)
    for batch_index, inject_crash in enumerate(
        [None, crash_after_writing, crash_between_writes]
    ):
        inbox.deliver(source_df.filter(hash_bucket == batch_index))
        if inject_crash:
            inject_crash(case.job(inputs, str(folder)), inbox.stream())
        job = case.job(inputs, str(folder))
        job.drain(inbox.stream(), Pace(max_loads=1) if batch_index == 1 else Pace())
        assert_same_rows(
            job.result(),
            case.batch(source_df.filter(hash_bucket <= batch_index), inputs),
        )


@pytest.fixture(scope="module")
def drills(spark, awkward_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    inputs = Inputs(spark, awkward_dir)
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                drill, CASES[name], inputs, tmp_path_factory.mktemp("live")
            )
            for name in reversed(CASES)
        }


@pytest.mark.parametrize("name", CASES)
def test_streaming_matches_batch_with_out_of_order_rows_crashes_and_compaction(
    drills, name
):
    drills[name].result()


def test_late_sample_retracts_alert_and_stale_series_resolves_it(spark, tmp_path):
    job = LiveAlerts(spark, str(tmp_path), [alerts.TARGET_DOWN])
    inbox = Inbox(spark, schemas.SAMPLE)

    def ingest_and_get_history(*samples: dict) -> list[tuple]:
        inbox.deliver(make_dataframe(spark, schemas.SAMPLE, samples))
        job.drain(inbox.stream())
        return rows(job.result(), "ts", "active_since", "state")

    assert ingest_and_get_history(sample(0, 0), sample(60, 0))[-1] == (
        timestamp_at(60),
        timestamp_at(0),
        "firing",
    )
    assert ingest_and_get_history(sample(30, 1)) == [
        (timestamp_at(0), timestamp_at(0), "pending"),
        (timestamp_at(60), timestamp_at(60), "pending"),
    ]
    assert ingest_and_get_history(sample(9_000, None, "other"))[-1] == (
        timestamp_at(360),
        timestamp_at(60),
        "firing",
    )


def test_running_job_merges_sessions_when_late_message_fills_gap(spark, tmp_path):
    job = LiveFeedSessions(spark, str(tmp_path))
    inbox = Inbox(spark, schemas.MESSAGE)

    def deliver_messages(*seconds: int) -> None:
        messages = [
            {
                "message_offset": s,
                "received_at": timestamp_at(s),
                "value": make_event_line(),
            }
            for s in seconds
        ]
        inbox.deliver(make_dataframe(spark, schemas.MESSAGE, messages).coalesce(1))

    deliver_messages(0, 1_200, 1_801)
    query = job.start(
        wire.decode_events(inbox.stream()), Pace(timedelta(milliseconds=100))
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 3
        deliver_messages(600)
        while len(job.sessions.loads.current()) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "session_start", "events") == [
        (timestamp_at(0), 3),
        (timestamp_at(1_801), 1),
    ]


@pytest.mark.parametrize(
    "offsets, sizes", [([], [0]), ([5], [1]), ([5, 10**15], [1, 1])]
)
def test_split_into_batches_covers_all_rows_without_extra_empty_batches(
    spark, offsets, sizes
):
    df = spark.createDataFrame([(offset,) for offset in offsets], "offset long")
    assert [
        batch.count() for batch in split_into_batches(df, F.col("offset"), 3)
    ] == sizes
