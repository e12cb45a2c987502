"""Tests that micro-batches are bounded and their cost does not grow with stream history."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.server_metrics import QUERY_COUNTERS
from rucklens.functions.zones import Pitch
from rucklens.operators import health, wire
from rucklens.operators.timeseries import Grid
from rucklens.sources.batching import BATCH_BYTES_SETTING
from rucklens.sources.inputs import MESSAGES, SAMPLES, Inputs
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.ingest import EventIngest
from rucklens.streaming.job import Pace
from rucklens.streaming.marts import LiveZoneActivity
from rucklens.streaming.monitoring import LiveAvailability, LiveCounters
from rucklens.streaming.possessions import LivePossessions
from rucklens.streaming.replay import replay
from rucklens.toolkit.files import Folder
from tests.support import awkward
from tests.support.build import (
    timestamp_at,
    make_event,
    make_dataframe,
    make_player,
    sample,
)
from tests.support.compare import assert_same_rows, rows


def test_multi_file_feed_is_ingested_in_multiple_batches(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    inputs = Inputs(session, awkward_dir)
    ingest = EventIngest(Warehouse(session, str(tmp_path), database="drained"))
    ingest.drain(inputs.stream(MESSAGES), Pace(max_loads=5))
    expected = wire.enrich_events(wire.decode_events(inputs.messages))
    assert len(list(Path(ingest.checkpoint, "commits").glob("[0-9]*"))) == 6
    for actual in (ingest.result(), session.table("drained.match_events")):
        assert_same_rows(actual, expected.select(*schemas.STORED_EVENT.names))


def test_marker_files_do_not_reduce_replay_to_one_batch(spark, tmp_path):
    tables = {"metric_samples": [sample(15 * i, 1) for i in range(9)]}
    data_dir = awkward.write_tables(tmp_path, tables, files=1)
    for marker in ("_SUCCESS", "_started_1", "_committed_1"):
        Path(data_dir, SAMPLES.file_name, marker).touch()
    job = LiveAvailability(spark, str(tmp_path / "live"))
    replay(job, Inputs(spark, data_dir), SAMPLES)
    assert len(job.status.loads.current()) == 3


def test_load_count_and_filesystem_calls_stay_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    call_counts = Counter()

    def wrap_with_call_counter(name):
        method = getattr(Folder, name)
        return lambda *args: call_counts.update([name]) or method(*args)

    for name in ("names", "holds", "size_of", "written_at"):
        monkeypatch.setattr(Folder, name, wrap_with_call_counter(name))
    players_df = make_dataframe(spark, schemas.PLAYER, [make_player()])
    job = LiveZoneActivity(players_df, str(tmp_path), pitch=Pitch(low_line=60))
    for batch_id in range(30):
        call_counts.clear()
        job.take_in(
            make_dataframe(spark, schemas.EVENT, [make_event()]), f"batch.{batch_id}"
        )
        assert call_counts["names"] == 1 and call_counts.total() <= 20
        assert len(job.counts.loads.current()) <= Pace.max_loads
    assert rows(job.result(), "field_zone", "events_count") == [("own_22", 30)]


@pytest.mark.parametrize(
    "metric, value, counts",
    [
        (QUERY_COUNTERS[0], 0, True),
        (QUERY_COUNTERS[0], None, False),
        ("other", 0, False),
    ],
)
def test_late_sample_recomputes_only_affected_window(
    spark, tmp_path, metric, value, counts
):
    history = [
        sample(second, second, QUERY_COUNTERS[0], instance=instance)
        for second in range(0, 18_001, 30)
        for instance in "ab"
    ]
    late_sample = sample(3_590, value, metric, instance="a")
    job = LiveCounters(spark, str(tmp_path))
    job.take_in(make_dataframe(spark, schemas.SAMPLE, history), "history")
    original_revise, captured_inputs = job.revise, []
    job.revise = lambda samples, *args: captured_inputs.append(
        samples
    ) or original_revise(samples, *args)
    job.take_in(make_dataframe(spark, schemas.SAMPLE, [late_sample]), "late")

    written_df = spark.read.parquet(
        f"{job.output.path}/{job.output.loads.current()[0].folder}"
    )
    for df in (captured_inputs[0], written_df):
        historical_rows = rows(
            df.filter(F.col("ts") < timestamp_at(17_700)), "instance", "ts"
        )
        assert {instance for instance, _ in historical_rows} == (
            {"a"} if counts else set()
        )
        assert all(
            abs(ts - late_sample["ts"]) <= timedelta(minutes=5)
            for _, ts in historical_rows
        )
    all_samples = make_dataframe(spark, schemas.SAMPLE, [*history, late_sample])
    expected = health.compute_counter_measures(all_samples, Grid.covering(all_samples))
    assert_same_rows(job.result(), expected.select(*schemas.COUNTER_GROWTH.names))


def test_new_event_reads_history_only_for_its_match_and_hour(spark, tmp_path):
    job = LivePossessions(spark, str(tmp_path))
    events = [
        make_event(match_id=n, event_time=timestamp_at(3_600 * hour))
        for n in range(9)
        for hour in range(9)
    ]
    job.take_in(job.plan(make_dataframe(spark, schemas.EVENT, events)), "history")
    nearby_events = job.logged_near(
        job.plan(make_dataframe(spark, schemas.EVENT, [events[40]]))
    )
    assert rows(nearby_events, "match_id", "hour") == [(4, timestamp_at(4 * 3_600))]
