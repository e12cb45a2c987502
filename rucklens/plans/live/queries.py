"""Queries that replay a full input table through a streaming job and return its output.

Each replay splits the table into several micro-batches and restarts the job partway through.
"""

from pyspark.sql import DataFrame, SparkSession

from rucklens.operators.wire import decode_events
from rucklens.sources.inputs import EVENTS, MESSAGES, SAMPLES, SCRAPES, Inputs
from rucklens.sources.monitoring import MonitoringStore
from rucklens.streaming.ingest import ScrapeIngest
from rucklens.streaming.marts import (
    LiveLeaderboards,
    LivePlayerMetrics,
    LiveZoneActivity,
    MartMerge,
)
from rucklens.streaming.monitoring import LiveAlerts, LiveAvailability, LiveCounters
from rucklens.streaming.possessions import LivePossessions
from rucklens.streaming.replay import replay
from rucklens.streaming.sessions import LiveFeedSessions
from rucklens.toolkit.scratch import new_scratch_path


def stream_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the player mart incrementally from the event stream."""
    inputs = Inputs(spark, data_dir)
    job = LivePlayerMetrics(inputs.players, new_scratch_path(spark, "live"))
    return replay(job, inputs, EVENTS)


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the zone mart incrementally from the event stream."""
    inputs = Inputs(spark, data_dir)
    job = LiveZoneActivity(inputs.players, new_scratch_path(spark, "live"))
    return replay(job, inputs, EVENTS)


def stream_possession_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each match's possessions from the stream, updating them as late events arrive."""
    job = LivePossessions(spark, new_scratch_path(spark, "live"))
    return replay(job, Inputs(spark, data_dir), EVENTS)


def mart_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the stored player mart from the event log, then merge in each feed micro-batch."""
    inputs = Inputs(spark, data_dir)
    job = MartMerge(inputs.players, new_scratch_path(spark, "live"))
    job.start_from(inputs.events)
    return replay(job, inputs, MESSAGES, decode_events)


def stream_match_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a top-ten gain-line leaderboard per match from the raw feed."""
    inputs = Inputs(spark, data_dir)
    job = LiveLeaderboards(inputs.players, new_scratch_path(spark, "live"))
    return replay(job, inputs, MESSAGES, decode_events)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the feed per match to detect reloads."""
    job = LiveFeedSessions(spark, new_scratch_path(spark, "live"))
    return replay(job, Inputs(spark, data_dir), MESSAGES, decode_events)


def stream_scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of metric scrapes and return the stored samples."""
    job = ScrapeIngest(MonitoringStore(spark, new_scratch_path(spark, "monitoring")))
    return replay(job, Inputs(spark, data_dir), SCRAPES)


def stream_availability_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each target's UP or DOWN status from the sample stream."""
    job = LiveAvailability(spark, new_scratch_path(spark, "live"))
    return replay(job, Inputs(spark, data_dir), SAMPLES)


def stream_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter rates and increases from the sample stream."""
    job = LiveCounters(spark, new_scratch_path(spark, "live"))
    return replay(job, Inputs(spark, data_dir), SAMPLES)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three alert rules on the sample stream and return the stored alert history."""
    job = LiveAlerts(spark, new_scratch_path(spark, "live"))
    return replay(job, Inputs(spark, data_dir), SAMPLES)
