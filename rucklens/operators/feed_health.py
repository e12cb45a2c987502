"""Feed health metrics: malformed messages, ingestion lag, sessions and server load."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.clock import (
    EPOCH,
    MINUTE,
    floor_div,
    to_micros,
    period_start,
    seconds_between,
)
from rucklens.functions.server_metrics import INSERTS, MEMORY
from rucklens.operators import timeseries, wire
from rucklens.toolkit.combine import union_all
from rucklens.toolkit.ordered import OrderedGroups
from rucklens.toolkit.scratch import materialize

#: Inactivity timeout: a longer gap between a match's messages starts a new session.
SESSION_GAP = timedelta(minutes=10)


def check_malformed_message_blocks(
    messages: DataFrame, block_size: int = 100, tolerance: int = 1
) -> DataFrame:
    """Flag blocks of consecutive offsets with more than ``tolerance`` malformed messages."""
    block = floor_div(F.col("message_offset"), block_size).alias("block_no")
    malformed = (
        wire.filter_malformed_lines(wire.parse_messages(messages))
        .select("message_offset")
        .distinct()
    )
    message_counts = messages.groupBy(block).agg(F.count("*").alias("messages"))
    malformed_counts = malformed.groupBy(block).agg(
        F.count("*").alias("broken_messages")
    )
    blocks = message_counts.join(malformed_counts, "block_no", "left").fillna(
        {"broken_messages": 0}
    )
    return blocks.withColumn("over_limit", F.col("broken_messages") > tolerance)


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find non-blank payloads received at multiple offsets, e.g. from producer retries.

    Ingestion does not deduplicate. Only a hash of each full payload is shuffled.
    """
    non_blank = messages.filter(F.col("value").rlike(r"[^ \t\r\n]"))
    payload_stats = non_blank.groupBy(
        F.unhex(F.sha2("value", 256)).alias("digest")
    ).agg(
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.count("*").alias("copies"),
        seconds_between(F.min("received_at"), F.max("received_at")).alias(
            "spread_seconds"
        ),
    )
    return payload_stats.filter("copies > 1").drop("digest")


def compute_lag_profile(lines: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Count late, early and out-of-order events per match in the decoded ``lines``.

    Lines without an event time are excluded.
    """
    groups = OrderedGroups(["match_id"], ["message_offset", "line_no"])
    lag = seconds_between("event_time", "received_at").alias("lag")
    timestamped = lines.filter(F.col("event_time") != EPOCH)
    # Read more than once; materializing five narrow columns is far cheaper than decoding again.
    timestamped = materialize(
        timestamped.select("match_id", *groups.order, "event_time", lag), "feed-times"
    )
    return (
        groups.running_max(
            groups.cut_hot_groups(timestamped), "newest_so_far", F.col("event_time")
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("lag") > late_after.total_seconds()).alias("late_events"),
            F.count_if(F.col("lag") < 0).alias("early_events"),
            F.count_if(F.col("event_time") < F.col("newest_so_far")).alias(
                "out_of_order"
            ),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def aggregate_bursts(lines: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate decoded ``lines`` per match and tumbling window of length ``gap``.

    The resulting bursts use the session schema. A session cannot time out within one window, so
    each burst belongs to exactly one session.
    """
    window_start = period_start("received_at", gap)
    bursts = lines.groupBy("match_id", window_start).agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count("*").alias("events"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
    )
    return bursts.select(*schemas.FEED_SESSION.names)


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a match's bursts and existing sessions that are at most ``gap`` apart.

    Each match contributes at most two rows per ``gap`` interval, regardless of its line count.
    """
    window = Window.partitionBy("match_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    sessionized = partial_sessions.withColumn(
        "opens", idle_micros > to_micros(gap)
    ).withColumn("session", F.count_if("opens").over(window))
    merged = sessionized.groupBy("match_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.min("min_event_id").alias("min_event_id"),
        F.max("max_event_id").alias("max_event_id"),
    )
    return merged.drop("session")


def compute_load_by_minute(messages: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute message count, insert count and peak memory for each minute that has samples."""
    minute = period_start("ts", MINUTE).alias("minute_start")
    inserts = timeseries.with_previous_values(
        timeseries.select_series(samples, [INSERTS])
    )
    increase = timeseries.counter_growth(F.col("previous_value"), F.col("value"))
    memory = timeseries.filter_finite_samples(
        timeseries.select_series(samples, [MEMORY])
    )

    metric_dfs = [
        inserts.select(minute, increase.alias("growth")),
        memory.select(minute, "value"),
    ]
    server_load = (
        union_all(metric_dfs)
        .groupBy("minute_start")
        .agg(
            F.zeroifnull(F.sum("growth")).alias("inserts"),
            F.max("value").alias("peak_memory"),
        )
    )
    message_counts = messages.groupBy(
        period_start("received_at", MINUTE).alias("minute_start")
    ).count()
    return server_load.join(message_counts, "minute_start", "left").select(
        "minute_start",
        F.zeroifnull("count").alias("messages"),
        "inserts",
        "peak_memory",
    )
