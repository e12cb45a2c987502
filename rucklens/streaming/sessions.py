"""Streaming sessionization of each match's feed messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.clock import to_micros
from rucklens.operators import feed_health
from rucklens.sources.tables import BY_MATCH, KeyedTable
from rucklens.streaming.job import LiveJob
from rucklens.toolkit.scratch import cached


class LiveFeedSessions(LiveJob):
    """Maintains each match's feed sessions from a stream of decoded feed lines.

    The sessions table is the state. Unlike a session window, this exposes sessions that are still
    open and lets an arbitrarily late message merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap: timedelta = feed_health.SESSION_GAP,
    ) -> None:
        self.gap = gap
        self.sessions = KeyedTable(
            spark,
            f"{base_path}/sessions",
            schemas.FEED_SESSION,
            ["match_id", "session_start"],
            [BY_MATCH],
        )
        super().__init__(base_path, [self.sessions])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("match_id", "event_id", "received_at")

    def write(self, batch_df: DataFrame, label: str) -> None:
        with cached(feed_health.aggregate_bursts(batch_df, self.gap)) as bursts_df:
            cutoff = F.unix_micros(F.min("session_start")) - to_micros(self.gap)
            cutoffs_df = bursts_df.groupBy("match_id").agg(cutoff.alias("reach"))
            affected_df = (
                self.sessions.read(near=bursts_df)
                .join(cutoffs_df, "match_id")
                .filter("unix_micros(session_end) >= reach")
                .drop("reach")
            )
            merged_df = feed_health.merge_sessions(
                affected_df.unionByName(bursts_df), self.gap
            )
            self.sessions.upsert(merged_df, label, withdraw=affected_df)

    def result(self) -> DataFrame:
        return self.sessions.read()
