"""Streaming jobs that incrementally update the marts and the per-match leaderboards.

Counts are partially aggregated within each task before the shuffle, and only the rows changed by a
micro-batch are written.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rucklens import schemas
from rucklens.functions.kpis import kpi_columns, sum_kpi_counts
from rucklens.functions.teams import TEAM_NAMES
from rucklens.functions.zones import PITCH, Pitch
from rucklens.operators import marts, reports
from rucklens.sources.tables import BY_MATCH, KeyedTable, SummedTable
from rucklens.streaming.job import LiveJob
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.scratch import cached


class LivePlayerMetrics(LiveJob):
    """Maintains the player mart from an event stream, with a counts table as its only state.

    Each micro-batch appends its counts without reading stored data. The roster is joined at read
    time, so a job created with a new roster also applies it to past events.
    """

    def __init__(
        self,
        players: DataFrame,
        base_path: str,
        team_names: Mapping[int, str] = TEAM_NAMES,
    ) -> None:
        self.players = players
        self.team_names = team_names
        spark = players.sparkSession
        key = marts.APPEARANCE_KEY
        self.counts = SummedTable(
            spark, f"{base_path}/counts", schemas.KPI_COUNTS, key, [BY_MATCH]
        )
        super().__init__(base_path, [self.counts])

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.counts.append(marts.aggregate_kpi_counts(batch_df), label)

    def result(self) -> DataFrame:
        return marts.build_player_metrics(
            self.counts.read(), self.players, self.team_names
        )


class LiveZoneActivity(LiveJob):
    """Maintains the zone mart from an event stream, like :class:`LivePlayerMetrics`."""

    def __init__(
        self,
        players: DataFrame,
        base_path: str,
        team_names: Mapping[int, str] = TEAM_NAMES,
        pitch: Pitch = PITCH,
    ) -> None:
        self.players = players
        self.team_names = team_names
        self.pitch = pitch
        spark = players.sparkSession
        key = [*marts.APPEARANCE_KEY, "field_zone", "event_type"]
        self.counts = SummedTable(
            spark, f"{base_path}/counts", schemas.ZONE_COUNTS, key, [BY_MATCH]
        )
        super().__init__(base_path, [self.counts])

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.counts.append(marts.aggregate_zone_counts(batch_df, self.pitch), label)

    def result(self) -> DataFrame:
        return marts.build_zone_activity(
            self.counts.read(), self.players, self.team_names
        )


class MartMerge(LiveJob):
    """Merges an event stream into a stored player mart.

    The table is the only state, so the job can start from a batch-built mart and finished matches
    add no overhead. A new roster takes effect on the next start and applies to new events only.
    """

    def __init__(
        self,
        players: DataFrame,
        base_path: str,
        team_names: Mapping[int, str] = TEAM_NAMES,
    ) -> None:
        self.players = players
        self.team_names = team_names
        self.metrics = KeyedTable(
            players.sparkSession,
            f"{base_path}/player_metrics",
            schemas.PLAYER_METRICS,
            marts.METRICS_KEY,
            [BY_MATCH],
        )
        super().__init__(base_path, [self.metrics])

    def start_from(self, events_df: DataFrame) -> None:
        """Bootstrap the mart from events that were loaded before the stream started."""
        self.metrics.replace(
            marts.player_match_metrics(events_df, self.players, self.team_names)
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            marts.player_match_metrics(batch_df, self.players, self.team_names)
        ) as updates_df:
            self.merge(updates_df, label)

    def merge(self, updates_df: DataFrame, label: str) -> None:
        """Upsert a micro-batch's mart rows, summing the counts for keys that already exist."""
        group_cols = [*marts.METRICS_KEY, "team_name"]
        existing_df = self.metrics.read(near=updates_df).join(
            updates_df, list(marts.APPEARANCE_KEY), "left_semi"
        )
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy(*group_cols)
            .agg(*sum_kpi_counts())
        )
        self.metrics.upsert(merged_df.select(*group_cols, *kpi_columns()), label)

    def result(self) -> DataFrame:
        return self.metrics.read()


class LiveLeaderboards(MartMerge):
    """Maintains each match's gain-line top ten from an event stream.

    Metrics are stored for all players, so a player who drops out of the top ten can re-enter it.
    Only the matches affected by a micro-batch are re-ranked.
    """

    def __init__(
        self,
        players: DataFrame,
        base_path: str,
        team_names: Mapping[int, str] = TEAM_NAMES,
    ) -> None:
        super().__init__(players, base_path, team_names)
        key = ["match_id", "row_no"]
        self.boards = KeyedTable(
            players.sparkSession,
            f"{base_path}/leaderboards",
            schemas.MATCH_LEADER,
            key,
            [BY_MATCH],
        )
        self.tables = [self.metrics, self.boards]

    def merge(self, updates_df: DataFrame, label: str) -> None:
        super().merge(updates_df, label)
        match_ids_df = updates_df.select("match_id").distinct()
        candidates_df = join_skewed_to_aggregate(
            self.metrics.read(near=updates_df), match_ids_df, ["match_id"], "left_semi"
        )
        self.boards.upsert(reports.build_match_leaderboards(candidates_df), label)

    def result(self) -> DataFrame:
        return self.boards.read()
