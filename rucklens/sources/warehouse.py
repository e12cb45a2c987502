"""The warehouse: the event fact table, player and match dimensions, quarantine and two marts."""

import logging
from collections.abc import Collection, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rucklens import schemas
from rucklens.functions.teams import TEAM_NAMES
from rucklens.functions.zones import PITCH, Pitch
from rucklens.operators import marts, wire
from rucklens.sources import analyst, metastore
from rucklens.sources.tables import BY_MATCH, Table
from rucklens.toolkit.combine import create_literal_df, union_labelled
from rucklens.toolkit.parallel import run_concurrently
from rucklens.toolkit.scratch import cached, materialize

log = logging.getLogger(__name__)

EVENT_ORDER = ("match_id", "event_time", "event_id")
PLAYER_ORDER = ("team_id", "player_id")
MATCH_ORDER = ("season", "match_date", "match_id")


class TooManyBrokenMessages(RuntimeError):
    """A load exceeded its malformed message limit, so none of it was written."""


class Warehouse:
    """The warehouse tables stored under ``root``.

    If ``database`` is set, every change is also published to that Spark catalog database, which
    must be exclusive to this warehouse. With ``feed_positions``, each stored event also records
    its source message and line.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        database: str | None = None,
        feed_positions: bool = False,
        team_names: Mapping[int, str] = TEAM_NAMES,
        pitch: Pitch = PITCH,
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self.team_names = team_names
        self.pitch = pitch
        lineage_schemas = [schemas.FEED_POSITION] if feed_positions else []
        event_schema = schemas.schema(*lineage_schemas, schemas.STORED_EVENT)
        self.events = Table(
            spark, f"{root}/match_events", event_schema, EVENT_ORDER, [BY_MATCH]
        )
        self.players = Table(spark, f"{root}/players", schemas.PLAYER, PLAYER_ORDER)
        self.matches = Table(spark, f"{root}/matches", schemas.MATCH, MATCH_ORDER)
        self.quarantine = Table(spark, f"{root}/quarantine", schemas.MALFORMED_LINE)
        self._named = dict(
            players=self.players, matches=self.matches, match_events=self.events
        )
        self._has_views = False
        self._published = {
            name: metastore.PublishedTable(t) for name, t in self._named.items()
        }

    def setup(self, players: DataFrame, matches: DataFrame) -> None:
        """Create missing tables, overwrite both dimensions and define views. Preserves events."""
        run_concurrently(
            self.spark,
            self.events.create,
            partial(self.players.replace, players),
            partial(self.matches.replace, matches),
        )
        self._has_views = True
        self._announce(*self._named)
        if self.database:
            metastore.publish_marts(
                self.spark, self.database, self.team_names, self.pitch
            )

    def refresh_players(self, players: DataFrame) -> None:
        """Overwrite the player dimension."""
        self.players.replace(players)
        self._announce("players")

    def refresh_matches(self, matches: DataFrame) -> None:
        """Overwrite the match dimension."""
        self.matches.replace(matches)
        self._announce("matches")

    def load_events(
        self, events: DataFrame, *, fresh: bool = False, label: str | None = None
    ) -> None:
        """Enrich ``events`` with zones and write them to the append-only log without deduplication.

        With ``fresh``, overwrite the existing events for all matches.
        """
        self._store_events(events, fresh, label)

    def load_messages(
        self,
        messages: DataFrame,
        *,
        fresh: bool = False,
        label: str | None = None,
        tolerance: int | None = None,
        bounded: bool = False,
    ) -> wire.Tally:
        """Parse feed messages once, store valid events and quarantine malformed lines.

        ``tolerance``, if given, is the maximum number of malformed messages allowed. Parsed lines
        are cached for a ``bounded`` batch; a backlog is materialized to shared scratch storage.
        """
        lines = wire.parse_messages(messages.select("message_offset", "value"))
        with (
            cached(lines) if bounded else nullcontext(materialize(lines, "backlog"))
        ) as parsed:
            stats = wire.compute_parse_stats(parsed)
            if tolerance is not None and stats.broken_messages > tolerance:
                raise TooManyBrokenMessages(
                    f"{stats.broken_messages} broken messages; the limit is {tolerance}"
                )
            run_concurrently(
                self.spark,
                partial(
                    self.quarantine.append, wire.filter_malformed_lines(parsed), label
                ),
                partial(
                    self._store_events,
                    wire.filter_valid_lines(parsed),
                    fresh,
                    label,
                    stats.events,
                ),
            )
        log.info("Loaded into %s: %s", self.root, stats)
        return stats

    def reset_events(self) -> None:
        """Truncate the event table for all matches."""
        self.events.truncate()
        self._announce("match_events")

    def consolidate_events(self, *, recent_only: bool = False) -> None:
        """Compact the event table, clustering by match and sorting by event time and ID."""
        self.events.consolidate(recent_only=recent_only)
        self._announce("match_events")

    def scan_events(
        self, matches: DataFrame | Collection[int] | None = None
    ) -> DataFrame:
        """Read the events for ``matches``, given as IDs or a DataFrame with a ``match_id`` column.

        Only the partitions for those matches are scanned. If omitted, all events are returned.
        """
        if matches is None:
            return self.events.read()
        if isinstance(matches, DataFrame):
            match_events = self.events.read(near=matches).join(
                matches, "match_id", "left_semi"
            )
            return match_events.select(*self.events.schema.names)
        match_ids = create_literal_df(
            self.spark, schemas.schema(match_id=LongType()), zip(matches)
        )
        return self.events.read(near=match_ids).filter(F.col("match_id").isin(*matches))

    def player_match_metrics(self) -> DataFrame:
        """Build the player mart from the stored events and roster."""
        return marts.player_match_metrics(
            self.events.read(), self.players.read(), self.team_names
        )

    def player_zone_activity(self) -> DataFrame:
        """Build the zone mart from the stored events and roster."""
        events = self.events.read()
        players = self.players.read()
        return marts.player_zone_activity(events, players, self.team_names, self.pitch)

    def career_zone_activity(self) -> DataFrame:
        """Aggregate the zone mart across matches and event types, to the grain heatmaps need."""
        events = self.events.read()
        players = self.players.read()
        return marts.career_zone_activity(events, players, self.team_names, self.pitch)

    def register_views(self) -> dict[str, str]:
        """Register the tables and marts as session views and return each name's object kind.

        Writes through this instance refresh the views. Call again to see another writer's changes.
        """
        self._has_views = True
        tables = {name: table.read() for name, table in self._named.items()}
        return analyst.register_views(tables, self.team_names, self.pitch)

    def sql(self, query: str) -> DataFrame:
        """Run a read-only query against the current tables and marts; reject other statements."""
        self.register_views()
        return analyst.run_read_only_query(self.spark, query)

    def inventory(self) -> DataFrame:
        """List every table and view with its row count, resolving each through the catalog."""
        prefix = f"`{self.database}`." if self.database else ""
        row_counts = {
            name: self.spark.table(prefix + name).agg(
                F.lit(kind).alias("kind"), F.count("*").alias("row_count")
            )
            for name, kind in self.register_views().items()
        }
        return union_labelled("object_name", row_counts)

    def _store_events(
        self,
        events: DataFrame,
        fresh: bool,
        label: str | None,
        row_count: int | None = None,
    ) -> None:
        enriched = wire.enrich_events(events, self.pitch)
        if fresh:
            self.events.replace(enriched, row_count)
        else:
            self.events.append(enriched, label, row_count)
        self._announce("match_events")

    def _announce(self, *changed_tables: str) -> None:
        if self.database:
            metastore.create_database(
                self.spark, self.database, f"{self.root}/database"
            )
            for name in changed_tables:
                self._published[name].update(self.database, name)
        if self._has_views:
            self.register_views()
