"""Streaming possession summaries, recomputed when events arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rucklens import schemas
from rucklens.functions.clock import DAY, HOUR, period_start
from rucklens.operators import possessions
from rucklens.sources.tables import BY_MATCH, KeyedTable, Partitioning, Table
from rucklens.streaming.job import LiveJob
from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.scratch import cached

_MATCH_HOUR_KEY = ["match_id", "hour"]
_MAX_PUSHDOWN_RANGES = 32


class LivePossessions(LiveJob):
    """Maintains the possession summary from an event stream.

    Possessions are stored per match and event-time hour, and a micro-batch recomputes only the
    affected hours. They are numbered at read time, since one late event shifts all later numbers.
    A new event never reduces an hour's possession count, so the upsert overwrites all old rows.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        required_cols = {"match_id", *possessions.SUMMARY_ORDER}
        event_fields = [field for field in schemas.EVENT if field.name in required_cols]
        self.log = Table(
            spark,
            f"{base_path}/events",
            schemas.schema(event_fields, hour=TimestampType()),
            order=_MATCH_HOUR_KEY,
            folders=[BY_MATCH, Partitioning("period", "hour", 30 * DAY)],
            across_files=False,
        )
        self.pieces = KeyedTable(
            spark,
            f"{base_path}/hourly_possessions",
            schemas.schema(schemas.POSSESSION, hour=TimestampType()),
            [*_MATCH_HOUR_KEY, "phase"],
            [BY_MATCH],
        )
        super().__init__(base_path, [self.log, self.pieces])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = stream_df.withColumn("hour", period_start("event_time", HOUR))
        return hourly_df.select(*self.log.schema.names)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.log.append(batch_df, label)
        with cached(batch_df.select(*_MATCH_HOUR_KEY).distinct()) as match_hours_df:
            events_df = join_skewed_to_aggregate(
                self.logged_near(match_hours_df),
                match_hours_df,
                _MATCH_HOUR_KEY,
                "left_semi",
            )
            self.pieces.upsert(
                possessions.possession_summary(events_df, _MATCH_HOUR_KEY), label
            )

    def logged_near(self, match_hours_df: DataFrame) -> DataFrame:
        """Read the logged events for the given matches and hours, possibly with a few extra rows.

        A bounded number of range predicates is pushed down to the Parquet reader, which skips the
        rest of the sorted files.
        """
        bounds = [
            agg_fn(col)
            for col in ("match_id", F.unix_micros("hour"))
            for agg_fn in (F.min, F.max)
        ]
        bucket = F.pmod("match_id", F.lit(_MAX_PUSHDOWN_RANGES))
        predicates = [
            f"match_id BETWEEN {min_id} AND {max_id}"
            f" AND hour BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for _, min_id, max_id, start, end in match_hours_df.groupBy(bucket)
            .agg(*bounds)
            .collect()
        ]
        return self.log.read(near=match_hours_df).filter(
            " OR ".join(predicates) or "false"
        )

    def result(self) -> DataFrame:
        return possessions.merge_period_summaries(self.pieces.read(), "hour")
