"""Readers for the input directory, which holds one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rucklens import schemas
from rucklens.sources.batching import build_file_stream_options
from rucklens.toolkit.parallel import ensure_scan_parallelism


@dataclass(frozen=True)
class InputTable:
    """An input table definition. ``arrival`` is a numeric SQL expression giving arrival order."""

    file_name: str
    schema: StructType
    arrival: str | None = None
    holds_raw_text: bool = False


EVENTS = InputTable("match_events.parquet", schemas.EVENT, "unix_micros(event_time)")
MESSAGES = InputTable("event_messages.parquet", schemas.MESSAGE, "message_offset", True)
PLAYERS = InputTable("players.parquet", schemas.PLAYER)
MATCHES = InputTable("matches.parquet", schemas.MATCH)
SAMPLES = InputTable("metric_samples.parquet", schemas.SAMPLE, "unix_micros(ts)")
SCRAPES = InputTable("metric_scrapes.parquet", schemas.SCRAPE, "scrape_id", True)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    streaming: bool = False,
    **options: object,
) -> DataFrame:
    """Read ``path`` with an explicit schema, as a batch or a file stream."""
    reader = spark.readStream if streaming else spark.read
    options = build_file_stream_options(spark, options) if streaming else options
    return reader.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Reader for the six input tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def events(self) -> DataFrame:
        """The event log, one row per tagged action."""
        return self.read(EVENTS)

    @property
    def messages(self) -> DataFrame:
        """Raw feed messages that have not been loaded yet."""
        return self.read(MESSAGES)

    @property
    def players(self) -> DataFrame:
        """The player roster."""
        return self.read(PLAYERS)

    @property
    def matches(self) -> DataFrame:
        """The match list, with final scores."""
        return self.read(MATCHES)

    @property
    def samples(self) -> DataFrame:
        """Gauge and counter samples from the monitored servers."""
        return self.read(SAMPLES)

    @property
    def scrapes(self) -> DataFrame:
        """Raw metric scrapes that have not been parsed yet."""
        return self.read(SCRAPES)

    def read(self, table: InputTable) -> DataFrame:
        """Read ``table`` as a batch DataFrame."""
        df = read_parquet(self.spark, f"{self.folder}/{table.file_name}", table.schema)
        return ensure_scan_parallelism(df) if table.holds_raw_text else df

    def stream(self, table: InputTable, **options: object) -> DataFrame:
        """Read ``table`` in place as a file stream."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{table.file_name}}}"
        return read_parquet(
            self.spark, pattern, table.schema, streaming=True, **options
        )
