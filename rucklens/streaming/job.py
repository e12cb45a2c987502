"""Base class for streaming jobs, with checkpointing and idempotent micro-batch writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rucklens.sources.tables import Table

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Streaming job settings. By default a job processes all available data and then stops."""

    #: Processing-time trigger interval. If set, the job keeps running.
    every: timedelta | None = None

    #: Between batches, compact a table's small recent loads if its load count exceeds this.
    max_loads: int = 8

    #: Maximum number of shuffle partitions. In a stateful job each partition needs a state store in
    #: every batch, and the partition count is fixed when the job first starts.
    max_partitions: int | None = None


AVAILABLE_NOW = Pace()


class LiveJob(ABC):
    """A streaming query whose checkpoint and output tables are stored under ``base_path``."""

    output_mode = "append"

    def __init__(self, base_path: str, tables: Sequence[Table]) -> None:
        self.checkpoint = f"{base_path}/checkpoint"
        self.tables = tables

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, possibly stateful, that precede ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Write a micro-batch. After a crash it is retried with the same ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch, even while the job is running."""

    def start(
        self, stream_df: DataFrame, config: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query from its checkpoint, or from the stream's beginning if there is none."""
        # The query ID is stored in the checkpoint, so it only changes with a new checkpoint.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.take_in(batch_df, f"{query_id.result()}.{batch_id}", config)

        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        if config.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{config.every.total_seconds()} seconds"
            )
        with _limit_shuffle_partitions(stream_df.sparkSession, config.max_partitions):
            query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query

    def drain(self, stream_df: DataFrame, config: Pace = AVAILABLE_NOW) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(stream_df, config).awaitTermination()

    def merge_recent(self, table: Table) -> None:
        """Compact the small recent loads of one of the job's tables."""
        table.consolidate(recent_only=True)

    def take_in(
        self, batch_df: DataFrame, label: str, config: Pace = AVAILABLE_NOW
    ) -> None:
        """Write a micro-batch and compact loads as needed, listing each table directory once."""
        with ExitStack() as stack:
            for table in self.tables:
                stack.enter_context(table.loads.listed_once())
            if self.output_mode == "update" and self.tables[0].loads.has(label):
                # Already written before a crash, but must be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            self.write(batch_df, label)
            for table in self.tables:
                if len(table.loads.current()) > config.max_loads:
                    self.merge_recent(table)


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, limit: int | None) -> Iterator[None]:
    """Temporarily cap shuffle partitions while a query starts and copies the session config."""
    with _QUERY_START_LOCK:
        original = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, min(original, limit or original))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original)
