"""Streaming ingestion of the event feed and metric scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rucklens.sources.monitoring import MonitoringStore
from rucklens.sources.tables import Table
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.job import AVAILABLE_NOW, LiveJob, Pace
from rucklens.toolkit.parallel import ensure_scan_parallelism


class EventIngest(LiveJob):
    """Appends feed messages to a warehouse's event table with exactly-once semantics.

    Each ``consumer`` has a checkpoint separate from the table, so a table reset does not rewind it.
    If ``tolerance`` is set, a micro-batch with more malformed messages than that fails the job
    without committing its offsets.
    """

    def __init__(
        self, warehouse: Warehouse, tolerance: int | None = None, consumer: str = "main"
    ) -> None:
        consumer_dir = f"{warehouse.root}/consumers/{consumer}"
        super().__init__(consumer_dir, [warehouse.events, warehouse.quarantine])
        self.warehouse = warehouse
        self.tolerance = tolerance

    def start_fresh(
        self, stream: DataFrame, config: Pace = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Truncate the event table for all matches, then :meth:`start` from the checkpoint."""
        self.warehouse.reset_events()
        return self.start(stream, config)

    def write(self, batch: DataFrame, label: str) -> None:
        messages = ensure_scan_parallelism(batch)
        self.warehouse.load_messages(
            messages, label=label, tolerance=self.tolerance, bounded=True
        )

    def merge_recent(self, table: Table) -> None:
        if table is self.warehouse.events:
            self.warehouse.consolidate_events(recent_only=True)
        else:
            super().merge_recent(table)

    def result(self) -> DataFrame:
        return self.warehouse.events.read()


class ScrapeIngest(LiveJob):
    """Parses incoming metric scrapes and stores their samples."""

    def __init__(self, store: MonitoringStore) -> None:
        super().__init__(f"{store.root}/scrape_ingest", [store.samples])
        self.store = store

    def write(self, batch: DataFrame, label: str) -> None:
        self.store.load_scrapes(ensure_scan_parallelism(batch), label)

    def result(self) -> DataFrame:
        return self.store.samples.read()
