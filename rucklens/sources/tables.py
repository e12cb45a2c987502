"""Parquet tables with atomic writes, committed one load at a time.

Failed jobs leave the table unchanged, retries are idempotent, and readers never see a partial
write; see :mod:`rucklens.sources.loads` for the commit protocol. Each table supports one writer at
a time. Only :meth:`Table.consolidate` may run concurrently with that writer.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from rucklens import schemas
from rucklens.functions.clock import DAY, HOUR, floor_div, to_micros
from rucklens.sources.loads import REPLACEMENT, Load, LoadFolders
from rucklens.toolkit.combine import create_literal_df
from rucklens.toolkit.ordered import range_partition_evenly
from rucklens.toolkit.parallel import compute_task_count

log = logging.getLogger(__name__)

# Partition values for pruning are collected modulo this number to bound the list size. A scan only
# reads a few unneeded partitions when the rows span more partitions than this.
_PARTITION_MODULUS = 4096


@dataclass(frozen=True)
class Partitioning:
    """A partition spec that derives ``column`` by binning ``source`` into fixed-width ranges."""

    column: str
    source: str
    width: int | timedelta

    @property
    def is_time(self) -> bool:
        """Whether ``source`` is a timestamp rather than an integer."""
        return isinstance(self.width, timedelta)

    def folder_of(self, value: Column | None = None) -> Column:
        """Return the partition value for ``value``, which defaults to the ``source`` column."""
        value = F.col(self.source) if value is None else value
        if self.is_time:
            return floor_div(F.unix_micros(value), to_micros(self.width))
        return floor_div(value, self.width)


#: One match is far too small for a partition, and nearby IDs are ingested and queried together.
BY_MATCH = Partitioning("match_range", "match_id", 1024)
BY_HOUR = Partitioning("epoch_hour", "ts", HOUR)
BY_DAY = Partitioning("epoch_day", "ts", DAY)


class Table:
    """A Parquet table with an explicit ``schema``, stored under ``path``.

    Each load is partitioned by ``folders``. If ``order`` is set, each file is sorted by it. With
    ``across_files``, the whole load is sorted globally, which requires sampling the rows first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str] = (),
        folders: Sequence[Partitioning] = (),
        across_files: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self.folders = folders
        self.across_files = across_files
        self.loads = LoadFolders(spark, path)
        self.file_schema = schema
        self._subfolders = [spec.column for spec in folders]
        self.partition_schema = schemas.schema(
            load=StringType(), **dict.fromkeys(self._subfolders, LongType())
        )

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has been committed."""
        return bool(self.loads.current())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self._scan([]), "creation")

    def read(
        self, *, near: DataFrame | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later loads.

        ``near`` prunes the scan to the partitions its rows would be written to. For a
        time-partitioned table, ``since`` selects rows at or after that timestamp.
        """
        loads = self.loads.current()
        df = self._contents(loads)
        if near is not None and loads:
            df = df.filter(self._in_folders_of(near))
        if since is not None:
            (spec,) = self.folders
            partition_filter = F.col(spec.column) >= spec.folder_of(F.lit(since))
            df = df.filter(partition_filter & (F.col(spec.source) >= since))
        return df.select(*self.schema.names)

    def append(
        self, df: DataFrame, label: str | None = None, row_count: int | None = None
    ) -> None:
        """Append ``df``. If given, ``label`` is an idempotency key that makes retries safe.

        Pass ``row_count`` to avoid counting the rows.
        """
        if label is None or not self.loads.has(label):
            seq_num = self.loads.next_number()
            self._write(df, Load(seq_num, seq_num, label or "append"), row_count)

    def replace(self, df: DataFrame, row_count: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, Load(0, self.loads.next_number(), REPLACEMENT), row_count)

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.replace(self._scan([]))

    def consolidate(self, *, recent_only: bool = False) -> None:
        """Compact all loads, or only the small recent ones, into one without changing the data."""
        loads = self.loads.recent() if recent_only else self.loads.current()
        if len(loads) > 1:
            compacted_load = Load(
                loads[-1].first, loads[0].last, f"merge.{uuid.uuid4().hex}"
            )
            self._write(self._merged(loads), compacted_load)

    def replaced_folders(self) -> list[str]:
        """Return the directories new readers no longer use, for a retention policy to expire."""
        return sorted(f"{self.path}/{load.folder}" for load in self.loads.replaced())

    def _in_folders_of(self, df: DataFrame) -> str:
        def summarize(partition_col: Column) -> Column:
            remainders = F.collect_set(F.pmod(partition_col, F.lit(_PARTITION_MODULUS)))
            return F.struct(F.min(partition_col), F.max(partition_col), remainders)

        summary = df.agg(
            *(summarize(spec.folder_of()) for spec in self.folders)
        ).collect()[0]
        return " AND ".join(
            _partition_filter_sql(name, *stats)
            for name, stats in zip(self._subfolders, summary)
        )

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        schema = schemas.schema(self.file_schema, self.partition_schema)
        if not loads:
            return create_literal_df(self.spark, schema, [])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{load.folder}" for load in loads))

    def _contents(self, loads: Sequence[Load]) -> DataFrame:
        """Return the rows visible to a reader of ``loads``."""
        return self._scan(loads)

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        """Return the rows to write when compacting ``loads`` into one."""
        return self._scan(loads)

    def _distribute(self, df: DataFrame, row_count: int | None) -> DataFrame:
        if not (self.order and self.across_files):
            return self._gather_by_folder(df)
        num_tasks = compute_task_count(
            self.spark, df.count() if row_count is None else row_count
        )
        return range_partition_evenly(df, [*self._subfolders, *self.order], num_tasks)

    def _gather_by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column so that tasks do not each write to every partition.

        Spark splits skewed partitions. A load covers a short time range, so a table partitioned
        only by time needs no shuffle.
        """
        if all(spec.is_time for spec in self.folders):
            return df
        return df.hint("rebalance", *self._subfolders)

    def _write(self, df: DataFrame, load: Load, row_count: int | None = None) -> None:
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(f"{self.path} needs the columns {sorted(missing)}")
        partition_cols = [spec.folder_of().alias(spec.column) for spec in self.folders]
        df = self._distribute(
            df.to(self.file_schema).select("*", *partition_cols), row_count
        )
        if self.order:
            df = df.sortWithinPartitions(*self._subfolders, *self.order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        self.loads.begin(load)
        writer.partitionBy(*self._subfolders).parquet(f"{self.path}/{load.folder}")
        log.info("Stored %s/%s", self.path, load.folder)


class KeyedTable(Table):
    """A merge-on-read table that returns the row from the latest load for each ``key``.

    Keys must not be null. Loads hold only changed rows, so write cost does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        folders: Sequence[Partitioning] = (),
    ) -> None:
        super().__init__(spark, path, schema, key, folders, across_files=False)
        self.key = key
        self.file_schema = schemas.schema(schema, withdrawn=BooleanType())

    def upsert(
        self, df: DataFrame, label: str | None = None, withdraw: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete any keys in ``withdraw`` that are not also in ``df``."""
        changes = df.select(*self.schema.names)
        if withdraw is not None:
            tombstones = withdraw.select(*self.key, F.lit(True).alias("withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes, label)

    def _contents(self, loads: Sequence[Load]) -> DataFrame:
        # The oldest load is usually by far the largest; an anti join can avoid shuffling it.
        df, deltas = self._scan(loads[-1:]), loads[:-1]
        if deltas:
            unchanged = df.join(
                self._scan(deltas), [*self.key, *self._subfolders], "left_anti"
            )
            df = unchanged.unionByName(self._merged(deltas))
        return df.filter("withdrawn IS NULL")

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        if len(loads) == 1:
            return self._scan(loads)
        seq_num = F.substring_index("load", "-", 1).cast("long")
        key_window = Window.partitionBy(*self.key, *self._subfolders)
        next_seq = F.lead(seq_num).over(
            key_window.orderBy(seq_num, F.asc_nulls_last("withdrawn"))
        )
        return (
            self._scan(loads)
            .withColumn("_newer", next_seq)
            .filter("_newer IS NULL")
            .drop("_newer")
        )


class SummedTable(Table):
    """An aggregate table with one row per ``key``, summing counts across all loads.

    Each load holds increments, at most one row per key, so writes do not read existing data.
    Compaction materializes the sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        folders: Sequence[Partitioning] = (),
    ) -> None:
        super().__init__(spark, path, schema, folders=folders)
        self.key = key

    def _contents(self, loads: Sequence[Load]) -> DataFrame:
        return self._merged(loads) if len(loads) > 1 else self._scan(loads)

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        # Counts are tiny on disk, so an input split has too many keys for map-side aggregation.
        # Double the row count because a task holds both a partial and a final sum for each key.
        counts = self._scan(loads)
        by_key = counts.repartition(
            compute_task_count(self.spark, 2 * counts.count()), *self.key
        )
        return by_key.groupBy(*self.key, *self._subfolders).agg(*sums)


def _partition_filter_sql(
    column: str, lower: int, upper: int, remainders: Sequence[int]
) -> str:
    """Build a SQL predicate for partitions in ``[lower, upper]`` with one of ``remainders``."""
    if not remainders:
        return "false"
    values = ", ".join(
        str(lower + (rem - lower) % _PARTITION_MODULUS) for rem in remainders
    )
    if upper - lower < _PARTITION_MODULUS:
        return f"{column} IN ({values})"
    wrapped_value = f"{lower} + pmod({column} - ({lower}), {_PARTITION_MODULUS})"
    return f"{column} BETWEEN {lower} AND {upper} AND {wrapped_value} IN ({values})"
