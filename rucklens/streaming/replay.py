"""Backfill a streaming job by replaying the rows of a stored table unchanged."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rucklens.sources.inputs import Inputs, InputTable, read_parquet
from rucklens.streaming.job import LiveJob, Pace
from rucklens.toolkit.scratch import new_scratch_path


class Inbox:
    """A new staging directory on shared storage, used as a streaming file source."""

    def __init__(self, spark: SparkSession, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.path = new_scratch_path(spark, "inbox")

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` as new Parquet files."""
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the staged rows as a stream. :meth:`deliver` must have been called first."""
        return read_parquet(self.spark, self.path, self.schema, streaming=True)


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, evenly sized batches by a non-null, numeric ``order_col``."""
    fractions = [(index + 1) / num_batches for index in range(num_batches)]
    quantiles = (
        df.agg(F.percentile_approx(order_col, fractions, 100)).collect()[0][0] or []
    )
    batches, remaining_df = [], df
    for upper_bound in sorted(set(quantiles))[:-1]:
        batches.append(remaining_df.filter(order_col <= upper_bound))
        remaining_df = df.filter(order_col > upper_bound)
    return [*batches, remaining_df]


def replay(
    job: LiveJob,
    inputs: Inputs,
    table: InputTable,
    decode: Callable[[DataFrame], DataFrame] = lambda df: df,
    num_batches: int = 3,
) -> DataFrame:
    """Stream all of ``table`` through ``decode`` and ``job``, and return the job's result.

    Rows are staged in up to ``num_batches`` batches in their original arrival order, regardless of
    the table's file layout. The job is restarted for each batch, as a scheduled job would be, and
    processes it in micro-batches of bounded size.
    """
    source_df = inputs.read(table)
    cores = inputs.spark.sparkContext.defaultParallelism
    config = Pace(max_partitions=max(cores, source_df.rdd.getNumPartitions()))
    inbox = Inbox(inputs.spark, table.schema)
    for batch_df in split_into_batches(source_df, F.expr(table.arrival), num_batches):
        inbox.deliver(batch_df)
        job.drain(decode(inbox.stream()), config)
    return job.result()
