"""Helpers to increase parallelism for small jobs or inputs and limit task size for large ones."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

#: Session config key for roughly how many rows a task holds in memory to sort or aggregate.
TASK_ROWS_SETTING = "spark.rucklens.rowsPerTask"
DEFAULT_TASK_ROWS = 2_000_000

_MIN_ROWS_PER_TASK = 50_000
_MAX_TASKS_PER_SPLIT = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to use for ``num_rows`` rows.

    Uses as many cores as can be given enough rows, and adds tasks once they hit the row limit.
    Spark sizes tasks by compressed bytes, which is a poor estimate of memory usage.
    """
    max_task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, usable_cores, ceil(num_rows / max_task_rows))


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few input splits to keep the cluster busy.

    Raw text compresses well and is costly to parse, so even a small file can be slow to process.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(cores, _MAX_TASKS_PER_SPLIT * num_splits)
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df
