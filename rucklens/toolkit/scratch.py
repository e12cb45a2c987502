"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_shared_root(spark).rstrip('/')}/rucklens-{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and return a DataFrame that reads it back.

    The copy survives executor loss, truncates the lineage and gives the optimiser its true size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a fallback temp directory for local sessions, without changing their config."""
    return f"file:{tempfile.mkdtemp(prefix='rucklens-')}"
