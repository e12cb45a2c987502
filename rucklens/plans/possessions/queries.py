"""Queries that assign events to possessions and summarise each possession."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.operators import possessions
from rucklens.sources.inputs import Inputs


def possession_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a sequence number and a possession number within its match."""
    return possessions.possession_phases(Inputs(spark, data_dir).events)


def possession_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per possession with its team, length, gain-line wins and how it ended."""
    return possessions.possession_summary(Inputs(spark, data_dir).events)
