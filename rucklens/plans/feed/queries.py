"""Queries on the raw event feed's contents and delivery health."""

from pyspark.sql import DataFrame, SparkSession

from rucklens.operators import feed_health, wire
from rucklens.sources.inputs import Inputs
from rucklens.sources.warehouse import Warehouse
from rucklens.toolkit.scratch import new_scratch_path


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid feed line into a typed event with its feed position."""
    return wire.decode_events(Inputs(spark, data_dir).messages.drop("received_at"))


def broken_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return the stored rows with raw text and failure reason."""
    quarantine = Warehouse(spark, new_scratch_path(spark, "warehouse")).quarantine
    quarantine.append(
        wire.filter_malformed_lines(
            wire.parse_messages(Inputs(spark, data_dir).messages)
        )
    )
    return quarantine.read()


def broken_message_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages per block of 100 offsets and flag blocks with more than one."""
    return feed_health.check_malformed_message_blocks(Inputs(spark, data_dir).messages)


def feed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were resent under a new offset and are therefore stored as duplicates."""
    return feed_health.find_duplicate_messages(Inputs(spark, data_dir).messages)


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag and out-of-order delivery per match."""
    return feed_health.compute_lag_profile(
        wire.decode_events(Inputs(spark, data_dir).messages)
    )


def feed_load_vs_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed traffic with database server inserts and memory usage per minute."""
    inputs = Inputs(spark, data_dir)
    return feed_health.compute_load_by_minute(inputs.messages, inputs.samples)
