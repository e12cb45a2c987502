"""Micro-batch size limits that prevent a large backlog from being processed as a single batch."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

#: Session config key for the input bytes per core in each micro-batch.
BATCH_BYTES_SETTING = "spark.rucklens.batchBytesPerCore"
DEFAULT_BATCH_BYTES_PER_CORE = 16 << 20

_FILE_LIMIT_OPTIONS = {"maxbytespertrigger", "maxfilespertrigger"}
_ESTIMATED_MESSAGE_BYTES = 256


def build_file_stream_options(
    spark: SparkSession, options: Mapping[str, object]
) -> dict[str, object]:
    """Return ``options`` with a byte limit if no limit is set. A batch reads at least one file."""
    if _FILE_LIMIT_OPTIONS & {name.lower() for name in options}:
        return dict(options)
    return {"maxBytesPerTrigger": _get_max_batch_bytes(spark), **options}


def get_max_messages_per_batch(spark: SparkSession) -> int:
    """Convert the micro-batch byte limit to an estimated message count for broker sources."""
    return 1 + _get_max_batch_bytes(spark) // _ESTIMATED_MESSAGE_BYTES


def _get_max_batch_bytes(spark: SparkSession) -> int:
    bytes_per_core = int(
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES_PER_CORE))
    )
    return bytes_per_core * spark.sparkContext.defaultParallelism
