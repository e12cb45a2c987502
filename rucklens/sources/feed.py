"""Event feed sources: a Kafka topic or a file-based substitute.

Every feed returns ``schemas.MESSAGE`` rows, so downstream jobs are independent of the source.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.sources.batching import (
    build_file_stream_options,
    get_max_messages_per_batch,
)
from rucklens.sources.inputs import read_parquet

_OFFSET_BITS = 48

# Messages repeat every field name, so uncompressed text is many times larger than the stored events.
# Gzip is not splittable (one task reads the whole file), so cap the records per file.
_PUBLISH_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic of keyless UTF-8 messages. Requires the Spark Kafka connector on the classpath.

    ``options`` are passed through to the connector.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        """Read the topic from the earliest offsets, or resume a stream from its checkpoint."""
        reader = spark.readStream if streaming else spark.read
        # Decode on all cores even if the topic has a single partition or is skewed.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        if streaming:
            reader = reader.option(
                "maxOffsetsPerTrigger", get_max_messages_per_batch(spark)
            )
        return self.as_messages(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``value`` column and block until all in-sync replicas acknowledge it."""
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return self._options({"subscribe": self.topic, "startingOffsets": "earliest"})

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return self._options(
            {"topic": self.topic, "kafka.acks": "all", "kafka.retries": "5"}
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the feed message schema.

        Kafka offsets are only unique per partition, so the partition ID goes in the high bits.
        """
        partition_prefix = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
        return records.select(
            (partition_prefix + F.col("offset")).alias("message_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string"),
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class ArchiveFeed:
    """A Parquet archive of broker messages with their original offsets and timestamps."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        """Read the archived messages as a batch or a file stream."""
        return read_parquet(
            spark, self.path, schemas.MESSAGE, streaming=streaming, **self.options
        )


@dataclass(frozen=True)
class TextFeed:
    """Text files with one message per line.

    Offsets are null and ``received_at`` is the file modification time.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *, streaming: bool = False) -> DataFrame:
        """Read the text files as a batch or a file stream."""
        reader = spark.readStream if streaming else spark.read
        options = (
            build_file_stream_options(spark, self.options)
            if streaming
            else self.options
        )
        lines = reader.options(**options).text(self.path, lineSep="\n")
        return lines.select(
            F.lit(None).cast("long").alias("message_offset"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the ``value`` column as new files, gzipped unless overridden in ``options``."""
        writer = messages.select("value").write.options(**_PUBLISH_WRITE_OPTIONS)
        writer.options(**self.options).mode("append").text(self.path)


Feed = KafkaFeed | ArchiveFeed | TextFeed
