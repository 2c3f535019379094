"""Kafka and file-backed message topics. Both use ``schemas.MESSAGE_SCHEMA``, so jobs can run on either."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tailback.schemas import MESSAGE_SCHEMA, schema_of
from tailback.sinks.tables import AppendTable

# ``monotonically_increasing_id`` stores the row number within each partition in its lower 33 bits.
_ROW_BITS = 33


class Topics(Protocol):
    """A log of keyless messages, divided into topics."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages in the topics, starting from the earliest offset."""

    def stream(self, *topics: str) -> DataFrame:
        """Read the topics as a stream."""

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Publish rows of ``topic`` and ``value`` as a batch identified by ``tag``. Raises if the write fails."""


class FileTopics:
    """Topics stored as Parquet, with one directory per batch and topic. Publishing is idempotent per tag.

    ``headers`` defines extra columns stored with each message. ``options`` are passed to the stream
    reader: use ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` for rate limiting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        headers: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.options = options
        self._log = AppendTable(
            spark,
            path,
            schema_of(MESSAGE_SCHEMA, headers or StructType()),
            partition_by=["topic"],
        )

    def read(self, *topics: str) -> DataFrame:
        return self._log.read().filter(col("topic").isin(*topics))

    def stream(self, *topics: str) -> DataFrame:
        return self._log.stream(self.options).filter(col("topic").isin(*topics))

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Publish a batch with one topic partition per write task. Offsets increase, with gaps between batches."""
        row_number = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        delivery_cols = {
            "arrived_at": current_timestamp(),
            "partition_no": spark_partition_id(),
            "offset_no": row_number + (self._log.next_number() << _ROW_BITS),
        }
        self.restore(messages.withColumns(delivery_cols), tag)

    def restore(self, messages: DataFrame, tag: str) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        self._log.append(messages, tag)


class KafkaTopics:
    """Kafka-backed topics with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the reader: ``maxOffsetsPerTrigger`` limits the rate, and ``minPartitions``
    splits large Kafka partitions across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        starting_offsets: str = "earliest",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.starting_offsets = starting_offsets
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, topics, "earliest")

    def stream(self, *topics: str) -> DataFrame:
        return self._load(self.spark.readStream, topics, self.starting_offsets)

    def publish(self, messages: DataFrame, tag: str) -> None:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        messages.select("topic", "value").write.save(
            format="kafka", mode="append", **client_options
        )

    def _load(
        self, reader, topics: tuple[str, ...], starting_offsets: str
    ) -> DataFrame:
        options = {
            **self.options,
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
        }
        column_mapping = {
            "timestamp": "arrived_at",
            "partition": "partition_no",
            "offset": "offset_no",
        }
        return (
            reader.load(format="kafka", **options)
            .withColumnsRenamed(column_mapping)
            .to(MESSAGE_SCHEMA)
        )
