"""Topics of keyed messages, backed by Kafka or by files.

Both backends return rows matching ``schemas.MESSAGES_SCHEMA`` and publish rows with ``msg_key`` and ``payload``
columns. ``seq`` is unique within a topic and increases in publish order for each key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
)

from hustings.schemas import MESSAGES_SCHEMA
from hustings.sources.datasets import stream_folder
from hustings.sources.tables import Table

# ``seq`` packs the published batch number, partition ID and row index into one 64-bit integer.
_PARTITION_BITS = 14
_ROW_BITS = 27
_PUBLICATION_BITS = 63 - _PARTITION_BITS - _ROW_BITS
_SPARK_ROWS_PER_PARTITION = 1 << 33


class Topic(Protocol):
    """The interface jobs use to read and publish messages."""

    exactly_once: ClassVar[bool]
    """Whether publishing with the same label is guaranteed to be idempotent."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream existing and future messages, starting from the earliest."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish ``messages``. A retry after a failure must pass the same ``label``."""


class FolderTopic:
    """A Parquet-backed topic for running without a broker. Each batch is published atomically."""

    exactly_once = True

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._table = Table(spark, path, MESSAGES_SCHEMA)
        self._options = options or {}

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        self._table.create()
        return stream_folder(
            self._table.spark, self._table.path, MESSAGES_SCHEMA, **self._options
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        metadata_columns = {
            "seq": self._next_seq(),
            "published_at": current_timestamp(),
        }
        self._table.append(
            messages.coalesce(1 << _PARTITION_BITS).withColumns(metadata_columns), label
        )

    def _next_seq(self) -> Column:
        batch_number = self._table.write_count()
        if batch_number >> _PUBLICATION_BITS:
            raise OverflowError(
                f"The topic at {self._table.path} has used up its numbers for publications"
            )
        seq_prefix = (
            lit(batch_number << _PARTITION_BITS).cast("bigint") + spark_partition_id()
        )
        row_index = monotonically_increasing_id() % _SPARK_ROWS_PER_PARTITION
        overflow = raise_error(
            f"A task may publish at most {1 << _ROW_BITS} messages; use more partitions"
        )
        return shiftleft(seq_prefix, _ROW_BITS) + when(
            row_index < 1 << _ROW_BITS, row_index
        ).otherwise(overflow)


@dataclass
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        options: Additional options for Spark's Kafka connector, such as ``kafka.security.protocol``.
    """

    exactly_once: ClassVar[bool] = False

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self._subscription())
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        records = messages.select(
            col("msg_key").cast("binary").alias("key"), col("payload").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. Each key maps to one partition, so offsets give per-key order."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("published_at"),
    )
