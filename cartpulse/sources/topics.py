"""The tracking topic, backed by Kafka or by a folder of Parquet files with the same records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from cartpulse import schemas
from cartpulse.sources.files import SharedPath


class Topic(Protocol):
    """A topic of unkeyed messages with ``msg_offset``, ``broker_time`` and ``value`` columns."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` as a record."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` (e.g. ``maxOffsetsPerTrigger``) are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.source_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` at least once; task retries can produce duplicates."""
        values = messages.select(col("value").cast("binary"))
        values.write.save(format="kafka", **self.sink_options())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic schema, plus ``msg_partition``."""
    renames = {
        "offset": "msg_offset",
        "timestamp": "broker_time",
        "partition": "msg_partition",
    }
    return records.select(
        "offset", "timestamp", "value", "partition"
    ).withColumnsRenamed(renames)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, streamed oldest file first."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current records, or return an empty DataFrame if the folder does not exist."""
        paths = [self.path] if SharedPath(spark, self.path).exists() else []
        return spark.read.schema(schemas.MESSAGES).parquet(*paths)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and newly added files as a stream."""
        reader = spark.readStream.schema(schemas.MESSAGES)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append each ``value`` with the current time and an offset above all existing ones."""
        existing = self.read(messages.sparkSession)
        first_offset = existing.agg(coalesce(F.max("msg_offset") + 1, lit(0))).scalar()
        records = messages.select(
            (first_offset + monotonically_increasing_id()).alias("msg_offset"),
            current_timestamp().alias("broker_time"),
            col("value").cast("binary"),
        )
        records.write.parquet(self.path, mode="append")
