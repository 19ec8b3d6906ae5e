"""Message topics backed by Kafka or by a Parquet directory, both exposing ``schema.MESSAGE_SCHEMA``."""

import ast
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_micros,
    when,
)
from pyspark.sql.streaming.listener import SourceProgress

from tripsieve.functions.times import from_instant, microsecond_no
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, MESSAGE_SCHEMA, to_ddl
from tripsieve.sources import folders, splits
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import broadcast_if_small

KAFKA_FORMAT = "kafka"

# Default broker address and topic names.
BROKER = "localhost:9092"
TRIPS_TOPIC = "taxi.trips"
NORMAL_TOPIC = "taxi.normal"
ALERTS_TOPIC = "taxi.anomalies"

# A send succeeds only after all in-sync replicas acknowledge it.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.block.ms": "10000",
}

# Maximum messages per core in a Kafka micro-batch, unless overridden by ``maxOffsetsPerTrigger``.
BATCH_MESSAGES_PER_CORE = 500_000

# Starting position for a stream with no checkpoint. A datetime (UTC if naive) starts each partition at its
# first message at or after that time, or at its end if there is none. A DataFrame of ``partition_no`` and
# ``start_offset`` reads only those partitions, each from its own offset.
StartPosition = Literal["earliest", "latest"] | datetime | DataFrame

# Takes a stream's latest source progress and consumed message count, and returns the number of unread messages.
BacklogMeter = Callable[[SourceProgress, int], int]

# Takes a stream's latest batch and consumed message count, including that batch. Returns a lower bound on the
# arrival time of unread messages as a ``microsecond_no``, or None if there is no known backlog.
ArrivalMeter = Callable[[DataFrame, int], int | None]


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Return a streaming DataFrame of messages for the query checkpointed at ``checkpoint``."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``msg_value``."""

    def backlog_meter(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> BacklogMeter:
        """Return a function that measures consumer lag for the ``stream`` created with these arguments."""

    def arrival_meter(self, spark: SparkSession) -> ArrivalMeter:
        """Return a function that bounds the oldest unread arrival time for a ``stream`` started at ``earliest``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or security settings.
    """

    name: str
    broker: str = BROKER
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.format(KAFKA_FORMAT)
            .options(**self.reader_options("earliest"))
            .load()
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        max_offsets = spark.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
        reader = spark.readStream.format(KAFKA_FORMAT).option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return from_kafka_columns(reader.options(**self.reader_options(start)).load())

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format(KAFKA_FORMAT).options(**self.writer_options()).mode(
            "append"
        ).save()

    def backlog_meter(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> BacklogMeter:
        def get_consumer_lag(source: SourceProgress, consumed_count: int) -> int:
            # Progress reports store offsets as Python dict literals, not JSON. The report for a
            # replayed batch has no latest offsets.
            latest_offsets, end_offsets = map(
                ast.literal_eval, (source.latestOffset, source.endOffset)
            )
            return sum((latest_offsets or end_offsets)[self.name].values()) - sum(
                end_offsets[self.name].values()
            )

        return get_consumer_lag

    def arrival_meter(self, spark: SparkSession) -> ArrivalMeter:
        def get_slowest_partition_time(
            batch: DataFrame, consumed_count: int
        ) -> int | None:
            # Every partition with a backlog contributes messages to every batch.
            latest_per_partition = batch.groupBy("partition_no").agg(
                F.max("broker_time").alias("time")
            )
            return latest_per_partition.agg(microsecond_no(F.min("time"))).first()[0]

        return get_slowest_partition_time

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        if isinstance(start, DataFrame):
            # The connector only accepts offsets as an option, so collect them (one row per topic partition).
            offsets = {row.partition_no: row.start_offset for row in start.collect()}
            start_options = {
                "assign": json.dumps({self.name: sorted(offsets)}),
                "startingOffsets": json.dumps({self.name: offsets}),
            }
        elif isinstance(start, datetime):
            start_options = {
                "subscribe": self.name,
                "startingTimestamp": str(round(1000 * _to_utc(start).timestamp())),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"subscribe": self.name, "startingOffsets": start}
        return {"kafka.bootstrap.servers": self.broker, **start_options, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for archives, replays and running without a broker.

    ``options`` are passed to the file stream source, for example ``maxBytesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if not folders.exists(spark, self.path):
            return create_small_dataframe(spark, [], MESSAGE_SCHEMA)
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        messages = folders.read_parquet_stream(
            spark, self.path, MESSAGE_SCHEMA, **self.options
        )
        filtered = self._from_start(spark, checkpoint, start)(messages)
        return splits.spread(
            filtered, tuple(PARTITION_OFFSET_SCHEMA), like=self.read(spark)
        )

    def publish(self, messages: DataFrame) -> None:
        # Each write task acts as a topic partition. Offsets start at the current time in nanoseconds,
        # so they exceed those of earlier writes without having to read the existing files.
        row_in_task = monotonically_increasing_id() % 2**33
        messages.select(
            spark_partition_id().cast("bigint").alias("partition_no"),
            (row_in_task + time.time_ns()).alias("msg_offset"),
            from_instant(current_timestamp()).alias("broker_time"),
            "msg_key",
            "msg_value",
        ).write.options(**folders.SMALL_ROW_GROUP_OPTIONS).parquet(
            self.path, mode="append"
        )

    def backlog_meter(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "earliest"
    ) -> BacklogMeter:
        inventory = _FileInventory(
            spark, self, self._from_start(spark, checkpoint, start)
        )
        return lambda source, consumed_count: inventory.unread(consumed_count)[0]

    def arrival_meter(self, spark: SparkSession) -> ArrivalMeter:
        inventory = _FileInventory(spark, self, lambda messages: messages)
        return lambda batch, consumed_count: inventory.unread(consumed_count)[1]

    def _from_start(
        self, spark: SparkSession, checkpoint: str, start: StartPosition
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters messages to those at or after ``start``."""
        if isinstance(start, DataFrame):
            offsets, join_type = broadcast_if_small(start), "inner"
        elif start == "earliest":
            return lambda messages: messages
        elif start == "latest" or isinstance(start, datetime):
            offsets, join_type = (
                self._offsets_at_first_start(
                    spark, f"{checkpoint}/start_offsets", start
                ),
                "left",
            )
        else:
            raise ValueError(f"Cannot start a stream at {start!r}")

        def filter_by_start_offset(messages: DataFrame) -> DataFrame:
            filtered = messages.join(offsets, "partition_no", join_type).filter(
                "(msg_offset >= start_offset) IS NOT FALSE"
            )
            return filtered.select(*messages.columns)

        return filter_by_start_offset

    def _offsets_at_first_start(
        self, spark: SparkSession, path: str, start: StartPosition
    ) -> DataFrame:
        """Return each partition's starting offset, saved on the first run so a restart does not skip newer messages."""
        if not folders.is_write_complete(spark, path):
            timestamp = (
                _to_utc(start).replace(tzinfo=None).isoformat()
                if isinstance(start, datetime)
                else None
            )
            start_offset = coalesce(
                _first_offset_since(timestamp), F.max("msg_offset") + 1
            )
            offsets = (
                self.read(spark)
                .groupBy("partition_no")
                .agg(start_offset.alias("start_offset"))
            )
            offsets.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
                path, mode="append"
            )
        saved_offsets = folders.read_parquet(
            spark, path, {"partition_no": "bigint", "start_offset": "bigint"}
        )
        return broadcast_if_small(
            saved_offsets.groupBy("partition_no").agg(
                F.min("start_offset").alias("start_offset")
            )
        )


class _FileInventory:
    """File statistics for a ``FolderTopic``. Scans each file once and, like Spark's file source, retains every path."""

    def __init__(
        self,
        spark: SparkSession,
        topic: FolderTopic,
        wanted: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._topic = topic
        self._wanted = wanted
        self._scanned: set[str] = set()
        self._by_age: dict[int, tuple[int, int]] = {}

    def unread(self, consumed_count: int) -> tuple[int, int | None]:
        """Return the number of messages after the first ``consumed_count`` and a lower bound on their arrival time.

        A stream reads files in order of modification time, breaking ties arbitrarily.
        """
        self._scan_new_files()
        total, arrival_times = 0, []
        for _, (count, min_arrival) in sorted(self._by_age.items()):
            total += count
            if total > consumed_count:
                arrival_times.append(min_arrival)
        return max(total - consumed_count, 0), min(arrival_times, default=None)

    def _scan_new_files(self) -> None:
        new_files = set(self._topic.read(self._spark).inputFiles()) - self._scanned
        if not new_files:
            return
        records = self._spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            *map(unquote, new_files), recursiveFileLookup=True
        )
        messages = self._wanted(
            records.withColumn(
                "modified", unix_micros("_metadata.file_modification_time")
            )
        )
        stats = messages.groupBy("modified").agg(
            F.count("*"), microsecond_no(F.min("broker_time"))
        )
        for modified_at, count, min_arrival in stats.collect():
            prev_count, prev_min_arrival = self._by_age.get(
                modified_at, (0, min_arrival)
            )
            self._by_age[modified_at] = prev_count + count, min(
                prev_min_arrival, min_arrival
            )
        self._scanned |= new_files


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``schema.MESSAGE_SCHEMA``."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        from_instant(col("timestamp")).alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def offsets_for_timestamp(messages: DataFrame, timestamp: str) -> DataFrame:
    """Return each partition's first offset at or after ``timestamp``, for use as the ``start`` of a replay.

    Partitions with no such offset are omitted, so start a live stream from the timestamp instead.
    """
    return (
        messages.groupBy("partition_no")
        .agg(_first_offset_since(timestamp).alias("start_offset"))
        .dropna()
    )


def _first_offset_since(timestamp: str | None) -> Column:
    return F.min(
        when(
            col("broker_time") >= lit(timestamp).cast("timestamp_ntz"),
            col("msg_offset"),
        )
    )


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
