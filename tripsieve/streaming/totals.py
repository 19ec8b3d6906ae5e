"""Streaming aggregates of the trip feed, by vendor and by 30-second slice of arrival time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tripsieve.forest.model import Forest
from tripsieve.functions.times import period_no, period_start
from tripsieve.operators import detection
from tripsieve.schema import ARRIVAL_ORDER, Schema
from tripsieve.sources.batches import BatchTable, ChangeLog
from tripsieve.sources.topics import Topic
from tripsieve.streaming.runs import StreamRun, Schedule

SLICE_SECONDS = 30

VENDOR_TOTALS_LAYOUT: Schema = {
    "vendor_id": "string",
    "trips": "bigint",
    "anomalies": "bigint",
    "flagged_fare_sum": "double",
    "worst_score": "double",
    "last_alert_time": "timestamp_ntz",
    "last_alert_trip": "string",
}
SLICE_COUNTS_LAYOUT: Schema = {
    "total": "bigint",
    "anomalies": "bigint",
    "rejected": "bigint",
}


def vendor_table(path: str) -> ChangeLog:
    return ChangeLog(path, VENDOR_TOTALS_LAYOUT, key=("vendor_id",))


def start_vendor_totals(
    spark: SparkSession,
    topic: Topic,
    forest: Forest,
    table: ChangeLog,
    schedule: Schedule,
    on_batch: Callable[[int], None] | None = None,
) -> StreamRun:
    """Start a stream that upserts running totals for the vendors updated in each micro-batch.

    Totals are kept in the state store, which rolls back when a batch fails, so replays do not
    double count. ``on_batch`` is called with the batch ID after the write, before the batch is committed.
    """
    table.require_checkpoint(spark, schedule.checkpoint)
    is_anomaly = col("is_anomaly")
    totals_df = (
        detection.score_messages(topic.stream(spark, schedule.checkpoint), forest)
        .groupBy("vendor_id")
        .agg(
            *detection.trip_count_aggregates(),
            F.sum(when(is_anomaly, col("fare_amount")).otherwise(0.0)).alias(
                "flagged_fare_sum"
            ),
            F.min("anomaly_score").alias("worst_score"),
            F.max(when(is_anomaly, struct(*ARRIVAL_ORDER, "trip_id"))).alias("alert"),
        )
        .withColumns(
            {
                "last_alert_time": col("alert.broker_time"),
                "last_alert_trip": col("alert.trip_id"),
            }
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        if on_batch:
            on_batch(batch_id)

    return StreamRun(totals_df, process_batch, schedule, mode="update")


def slice_table(path: str) -> BatchTable:
    return BatchTable(path, {"slice_start": "timestamp_ntz", **SLICE_COUNTS_LAYOUT})


def start_slice_counts(
    spark: SparkSession,
    topic: Topic,
    forest: Forest,
    table: BatchTable,
    schedule: Schedule,
) -> StreamRun:
    """Start a stream that writes partial counts per time slice for each micro-batch.

    Counts are additive, so the query is stateless and never drops late messages.
    """
    table.require_checkpoint(spark, schedule.checkpoint)
    slice_start = period_start(
        period_no(col("broker_time"), SLICE_SECONDS), SLICE_SECONDS
    )
    scored_df = detection.validate_and_score(
        topic.stream(spark, schedule.checkpoint), forest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_df.groupBy("slice_start").agg(*detection.message_count_aggregates()),
            batch_id,
        )

    return StreamRun(
        scored_df.select(slice_start.alias("slice_start"), "reasons", "is_anomaly"),
        process_batch,
        schedule,
    )


def read_slices(spark: SparkSession, table: BatchTable) -> DataFrame:
    """Return the counts and anomaly rate for each time slice with at least one message."""
    sum_exprs = (F.sum(col_name).alias(col_name) for col_name in SLICE_COUNTS_LAYOUT)
    return detection.with_anomaly_rate(
        table.read(spark).groupBy("slice_start").agg(*sum_exprs)
    )
