"""Streaming anomaly rates over one-hour sliding windows of pickup time, with a 15-minute slide.

Counts are additive, so each micro-batch writes partial aggregates per 15-minute step. The query
is stateless and has no watermark, so late trips are never dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence

from tripsieve.forest.model import Forest
from tripsieve.functions.times import period_no, period_start, seconds_between
from tripsieve.operators import detection
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, SCORED_TRIP_SCHEMA, Schema
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.scratch import cached
from tripsieve.sources.topics import Topic
from tripsieve.streaming.runs import StreamRun, Schedule

# Trips whose pickup time and broker time differ by more than this go to the untimely table.
TOLERANCE_SECONDS = 3600

STEP_SECONDS = 900
WINDOW_STEPS = 4

STEP_AGGREGATE_LAYOUT: Schema = {
    "step_no": "bigint",
    "payment_type": "string",
    "trips": "bigint",
    "anomalies": "bigint",
    "worst_score": "double",
}
OUT_OF_TOLERANCE_LAYOUT: Schema = {
    **PARTITION_OFFSET_SCHEMA,
    "broker_time": "timestamp_ntz",
    **SCORED_TRIP_SCHEMA,
}


@dataclass(frozen=True)
class WindowTables:
    shares: BatchTable
    untimely: BatchTable

    @classmethod
    def under(cls, base_path: str) -> "WindowTables":
        return cls(
            BatchTable(f"{base_path}/shares", STEP_AGGREGATE_LAYOUT),
            BatchTable(f"{base_path}/untimely", OUT_OF_TOLERANCE_LAYOUT),
        )

    def read(self, spark: SparkSession, since: str = "0001-01-01") -> DataFrame:
        """Return anomaly rates for windows ending after ``since``, skipping files that only cover earlier windows."""
        first_window_no = period_no(lit(since).cast("timestamp_ntz"), STEP_SECONDS) - (
            WINDOW_STEPS - 1
        )
        window_numbers = sequence(
            greatest(col("step_no") - (WINDOW_STEPS - 1), first_window_no), "step_no"
        )
        return (
            self.shares.read(spark)
            .filter(col("step_no") >= first_window_no)
            .withColumn("window_no", explode(window_numbers))
            .groupBy(
                period_start(col("window_no"), STEP_SECONDS).alias("window_start"),
                "payment_type",
            )
            .agg(
                expr("sum(trips) AS trips"),
                expr("sum(anomalies) AS anomalies"),
                expr("sum(anomalies) / sum(trips) AS anomaly_rate"),
                expr("min(worst_score) AS worst_score"),
            )
        )


def start_window_rates(
    spark: SparkSession,
    topic: Topic,
    forest: Forest,
    tables: WindowTables,
    schedule: Schedule,
) -> StreamRun:
    """Start a stream that writes partial aggregates of trips within tolerance and routes the rest to ``tables.untimely``."""
    for table in (tables.shares, tables.untimely):
        table.require_checkpoint(spark, schedule.checkpoint)
    pickup_time = col("pickup_datetime")
    is_within_tolerance = (
        F.abs(seconds_between(pickup_time, col("broker_time"))) <= TOLERANCE_SECONDS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as trips_df:
            grouped_trips = trips_df.filter(is_within_tolerance).groupBy(
                period_no(pickup_time, STEP_SECONDS).alias("step_no"), "payment_type"
            )
            tables.shares.write(
                grouped_trips.agg(
                    *detection.trip_count_aggregates(),
                    F.min("anomaly_score").alias("worst_score"),
                ),
                batch_id,
            )
            tables.untimely.write(trips_df.filter(~is_within_tolerance), batch_id)

    return StreamRun(
        detection.score_messages(topic.stream(spark, schedule.checkpoint), forest),
        process_batch,
        schedule,
    )
