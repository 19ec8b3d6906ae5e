"""Sessionize each vendor's alerts into bursts, so that a consumer raises one incident instead of many.

A session window would shuffle all of a vendor's alerts to one task. Instead, the stream pre-aggregates
them by vendor and 30-minute bucket. Alerts in the same bucket always belong to the same burst, so bursts
can be built from these summaries, whose count per vendor is bounded by the time range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag

from tripsieve.functions.times import period_no, seconds_between
from tripsieve.operators import detection
from tripsieve.operators.joins import null_safe_join
from tripsieve.schema import TRIP_SCHEMA, TRIP_KEY, Schema
from tripsieve.sources.batches import BatchTable, DailyTable
from tripsieve.sources.scratch import cached
from tripsieve.streaming.runs import StreamRun, Schedule

# A gap longer than this between consecutive pickups starts a new burst.
GAP_SECONDS = 1800

SUMMARY_LAYOUT: Schema = {
    "vendor_id": "string",
    "slot_no": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "alerts": "bigint",
    "worst_score": "double",
}

_ALERT_KEY = ("vendor_id", *TRIP_KEY)
_DAY_SECONDS = 86_400


def summary_table(path: str) -> BatchTable:
    return BatchTable(path, SUMMARY_LAYOUT)


def seen_alerts_table(checkpoint: str) -> DailyTable:
    """Return the table of alerts already counted, partitioned by pickup day."""
    return DailyTable(
        f"{checkpoint}/seen",
        {**{name: TRIP_SCHEMA[name] for name in _ALERT_KEY}, "day": "bigint"},
    )


def start_bursts(
    scored: DataFrame, summaries: BatchTable, schedule: Schedule
) -> StreamRun:
    """Start a stream that writes incremental alert summaries for each batch of scored trips.

    Each alert is counted once, however late or often it is redelivered. This needs no streaming state:
    each batch is deduplicated against ``seen_alerts_table``, reading only the days present in the batch.
    """
    summaries.require_checkpoint(scored.sparkSession, schedule.checkpoint)
    seen_alerts = seen_alerts_table(schedule.checkpoint)
    pickup_time = col("pickup_datetime")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(*_ALERT_KEY).agg(
            F.min("anomaly_score").alias("worst_score")
        )
        with cached(
            deduplicated.withColumn("day", period_no(pickup_time, _DAY_SECONDS))
        ) as alerts:
            days = [day for (day,) in alerts.select("day").distinct().collect()]
            prev_alerts = (
                seen_alerts.read_days(batch.sparkSession, days)
                .filter(col("batch_id") < batch_id)
                .drop("day")
            )
            joined = null_safe_join(alerts, prev_alerts, _ALERT_KEY, "left").withColumn(
                "is_new", isnull("batch_id")
            )
            increments = joined.withColumns(
                {
                    "slot_no": period_no(pickup_time, GAP_SECONDS),
                    "first_pickup": pickup_time,
                    "last_pickup": pickup_time,
                    "alerts": col("is_new").cast("bigint"),
                }
            )
            summaries.write(_merge_summaries(increments, "slot_no"), batch_id)
            seen_alerts.write(joined.filter("is_new"), batch_id)

    return StreamRun(
        detection.anomalies(scored).select(*_ALERT_KEY, "anomaly_score"),
        process_batch,
        schedule,
    )


def read_bursts(spark: SparkSession, summaries: BatchTable) -> DataFrame:
    """Merge the summaries written so far into one row per burst."""
    vendor_window = Window.partitionBy("vendor_id").orderBy("slot_no")
    gap = seconds_between(lag("last_pickup").over(vendor_window), col("first_pickup"))
    buckets = (
        _merge_summaries(summaries.read(spark), "slot_no")
        .withColumn("after_pause", gap > GAP_SECONDS)
        .withColumn("burst_no", count_if("after_pause").over(vendor_window))
    )
    return _merge_summaries(buckets, "burst_no").drop("burst_no")


def _merge_summaries(summaries: DataFrame, group_col: str) -> DataFrame:
    return summaries.groupBy("vendor_id", group_col).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("alerts").alias("alerts"),
        F.min("worst_score").alias("worst_score"),
    )
