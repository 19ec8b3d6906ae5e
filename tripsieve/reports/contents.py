"""Reports on lake contents: daily and batch totals, alert lines, ID collisions and samples for manual review."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from tripsieve.functions import draws
from tripsieve.functions.numbers import format_fixed_point
from tripsieve.functions.times import whole_minutes_between
from tripsieve.operators import detection
from tripsieve.schema import TRIP_KEY
from tripsieve.sources import splits

# Format string for alert lines.
ALERT_LINE_FORMAT = "Anomaly: trip_id=%s fare=$%s distance=%smi duration=%dmin score=%s"

# 2^16 registers give a standard error of 0.4%.
_SKETCH_BITS = 16


def pickup_day() -> Column:
    return col("pickup_datetime").cast("date").alias("pickup_day")


def daily_totals(lake_df: DataFrame) -> DataFrame:
    """Aggregate trips, anomalies, fares and tips by pickup day."""
    return lake_df.groupBy(pickup_day()).agg(
        *detection.trip_count_aggregates(),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
    )


def daily_report(lake_df: DataFrame) -> DataFrame:
    """Aggregate metrics by day and payment type, with subtotals and a grand total identified by ``grain``.

    Pre-aggregating at the finest grain keeps the cube from expanding individual trip rows.
    """
    preaggregated_df = lake_df.groupBy(pickup_day(), "payment_type").agg(
        *detection.trip_count_aggregates(),
        F.sum("fare_amount").alias("fare_sum"),
        expr("sum(IF(is_anomaly, fare_amount, 0)) AS flagged_fare_sum"),
        F.min("anomaly_score").alias("worst_score"),
    )
    report_df = preaggregated_df.cube("pickup_day", "payment_type").agg(
        lit(["day_payment", "day", "payment", "all"])[grouping_id().cast("int")].alias(
            "grain"
        ),
        F.sum("trips").alias("trips"),
        F.sum("anomalies").alias("anomalies"),
        (F.sum("anomalies") / F.sum("trips")).alias("anomaly_rate"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("flagged_fare_sum").alias("flagged_fare_sum"),
        F.min("worst_score").alias("worst_score"),
    )
    return report_df.select(
        "grain", *(name for name in report_df.columns if name != "grain")
    )


def batch_summary(lake_df: DataFrame) -> DataFrame:
    """Return each batch's counts and anomaly rate. ``repeated_rows`` reveals duplicate batch writes."""
    batch_counts_df = (
        lake_df.groupBy(*lake_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("batch_id")
        .agg(
            expr("sum(copies) AS total"),
            expr("sum(IF(is_anomaly, copies, 0)) AS anomalies"),
            expr("sum(copies - 1) AS repeated_rows"),
        )
    )
    return detection.with_anomaly_rate(batch_counts_df).selectExpr(
        "batch_id",
        "total",
        "anomalies",
        "total - anomalies AS normals",
        "rate_pct",
        "repeated_rows",
    )


@cache
def alert_line() -> Column:
    """Format a scored trip as a human-readable alert line."""
    return format_string(
        ALERT_LINE_FORMAT,
        "trip_id",
        format_fixed_point(col("fare_amount"), 2),
        format_fixed_point(col("trip_distance"), 1),
        whole_minutes_between(col("pickup_datetime"), col("dropoff_datetime")),
        format_fixed_point(col("anomaly_score"), 2),
    )


def find_id_collisions(lake_df: DataFrame) -> DataFrame:
    """Return the IDs shared by multiple distinct trips.

    Rows are pre-aggregated by (ID, pickup time) and (ID, vendor) to avoid data skew from
    placeholder IDs. Only the partial counts are then shuffled by ID.
    """
    partial_counts_df = lake_df.groupingSets(
        [TRIP_KEY, ("trip_id", "vendor_id")], *TRIP_KEY, "vendor_id"
    ).agg(*detection.trip_count_aggregates())
    return (
        partial_counts_df.groupBy("trip_id")
        .agg(
            expr("count(pickup_datetime) AS trips"),
            expr("sum(trips) FILTER (WHERE pickup_datetime IS NOT NULL) AS lake_rows"),
            expr("count(vendor_id) AS vendor_count"),
            expr(
                "count(pickup_datetime) FILTER (WHERE anomalies > 0) AS flagged_trips"
            ),
            expr("min(pickup_datetime) AS first_pickup"),
            expr("max(pickup_datetime) AS last_pickup"),
        )
        .filter("trips > 1")
    )


def estimate_distinct_trips(lake_df: DataFrame) -> DataFrame:
    """Estimate distinct trip and anomaly counts with HyperLogLog, per day and overall (null ``pickup_day``).

    Each trip belongs to exactly one day, so the daily estimates can be summed to get the overall estimate.
    """
    trip_hash = xxhash64(*TRIP_KEY)
    grouped_by_day = splits.coalesce_for_sketches(lake_df).groupBy(pickup_day())
    daily_sketches_df = grouped_by_day.agg(
        count("*").alias("lake_rows"),
        hll_sketch_agg(trip_hash, _SKETCH_BITS).alias("distinct_trips"),
        hll_sketch_agg(when(col("is_anomaly"), trip_hash), _SKETCH_BITS).alias(
            "distinct_anomalies"
        ),
    )
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so the estimate
    # uses only the registers, which are unaffected by duplicates and partitioning.
    estimate_cols = (
        F.sum(hll_sketch_estimate(hll_union(name, name))).alias(name)
        for name in ("distinct_trips", "distinct_anomalies")
    )
    return daily_sketches_df.rollup("pickup_day").agg(
        F.sum("lake_rows").alias("lake_rows"), *estimate_cols
    )


def daily_sample(
    lake_df: DataFrame, sample_size: int = 20, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` trips per pickup day and anomaly flag.

    ``weight`` is the number of trips each sampled row represents. Duplicates do not increase a trip's
    selection probability. Each task shuffles only its local top ``sample_size`` rows per stratum.
    """
    stratum_cols = ["pickup_day", "is_anomaly"]
    trips_df = (
        lake_df.groupBy(*TRIP_KEY)
        .agg(F.max("is_anomaly").alias("is_anomaly"))
        .select("*", pickup_day())
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        draws.uniform(seed, "daily sample", *TRIP_KEY), *TRIP_KEY
    )
    sampled_df = trips_df.withColumn("place", row_number().over(sample_window)).filter(
        col("place") <= sample_size
    )
    return sampled_df.join(
        trips_df.groupBy(*stratum_cols).agg(count("*").alias("stratum_trips")),
        stratum_cols,
    ).select(
        *stratum_cols,
        (col("place") - 1).alias("draw_no"),
        *TRIP_KEY,
        "stratum_trips",
        (col("stratum_trips") / least("stratum_trips", lit(sample_size))).alias(
            "weight"
        ),
    )
