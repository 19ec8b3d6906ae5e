"""Per-vendor reports. Vendor IDs are matched exactly, and null is treated as a separate vendor."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    try_divide,
    unix_date,
    zeroifnull,
)

from tripsieve.functions.places import in_service_area
from tripsieve.operators import detection
from tripsieve.reports.contents import pickup_day
from tripsieve.schema import TRIP_KEY


def rank_vendors(lake_df: DataFrame) -> DataFrame:
    """Rank vendors by deduplicated anomaly count. ``lift`` is the vendor's anomaly rate divided by the overall rate.

    Ranks are computed over the distinct anomaly counts. These sum to at most the total number of
    anomalies n, so the window has at most sqrt(2n) + 1 rows regardless of the number of vendors.
    """
    vendor_counts_df = (
        lake_df.groupBy("vendor_id", *TRIP_KEY)
        .agg(F.max("is_anomaly").alias("is_anomaly"))
        .groupBy("vendor_id")
        .agg(*detection.trip_count_aggregates())
    )
    rank_window = Window.orderBy(desc("anomalies"))
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = (
        vendor_counts_df.groupBy("anomalies")
        .agg(count("*").alias("vendors"), F.sum("trips").alias("trips"))
        .select(
            "anomalies",
            (zeroifnull(F.sum("vendors").over(preceding_window)) + 1).alias(
                "vendor_rank"
            ),
            (
                expr("sum(anomalies * vendors)").over(unbounded_window)
                / F.sum("trips").over(unbounded_window)
            ).alias("overall_rate"),
        )
    )
    return vendor_counts_df.join(broadcast(ranks_df), "anomalies").selectExpr(
        "vendor_id",
        "trips",
        "anomalies",
        "anomalies / trips AS anomaly_rate",
        "try_divide(anomalies / trips, overall_rate) AS lift",
        "vendor_rank",
    )


def get_top_anomalies(lake_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each vendor's ``top_n`` lowest-scoring anomalies, deduplicated and ranked in ``queue_no``.

    Spark also applies the limit before the shuffle, so a high-volume vendor does not cause task skew.
    """
    score_window = Window.partitionBy("vendor_id").orderBy(
        "anomaly_score", "pickup_datetime", "trip_id"
    )
    return (
        detection.anomalies(lake_df)
        .groupBy("vendor_id", *TRIP_KEY)
        .agg(
            F.min("anomaly_score").alias("anomaly_score"),
            F.max("fare_amount").alias("fare_amount"),
        )
        .withColumn("queue_no", row_number().over(score_window))
        .filter(col("queue_no") <= top_n)
        .select("vendor_id", "queue_no", *TRIP_KEY, "anomaly_score", "fare_amount")
    )


def detect_rate_spikes(
    lake_df: DataFrame, lookback_days: int = 7, factor: int = 2, min_anomalies: int = 3
) -> DataFrame:
    """Flag daily anomaly rates above ``factor`` times the vendor's rate over the previous ``lookback_days`` calendar days."""
    lookback_window = (
        Window.partitionBy("vendor_id")
        .orderBy(unix_date("pickup_day"))
        .rangeBetween(-lookback_days, -1)
    )
    # Cross-multiply as decimals to compare the two rates exactly.
    scaled_current_rate = col("anomalies").cast("decimal(18,0)") * col("prior_trips")
    scaled_prior_rate = col("prior_anomalies").cast("decimal(18,0)") * col("trips")
    return (
        lake_df.groupBy("vendor_id", pickup_day())
        .agg(*detection.trip_count_aggregates())
        .withColumns(
            {
                f"prior_{name}": zeroifnull(F.sum(name).over(lookback_window))
                for name in ("trips", "anomalies")
            }
        )
        .withColumn("prior_rate", try_divide("prior_anomalies", "prior_trips"))
        .withColumn(
            "is_spike",
            (col("anomalies") >= min_anomalies)
            & (scaled_current_rate > scaled_prior_rate * factor),
        )
    )


def audit_consistency(trips: DataFrame) -> DataFrame:
    """Count valid trips that fail each consistency check, per vendor. A trip can fail more than one check."""
    issue_conditions = {
        "total_mismatch": expr(
            "abs(total_amount - (fare_amount + tip_amount)) > 0.015D"
        ),
        "bad_duration": expr("dropoff_datetime <= pickup_datetime"),
        "negative_fare": expr("fare_amount < 0"),
        "zero_distance": expr("trip_distance = 0"),
        "outside_area": ~(in_service_area("pickup") & in_service_area("dropoff")),
    }
    return trips.groupBy("vendor_id").agg(
        count("*").alias("trips"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
        count_if(reduce(or_, issue_conditions.values())).alias("any_issue"),
    )
