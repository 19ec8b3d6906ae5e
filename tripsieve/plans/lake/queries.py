"""Queries that populate, maintain and report on the lake of scored trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tripsieve.forest.store import ModelStore
from tripsieve.jobs import rewrite
from tripsieve.jobs.backfill import Backfill
from tripsieve.operators import detection
from tripsieve.plans.inputs import scored_trips
from tripsieve.reports import contents, places, vendors
from tripsieve.schema import TRIP_SCHEMA, TRIP_KEY, PREDICTION_SCHEMA
from tripsieve.sources import lake
from tripsieve.sources.dataset import SCORED_TRIPS_TABLE_SCHEMA, Dataset
from tripsieve.sources.lake import VersionedLake
from tripsieve.sources.scratch import create_scratch_directory


def backfill_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trips in two runs, the first stopping after one month, and summarise the resulting lake."""
    trips_df = Dataset(spark, data_dir).table("trips")
    forest = ModelStore(spark, data_dir).newest()
    backfill = Backfill(spark, create_scratch_directory(spark, "backfill"))
    backfill.run(trips_df, forest, max_months=1)
    backfill.run(trips_df, forest)
    agg_exprs = (
        *detection.trip_count_aggregates(),
        avg("anomaly_score").alias("mean_score"),
    )
    return backfill.read().groupBy("pickup_month", "payment_type").agg(*agg_exprs)


def scan_lake_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored trips to a partitioned lake and compute daily card totals using partition pruning."""
    path = f"{create_scratch_directory(spark, 'lake')}/lake"
    lake.append(scored_trips(spark, data_dir), path)
    return contents.daily_totals(
        lake.read(spark, path, SCORED_TRIPS_TABLE_SCHEMA, payment_type="card")
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake to one row per trip and return the new version."""
    return rewrite.compact(
        VersionedLake(create_scratch_directory(spark, "lake")),
        scored_trips(spark, data_dir),
    )


def upsert_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake, upsert the topic's messages and return the merged version."""
    scratch_dir = create_scratch_directory(spark, "merge")
    target = VersionedLake(f"{scratch_dir}/lake")
    rewrite.compact(target, scored_trips(spark, data_dir))
    messages_df = Dataset(spark, data_dir).spread("trip_messages")
    merged_df = rewrite.upsert_messages(
        target,
        messages_df,
        ModelStore(spark, data_dir).newest(),
        f"{scratch_dir}/rejects",
    )
    return merged_df.select(*TRIP_SCHEMA, *PREDICTION_SCHEMA, "merge_action")


def rescore_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the lake with the latest model and return each row's old and new predictions."""
    scored_df = Dataset(spark, data_dir).spread("scored_trips")
    forest = ModelStore(spark, data_dir).newest()
    prediction_cols = (
        "old_score",
        "old_flag",
        "anomaly_score",
        "is_anomaly",
        "flag_change",
    )
    rescored_df = rewrite.rescore(
        VersionedLake(create_scratch_directory(spark, "lake")), scored_df, forest
    )
    return rescored_df.select(
        *TRIP_KEY, "batch_id", "duration_seconds", *prediction_cols
    )


def trip_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs shared by multiple distinct trips."""
    return contents.find_id_collisions(scored_trips(spark, data_dir))


def lake_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each micro-batch's counts and anomaly rate from the lake."""
    return contents.batch_summary(scored_trips(spark, data_dir))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable alert line for each flagged row."""
    anomalies_df = detection.anomalies(scored_trips(spark, data_dir))
    return anomalies_df.select(
        "trip_id", "batch_id", contents.alert_line().alias("alert_line")
    )


def daily_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, anomalies and fares by day and payment type, with subtotals."""
    return contents.daily_report(scored_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the lake's trips and anomalies, per day and overall."""
    return contents.estimate_distinct_trips(scored_trips(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 flagged and 20 unflagged trips per day for manual review, with sampling weights."""
    return contents.daily_sample(scored_trips(spark, data_dir))


def vendor_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by their flagged trips."""
    return vendors.rank_vendors(scored_trips(spark, data_dir))


def top_anomalies_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten most anomalous flagged trips."""
    return vendors.get_top_anomalies(scored_trips(spark, data_dir))


def vendor_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per vendor, flagging days with over twice the preceding week's anomaly rate."""
    return vendors.detect_rate_spikes(scored_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup hotspots of flagged trips."""
    return places.find_hotspots(scored_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that are more than double or less than half the typical fare for their route."""
    return places.find_route_fare_outliers(scored_trips(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged trips into incidents by proximity of pickup location and time."""
    return places.group_into_incidents(scored_trips(spark, data_dir))
