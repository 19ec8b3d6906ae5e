"""Queries that monitor feed health and feature distributions."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.operators import features
from tripsieve.plans import inputs
from tripsieve.reports import distributions, feed, trimming, vendors
from tripsieve.sources.dataset import Dataset


def feed_quality_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid messages and mismatched message keys per vendor and day."""
    return feed.quality_by_vendor(Dataset(spark, data_dir).spread("trip_messages"))


def wire_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types sent by producers, including those dropped during decoding."""
    return feed.profile_json_keys(Dataset(spark, data_dir).spread("trip_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, longest idle time and load for each partition of the input topic."""
    return feed.audit_offsets(Dataset(spark, data_dir).table("trip_messages"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per vendor to help choose a watermark."""
    return feed.arrival_delays(inputs.load_valid_messages(spark, data_dir))


def trip_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's trips that pass validation but fail consistency checks."""
    return vendors.audit_consistency(inputs.load_valid_trips(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift in the live feed, using the trips table as the baseline."""
    return distributions.compute_feature_drift(
        inputs.load_trip_matrix(spark, data_dir),
        inputs.load_feed_matrix(spark, data_dir),
    )


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution separately for the lake's flagged and normal rows."""
    return distributions.profile_features(
        features.trip_matrix(inputs.scored_trips(spark, data_dir), "is_anomaly"),
        "is_anomaly",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each feature per vendor in a single scan."""
    return distributions.estimate_feature_quantiles(
        inputs.load_trip_matrix(spark, data_dir, "vendor_id"), "vendor_id"
    )


def trimmed_feature_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's normal range by iterative three-sigma clipping, as a simple baseline for the forest."""
    return trimming.compute_trimmed_limits(inputs.load_trip_matrix(spark, data_dir))
