"""Shared helpers that load query inputs from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tripsieve.functions.times import month_start
from tripsieve.operators import features, validation, wire
from tripsieve.sources.dataset import Dataset


def load_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.filter_valid_trips(Dataset(spark, data_dir).table("trips"))


def load_trip_matrix(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Load the feature matrix of the valid trips, with ``row_id`` and ``extra_cols``."""
    return features.trip_matrix(
        load_valid_trips(spark, data_dir), "row_id", *extra_cols
    )


def load_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return wire.parse_valid_messages(Dataset(spark, data_dir).spread("trip_messages"))


def load_feed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature matrix of the valid messages."""
    return features.trip_matrix(load_valid_messages(spark, data_dir))


def load_vector_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature matrix of the usable rows in ``feature_rows``, with ``vector_id``."""
    return features.vector_matrix(
        Dataset(spark, data_dir).table("feature_rows"), "vector_id"
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("trip_labels")


def scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("scored_trips")


def pickup_month() -> Column:
    return month_start(col("pickup_datetime")).alias("pickup_month")
