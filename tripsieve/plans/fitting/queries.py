"""Queries that prepare training data and fit forests. All use the default settings and seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tripsieve.forest import scoring, training
from tripsieve.forest.estimator import IsolationForest
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.train import TrainingSettings, train
from tripsieve.modelling import experiments, patterns, segments
from tripsieve.operators import detection, injection, ordering, sampling
from tripsieve.plans import inputs
from tripsieve.schema import TRIP_SCHEMA
from tripsieve.sources.dataset import Dataset
from tripsieve.sources.scratch import create_scratch_directory, stored_briefly

# Labelled trips on or after this date are held out when training the pattern classifier.
HOLDOUT_FROM = "2025-04-01"


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips with a labelled anomaly injected into every tenth trip."""
    return injection.inject_every_nth(inputs.load_valid_trips(spark, data_dir)).select(
        "row_id", "injected", "label", *TRIP_SCHEMA
    )


def inject_fare_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips with a fare spike injected into about 5% of them."""
    return injection.inject_fare_spikes(
        inputs.load_valid_trips(spark, data_dir)
    ).select("row_id", "injected", *TRIP_SCHEMA)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled, labelled feature matrix that the training job samples from the trips."""
    return sampling.training_set(inputs.load_valid_trips(spark, data_dir))


def shuffle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's index in a reproducible random ordering of the whole trips table."""
    trips = Dataset(spark, data_dir).table("trips")
    return ordering.with_shuffled_index(
        trips.select("row_id", "trip_id"), "row_id", "shuffle_no"
    )


def forest_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that ``forest_fit`` samples to train each tree."""
    return training.tree_samples(
        inputs.load_vector_matrix(spark, data_dir), "vector_id"
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the ``feature_rows`` table and return its nodes and threshold."""
    forest = (
        IsolationForest(keyCol="vector_id")
        .fit(Dataset(spark, data_dir).table("feature_rows"))
        .forest
    )
    return spark.createDataFrame(forest.nodes).withColumn(
        "threshold", lit(forest.threshold)
    )


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, then reload the saved model and score the training rows."""
    scratch_dir = create_scratch_directory(spark, "train")
    settings = TrainingSettings(
        model_path=f"{scratch_dir}/model", sample_path=f"{scratch_dir}/sample"
    )
    matrix = train(Dataset(spark, data_dir).table("trips"), settings)
    forest = ModelStore(spark, settings.model_path).newest()
    return scoring.classify(matrix, forest).select(
        "draw_no",
        "row_id",
        "label",
        "anomaly_score",
        lit(forest.threshold).alias("threshold"),
        "is_anomaly",
    )


def anomaly_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the trips without injecting anomalies, and report the anomaly rate per payment type.

    The obvious anomalies (``extreme_trips``) serve as a sanity check on the forest.
    """
    matrix = inputs.load_trip_matrix(
        spark, data_dir, "payment_type", injection.is_obvious_anomaly().alias("extreme")
    )
    return (
        experiments.fit_and_flag(matrix, ["payment_type", "extreme"])
        .groupBy("payment_type")
        .agg(
            *detection.trip_count_aggregates(),
            expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
            expr("avg(anomaly_score) AS mean_score"),
            expr("count_if(extreme) AS extreme_trips"),
            expr("count_if(extreme AND is_anomaly) AS extreme_flagged"),
        )
    )


def refit_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's prediction after four fits, where each refit excludes the previous fit's anomalies."""
    return experiments.refit_without_anomalies(inputs.load_trip_matrix(spark, data_dir))


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of five forests with different seeds flag each trip."""
    with stored_briefly(inputs.load_trip_matrix(spark, data_dir)) as matrix:
        return experiments.count_seed_votes(matrix)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each of nine combinations of tree count and sample size ranks the labelled trips."""
    with stored_briefly(inputs.load_trip_matrix(spark, data_dir)) as matrix:
        return experiments.tune_hyperparameters(matrix, inputs.labels(spark, data_dir))


def vendor_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip with its vendor's forest, falling back to the shared forest for small vendors."""
    with stored_briefly(
        inputs.load_trip_matrix(spark, data_dir, "vendor_id")
    ) as matrix:
        return segments.fit_vendor_forests(
            matrix, create_scratch_directory(spark, "vendor-forests")
        )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by classifying each trip with a model fitted on the previous calendar month."""
    return segments.monthly_backtest(
        inputs.load_trip_matrix(spark, data_dir, inputs.pickup_month())
    )


def pattern_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's anomaly pattern with a classifier trained on labelled trips before ``HOLDOUT_FROM``."""
    labels = inputs.labels(spark, data_dir)
    matrix = inputs.load_trip_matrix(spark, data_dir, "pickup_datetime").join(
        labels, "row_id", "left"
    )
    is_before_holdout = col("pickup_datetime") < lit(HOLDOUT_FROM).cast("timestamp_ntz")
    split = (
        when(isnull("label"), "unlabelled")
        .when(is_before_holdout, "train")
        .otherwise("test")
    )
    predictions = patterns.predict_labels(
        matrix, isnotnull("label") & is_before_holdout
    )
    return predictions.select(
        "row_id", "label", split.alias("split_name"), "predicted_label"
    )
