"""Scoring and evaluation queries for the models in the data directory. "The model" refers to the latest one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripsieve.forest import scoring
from tripsieve.forest.estimator import IsolationForestModel
from tripsieve.forest.model import Forest
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.retrain import retrain
from tripsieve.modelling import evaluation, patterns, thresholds
from tripsieve.operators import detection, injection
from tripsieve.plans import inputs
from tripsieve.sources.dataset import Dataset
from tripsieve.sources.scratch import create_scratch_directory


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip with the model and return the result records."""
    forest = ModelStore(spark, data_dir).newest()
    return detection.to_result_records(
        detection.score_trips(inputs.load_valid_trips(spark, data_dir), forest),
        "row_id",
    )


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw feature vector. Predictions are null for vectors that are not ``usable``."""
    model = IsolationForestModel(ModelStore(spark, data_dir).newest())
    scored_df = model.transform(Dataset(spark, data_dir).table("feature_rows"))
    return scored_df.selectExpr(
        "vector_id",
        "anomaly_score IS NOT NULL AS usable",
        "anomaly_score",
        "is_anomaly",
    )


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's stored threshold with the exact threshold for the current trips."""
    return ModelStore(spark, data_dir).for_all(
        partial(thresholds.recalibration, inputs.load_trip_matrix(spark, data_dir))
    )


def approx_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th percentile of trip scores, per pickup month and overall."""
    features_df = inputs.load_trip_matrix(spark, data_dir, inputs.pickup_month())
    return thresholds.estimate_thresholds(
        features_df, ModelStore(spark, data_dir).newest(), "pickup_month"
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's true and false positives at six contamination settings."""
    forest = ModelStore(spark, data_dir).newest()
    return thresholds.contamination_sweep(
        inputs.load_trip_matrix(spark, data_dir), inputs.labels(spark, data_dir), forest
    )


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's recall per labelled pattern and its false positives on normal trips."""
    return ModelStore(spark, data_dir).for_all(
        partial(evaluation.recall_by_label, _load_labelled_matrix(spark, data_dir))
    )


def detector_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each model ranks labelled anomalies above normal trips, independent of its threshold."""

    def evaluate_ranking(forests: list[Forest]) -> DataFrame:
        scored_df = scoring.score_with_each(
            _load_labelled_matrix(spark, data_dir), forests, "label"
        )
        return evaluation.compute_ranking_metrics(
            scored_df, [forest.model_id for forest in forests]
        )

    return ModelStore(spark, data_dir).for_all(evaluate_ranking)


def injected_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's recall on injected synthetic anomalies. No labels are required."""
    injected_df = injection.inject_every_nth(inputs.load_valid_trips(spark, data_dir))
    return evaluation.compute_flag_rates(
        detection.score_trips(injected_df, ModelStore(spark, data_dir).newest())
    )


def cluster_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the trips flagged by the model into five clusters."""
    scored_df = scoring.classify(
        inputs.load_trip_matrix(spark, data_dir), ModelStore(spark, data_dir).newest()
    )
    return patterns.cluster(detection.anomalies(scored_df))


def retrain_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate model on the lake and compare it with the current model on the labelled trips.

    The better model is marked ``in_force``. The release uses a scratch model store, so the data directory is unchanged.
    """
    scratch_dir = create_scratch_directory(spark, "retrain")
    store = ModelStore(spark, f"{scratch_dir}/model")
    store.save(ModelStore(spark, data_dir).newest())
    return retrain(
        store,
        inputs.scored_trips(spark, data_dir),
        _load_labelled_matrix(spark, data_dir),
        f"{scratch_dir}/trial",
    )


def _load_labelled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_labels(
        inputs.load_trip_matrix(spark, data_dir), inputs.labels(spark, data_dir)
    )
