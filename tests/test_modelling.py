"""Invariant checks for queries whose exact output depends on random sampling."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.builders import make_matrix_df
from tests.support import (
    assert_same_rows,
    collect_column,
    query_duckdb,
    collect_by_key,
    collect_rows,
    run_reference_query,
)
from tripsieve.forest import scoring, training
from tripsieve.forest.model import ForestSettings
from tripsieve.modelling import evaluation, patterns, segments
from tripsieve.plans import inputs
from tripsieve.plans.fitting import queries as fitting
from tripsieve.plans.models import queries as models


@pytest.fixture(scope="module")
def trips(data_dir):
    """Load valid trips from DuckDB with their labels and the stored model's predictions, indexed by row_id."""
    tables = [
        run_reference_query(data_dir, "validate_trips"),
        run_reference_query(data_dir, "trip_verdicts"),
    ]
    valid, predictions = (pd.DataFrame(rows).set_index("row_id") for rows in tables)
    labels = query_duckdb(data_dir, "FROM trip_labels").to_pandas().set_index("row_id")
    return (
        valid.join(predictions)
        .join(labels)
        .sort_index()
        .assign(
            blatant=(valid.fare_amount >= 200) & (valid.trip_distance <= 0.5),
            month=valid.pickup_datetime.dt.date.map(lambda day: day.replace(day=1)),
        )
    )


def to_indexed_pandas(df, index="row_id"):
    return (
        pd.DataFrame(collect_rows(df))
        .set_index(index, verify_integrity=True)
        .sort_index()
    )


def pairwise_auc(scores, is_positive):
    differences = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (differences < 0).mean() + (differences == 0).mean() / 2


def test_scored_trips_match_sql_tree_traversal(spark, data_dir):
    scored_df = models.score_trips(spark, data_dir).drop("trip_id", "processed_at")
    assert_same_rows(
        collect_rows(scored_df), run_reference_query(data_dir, "trip_verdicts")
    )


def test_fitted_forest_flags_five_percent_and_most_extreme_trips(
    spark, data_dir, trips
):
    report = to_indexed_pandas(
        fitting.anomaly_rate_by_payment(spark, data_dir), "payment_type"
    )
    assert report.trips.to_dict() == Counter(trips.payment_type)
    assert abs(report.anomalies.sum() - 0.05 * len(trips)) <= 1
    assert report.extreme_trips.sum() == trips.blatant.sum() >= 50
    assert report.extreme_flagged.sum() >= 0.9 * trips.blatant.sum()


def test_refit_starts_from_baseline_and_still_flags_extreme_trips(
    spark, data_dir, trips
):
    result = to_indexed_pandas(fitting.refit_without_anomalies(spark, data_dir))
    matrix_df = inputs.load_trip_matrix(spark, data_dir)
    baseline = to_indexed_pandas(
        scoring.classify(matrix_df, training.fit(matrix_df, "row_id"))
    )
    assert result.first_flag.equals(baseline.is_anomaly)
    assert result.threshold.unique() == pytest.approx(
        [result.anomaly_score.quantile(0.05)]
    )
    assert result.is_anomaly.equals(result.anomaly_score < result.threshold)
    assert abs(result.rounds_flagged.sum() - 4 * 0.05 * len(trips)) <= 4
    assert result.is_anomaly[trips.blatant].mean() >= 0.9
    assert not result.is_anomaly.equals(result.first_flag)


def test_predictions_mostly_agree_across_five_seeds(spark, data_dir, trips):
    result = to_indexed_pandas(fitting.forest_seed_stability(spark, data_dir))
    assert result.index.equals(trips.index)
    assert abs(result.votes.sum() - 0.25 * len(trips)) <= 5
    assert result.eval("-1 <= min_score < mean_score < max_score < 0").all()
    assert result.is_anomaly.equals(result.votes >= 3)
    assert (result.votes == 5).sum() >= (result.votes > 0).sum() / 2


def test_tuning_reports_auc_per_hyperparameter_combination(spark, data_dir, trips):
    result = to_indexed_pandas(
        fitting.tune_forest(spark, data_dir), ["n_trees", "sample_size"]
    )
    assert len(result) == 9
    assert result.roc_auc.min() >= 0.85
    assert list(result.index[result.is_best]) == [result.roc_auc.idxmax()]
    matrix_df = inputs.load_trip_matrix(spark, data_dir)
    labels = trips.label.dropna()
    reference_forest = training.fit_forest(
        matrix_df, "row_id", ForestSettings(n_trees=50, sample_size=64)
    )
    scores = to_indexed_pandas(
        matrix_df.withColumn("score", scoring.score(reference_forest))
    ).score[labels.index]
    assert result.roc_auc[50, 64] == pytest.approx(
        pairwise_auc(scores, labels != "normal")
    )


def test_fits_forest_per_vendor_with_global_fallback_for_small_vendors(
    spark, data_dir, trips, folder
):
    matrix_df = inputs.load_trip_matrix(spark, data_dir, "vendor_id")
    result = to_indexed_pandas(segments.fit_vendor_forests(matrix_df, folder))
    assert result.own_model.equals(
        trips.vendor_id.map(trips.vendor_id.value_counts()) >= 256
    )
    saved_thresholds = collect_by_key(
        spark.read.parquet(f"{folder}/thresholds"), "forest_vendor"
    )
    for vendor, rows in result[result.own_model].groupby("vendor_id"):
        assert set(rows.threshold) == {saved_thresholds[vendor]["threshold"]}
        assert saved_thresholds[vendor]["threshold"] == pytest.approx(
            rows.anomaly_score.quantile(0.05)
        )
    assert set(result.threshold[~result.own_model]) == {
        training.fit(matrix_df, "row_id").threshold
    }
    root_vendors = collect_column(
        spark.read.parquet(f"{folder}/nodes").where("node_no = 1"), "forest_vendor"
    )
    assert Counter(root_vendors) == dict.fromkeys(saved_thresholds, 100)
    assert to_indexed_pandas(segments.score_by_vendor(matrix_df, folder)).equals(result)
    assert result.is_anomaly[trips.blatant].mean() >= 0.8


def test_backtest_scores_each_month_with_previous_month_model(spark, data_dir, trips):
    result = to_indexed_pandas(fitting.monthly_retrain_backtest(spark, data_dir))
    monthly_counts = trips.month.value_counts().sort_index()
    assert result.index.equals(trips.index[trips.month > monthly_counts.index[0]])
    assert list(result.groupby("pickup_month").training_trips.first()) == list(
        monthly_counts[:-1]
    )
    matrix_df = inputs.load_trip_matrix(spark, data_dir, inputs.pickup_month())
    train_df, test_df = (
        matrix_df.where(col("pickup_month") == month)
        for month in monthly_counts.index[:2]
    )
    expected = to_indexed_pandas(
        scoring.classify(test_df, training.fit(train_df, "row_id"))
    )[["anomaly_score", "is_anomaly"]]
    assert result.loc[expected.index, expected.columns].equals(expected)
    assert result.is_anomaly[trips.blatant].mean() >= 0.8


def test_backtest_skips_month_when_previous_month_has_fewer_than_two_trips(spark):
    months = lit(
        ["2024-12-01"] * 2 + ["2025-01-01"] + ["2025-02-01"] * 2 + ["2025-04-01"]
    ).cast("array<date>")
    matrix_df = make_matrix_df(spark, np.arange(42).reshape(6, 7)).withColumn(
        "pickup_month", months[expr("int(row_id)")]
    )
    assert [
        (row["row_id"], row["training_trips"])
        for row in collect_rows(segments.monthly_backtest(matrix_df))
    ] == [(2, 2)]
    assert segments.monthly_backtest(matrix_df.where("row_id < 2")).collect() == []


def test_approx_thresholds_are_within_rank_error(spark, data_dir, trips):
    estimates = collect_by_key(models.approx_threshold(spark, data_dir), "pickup_month")
    assert set(estimates) == {None, *trips.month}
    for month, row in estimates.items():
        scores = (
            trips.anomaly_score
            if month is None
            else trips.anomaly_score[trips.month == month]
        )
        assert row["trips"] == len(scores)
        assert (scores < row["threshold"] - 1e-11).sum() <= 0.051 * len(scores) + 1
        assert (scores <= row["threshold"] + 1e-11).sum() >= 0.049 * len(scores) - 1


def test_injected_recall_preserves_scores_of_unmodified_trips(spark, data_dir, trips):
    report = to_indexed_pandas(models.injected_recall(spark, data_dir), "label")
    unmodified = trips.drop(trips.index[::10])
    expected = [
        len(unmodified),
        unmodified.is_anomaly.sum(),
        unmodified.is_anomaly.mean(),
        unmodified.anomaly_score.mean(),
    ]
    assert list(report.loc["normal"]) == pytest.approx(expected)
    assert (len(report), report.trips.sum()) == (4, len(trips))
    assert report.flagged_share["high_fare_low_dist"] > 0.9


def test_clusters_are_compact_converged_and_numbered_by_size(spark, data_dir, trips):
    result = to_indexed_pandas(models.cluster_anomalies(spark, data_dir))
    anomalies = trips[trips.is_anomaly]
    assert result.index.equals(anomalies.index)
    features = np.stack(anomalies.features)
    points = np.sign(features) * np.log1p(abs(features))
    cluster_no = result.cluster_no.to_numpy()
    centroids = np.stack([points[cluster_no == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), cluster_no]
    )
    assert (distances.argmin(axis=1) == cluster_no).mean() >= 0.99
    assert (result.centre_distance**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    sizes = np.bincount(cluster_no)
    assert list(sizes) == sorted(sizes, reverse=True)
    assert list(result.cluster_size) == list(sizes[cluster_no])


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    points = [[10.0 ** (i**3)] * 7 for i in range(distinct)] * 2
    assignments = collect_column(
        patterns.cluster(make_matrix_df(spark, points)), "cluster_no", "row_id"
    )
    assert set(assignments) == set(range(min(distinct, 5)))
    assert assignments[:distinct] == assignments[distinct:]


def test_pattern_classifier_predicts_held_out_labels(spark, data_dir, trips):
    result = to_indexed_pandas(fitting.pattern_classifier(spark, data_dir))
    assert result.index.equals(trips.index)
    assert (result.split_name == "train").equals(
        trips.label.notna() & (trips.pickup_datetime < "2025-04-01")
    )
    held_out = result[result.split_name == "test"]
    is_correct = held_out.label == held_out.predicted_label
    assert len(held_out) >= 300
    assert is_correct.mean() >= 0.93
    assert is_correct[held_out.label != "normal"].mean() >= 0.6


def test_training_is_independent_of_partitioning_and_held_out_labels(spark):
    points = np.random.default_rng(0).random((400, 7))
    matrix_df = make_matrix_df(spark, points).withColumn(
        "label", expr("IF(fare_amount + tip_amount > 1, 'a', '')")
    )
    is_train = col("row_id") < 300
    relabelled_df = matrix_df.withColumn(
        "label", when(is_train, col("label")).otherwise("z")
    ).repartition(5)
    predictions = [
        collect_column(
            patterns.predict_labels(df, is_train), "predicted_label", "row_id"
        )
        for df in (matrix_df, relabelled_df)
    ]
    assert predictions[0] == predictions[1]
    assert_same_rows(
        collect_rows(patterns.cluster(matrix_df)),
        collect_rows(patterns.cluster(relabelled_df)),
    )
    assert set(
        collect_column(
            patterns.predict_labels(matrix_df, lit(False)), "predicted_label"
        )
    ) == {None}
    assert set(
        collect_column(
            patterns.predict_labels(matrix_df, col("label") == "a"), "predicted_label"
        )
    ) == {"a"}


def test_ranking_metrics_count_ties_as_half_and_are_null_for_single_class(
    spark, forest
):
    points = [[450] * 7] * 3 + [[1] * 7] * 3
    labels = lit(["odd", "odd", "normal", "Normal", "normal", "normal"])[
        expr("int(row_id)")
    ]
    scored_df = scoring.score_with_each(
        make_matrix_df(spark, points), [forest], "row_id", labels.alias("label")
    )
    assert list(
        evaluation.compute_ranking_metrics(scored_df, [1]).first()
    ) == pytest.approx([1, 3, 3, 6 / 9, 11 / 18])
    assert list(
        evaluation.compute_ranking_metrics(scored_df.where("row_id < 2"), [1]).first()
    ) == [1, 2, 0, None, None]
