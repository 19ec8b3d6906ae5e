from collections import Counter

import numpy as np
import pytest

from tests.builders import make_matrix_df, make_trip, make_trips_df
from tests.support import (
    collect_column,
    collect_by_key,
    collect_rows,
    run_reference_query,
    within_sampling_error,
)
from tripsieve.forest import scoring
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.imports import import_files
from tripsieve.jobs.train import TrainingSettings, train
from tripsieve.operators import injection, sampling
from tripsieve.plans import inputs
from tripsieve.plans.fitting import queries
from tripsieve.schema import FEATURES, TRIP_SCHEMA
from tripsieve.sources import exports
from tripsieve.sources.dataset import Dataset

# Expected (min, max) distance in miles, fare and duration in minutes for each anomaly label.
RANGES = {
    "high_fare_low_dist": ((0.1, 0.5), (200, 500), (5, 15)),
    "low_fare_high_dist": ((40, 80), (1, 5), (10, 20)),
    "long_duration": ((1, 3), (10, 25), (180, 360)),
}
AMOUNTS = {"trip_distance", "fare_amount", "tip_amount", "total_amount"}


@pytest.fixture(scope="module")
def valid(data_dir):
    return {
        row["row_id"]: row for row in run_reference_query(data_dir, "validate_trips")
    }


def changed_fields(row, original):
    return {name for name in TRIP_SCHEMA if row[name] != original[name]}


def assert_consistent(row, distance_range, fare_range, max_tip_ratio):
    assert distance_range[0] <= row["trip_distance"] <= distance_range[1]
    assert fare_range[0] <= row["fare_amount"] <= fare_range[1]
    assert 0 <= row["tip_amount"] <= row["fare_amount"] * max_tip_ratio + 0.005
    assert row["total_amount"] == round(row["fare_amount"] + row["tip_amount"], 2)
    assert all(row[name] == round(row[name], 2) for name in AMOUNTS)


def test_injects_consistent_anomaly_into_every_tenth_valid_trip(spark, data_dir, valid):
    rows = collect_by_key(queries.inject_anomalies(spark, data_dir), "row_id")
    assert rows.keys() == valid.keys()
    for index, (row_id, row) in enumerate(sorted(rows.items())):
        assert row["injected"] == (index % 10 == 0) == (row["label"] != "normal")
        assert changed_fields(row, valid[row_id]) <= (
            AMOUNTS | {"dropoff_datetime"} if row["injected"] else set()
        )
    for label, (distance_range, fare_range, duration_range) in RANGES.items():
        injected_rows = [row for row in rows.values() if row["label"] == label]
        assert within_sampling_error(len(injected_rows), len(rows) // 10, 1 / 3)
        for row in injected_rows:
            assert_consistent(row, distance_range, fare_range, 0.25)
        durations = {
            (row["dropoff_datetime"] - row["pickup_datetime"]).total_seconds() / 60
            for row in injected_rows
        }
        allowed_durations = set(range(duration_range[0], duration_range[1] + 1))
        assert (
            durations <= allowed_durations
            if label == "long_duration"
            else durations == allowed_durations
        )


def test_injects_fare_spikes_into_five_percent_of_trips(spark, data_dir, valid):
    rows = collect_by_key(queries.inject_fare_spikes(spark, data_dir), "row_id")
    assert rows.keys() == valid.keys()
    assert within_sampling_error(
        sum(row["injected"] for row in rows.values()), len(rows), 0.05
    )
    for row_id, row in rows.items():
        assert changed_fields(row, valid[row_id]) <= (
            AMOUNTS if row["injected"] else set()
        )
        if row["injected"]:
            assert_consistent(row, (0.1, 0.4), (200, 600), 0.30)


@pytest.mark.parametrize(
    "prepare",
    [injection.inject_every_nth, injection.inject_fare_spikes, sampling.training_set],
)
def test_random_draws_depend_on_seed_but_not_partitioning(spark, data_dir, prepare):
    trips_df = inputs.load_valid_trips(spark, data_dir)
    expected = collect_by_key(prepare(trips_df), "row_id")
    assert collect_by_key(prepare(trips_df.repartition(7)), "row_id") == expected
    assert collect_by_key(prepare(trips_df, seed=1), "row_id") != expected


def test_training_set_is_uniform_shuffled_sample(spark, data_dir):
    reference = {
        row["row_id"]: row for row in run_reference_query(data_dir, "trip_features")
    }
    rows = collect_by_key(queries.training_set(spark, data_dir), "row_id")
    assert sorted(row["draw_no"] for row in rows.values()) == list(range(5250))
    injected_rows = [row for row in rows.values() if row["label"] != "normal"]
    assert len(injected_rows) == 250
    assert within_sampling_error(
        sum(row["draw_no"] < 2625 for row in injected_rows), 250, 0.5
    )
    for row in injected_rows:
        *_, (min_minutes, max_minutes) = RANGES[row["label"]]
        assert min_minutes <= row["duration_seconds"] / 60 <= max_minutes
    assert (
        sum(
            all(row[name] == reference[row_id][name] for name in FEATURES)
            for row_id, row in rows.items()
        )
        == 5000
    )
    decile_counts = Counter(
        index * 10 // len(reference)
        for index, row_id in enumerate(sorted(reference))
        if row_id in rows
    )
    assert all(
        within_sampling_error(decile_counts[decile], 5250, 0.1) for decile in range(10)
    )


@pytest.mark.parametrize(("size", "planted"), [(0, 0), (20, 0), (43, 2)])
def test_training_set_uses_all_rows_of_small_table_and_preserves_anomaly_ratio(
    spark, size, planted
):
    labels = collect_column(
        sampling.training_set(make_trips_df(spark, [make_trip()] * size)), "label"
    )
    assert (len(labels), labels.count("normal")) == (size, size - planted)


def test_training_saves_working_model_and_sample(spark, data_dir, folder):
    train(
        Dataset(spark, data_dir).table("trips"),
        TrainingSettings(f"{folder}/model", f"{folder}/sample"),
    )
    test_df = make_matrix_df(
        spark, [[15, 3.5, 1200, 2, 3, 4.29, 0.75], [450, 0.2, 480, 2, 3, 2250, 56.25]]
    )
    predictions_df = scoring.classify(
        test_df, ModelStore(spark, f"{folder}/model").newest()
    )
    assert collect_column(predictions_df, "is_anomaly", "row_id") == [False, True]
    files = exports.read_array_files(spark, f"{folder}/sample")
    sample_df = import_files(files, f"{folder}/trips", f"{folder}/broken").select(
        *TRIP_SCHEMA
    )
    assert (
        sample_df.count(),
        sample_df.exceptAll(
            inputs.load_valid_trips(spark, data_dir).select(*TRIP_SCHEMA)
        ).count(),
    ) == (50, 5)


def test_trained_detector_ranks_injected_anomalies_first(spark, data_dir):
    rows = collect_rows(queries.train_detector(spark, data_dir))
    scores = np.array([row["anomaly_score"] for row in rows])
    is_injected = np.array([row["label"] != "normal" for row in rows])
    (threshold,) = {row["threshold"] for row in rows}
    assert threshold == pytest.approx(np.quantile(scores, 0.05), abs=1e-15)
    assert [row["is_anomaly"] for row in rows] == list(scores < threshold)
    assert (scores[is_injected, None] < scores[~is_injected]).mean() >= 0.9
