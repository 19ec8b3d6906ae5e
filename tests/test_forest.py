import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, expr

from tests.builders import (
    INF,
    OVERPRICED_FIELDS,
    make_matrix_df,
    make_node_table,
    make_trip,
    make_trips_df,
)
from tests.support import (
    collect_column,
    collect_by_key,
    physical_plan,
    collect_rows,
    within_sampling_error,
)
from tripsieve.forest import grouped, scoring, store, training
from tripsieve.forest.estimator import IsolationForest
from tripsieve.forest.growth import build_trees
from tripsieve.forest.leaves import LeafIndex
from tripsieve.forest.model import ForestSettings, ModelError
from tripsieve.forest.store import ModelStore
from tripsieve.operators import detection, validation
from tripsieve.operators.joins import Lookup
from tripsieve.schema import FEATURES
from tripsieve.sources.literals import create_small_dataframe

NORMAL_POINT = [15, 3.5, 1200, 2, 3, 15 / 3.5, 0.75]
OUTLIER_POINT = [450, 0.2, 480, 2, 3, 2250, 56.25]


def reference_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def group_nodes_by_tree(nodes) -> dict:
    trees = defaultdict(dict)
    for node in nodes.to_pylist():
        trees[node["tree_no"]][node["node_no"]] = node
    return trees


def find_leaf(tree: dict, point) -> dict:
    node = tree[1]
    while node["feature_no"] is not None and node["split_value"] is not None:
        node = tree[
            2 * node["node_no"] + (point[node["feature_no"]] > node["split_value"])
        ]
    return node


def reference_score(trees: dict, sample_size: int, point) -> float:
    leaves = [find_leaf(tree, point) for tree in trees.values()]
    mean_length = sum(
        leaf["node_depth"] + reference_path_length(leaf["node_size"]) for leaf in leaves
    ) / len(leaves)
    return -(2 ** (-mean_length / reference_path_length(sample_size)))


@pytest.fixture(scope="module")
def points():
    """Return 200 normal feature vectors followed by 10 high-fare outliers."""
    rng = np.random.default_rng(7)
    return np.vstack(
        [
            NORMAL_POINT * rng.normal(1, 0.3, (200, 7)),
            OUTLIER_POINT * rng.normal(1, 0.15, (10, 7)),
        ]
    )


@pytest.fixture(scope="module")
def fitted(spark, points):
    return training.fit(make_matrix_df(spark, points), "row_id")


def test_fixture_forest_matches_hand_calculated_scores(spark, forest):
    scored_df = detection.score_trips(
        make_trips_df(spark, [make_trip(), make_trip(**OVERPRICED_FIELDS)]), forest
    )
    normal, overpriced = collect_rows(detection.to_result_records(scored_df))
    assert (normal["anomaly_score"], normal["is_anomaly"]) == (
        pytest.approx(-0.3773, abs=1e-4),
        False,
    )
    assert (overpriced["anomaly_score"], overpriced["is_anomaly"]) == (
        pytest.approx(-0.6877, abs=1e-4),
        True,
    )
    assert (normal["trip_id"], normal["features"]) == (
        make_trip()["trip_id"],
        NORMAL_POINT,
    )
    assert abs(normal["processed_at"] - datetime.now(UTC)) < timedelta(minutes=5)


def test_score_equal_to_threshold_is_not_flagged(spark, forest):
    matrix_df = make_matrix_df(spark, [OUTLIER_POINT])
    (score,) = matrix_df.select(scoring.score(forest)).first()
    assert (
        scoring.classify(matrix_df, replace(forest, threshold=score)).first().is_anomaly
        is False
    )


@pytest.mark.parametrize(("trees", "size"), [(1, 2), (30, 256), (70, 1024)])
def test_leaf_index_matches_tree_traversal(trees, size):
    rng = np.random.default_rng(size)
    nodes = build_trees(rng.random((trees, size, 3)), 5, rng)
    boundary_points = [
        [split] * 3 for split in nodes["split_value"].drop_null().to_pylist()[:100]
    ]
    test_points = np.vstack(
        [rng.uniform(-0.2, 1.2, (300, 3)), boundary_points, [[-INF] * 3, [INF] * 3]]
    )
    index = LeafIndex(nodes.take(rng.permutation(len(nodes))), 3)
    nodes_by_tree = group_nodes_by_tree(nodes)
    expected_scores = [
        reference_score(nodes_by_tree, size, point) for point in test_points
    ]
    assert index.scores(test_points.T, size) == pytest.approx(
        expected_scores, abs=1e-12
    )
    expected_visits = Counter(
        (tree_no, find_leaf(tree, point)["node_no"])
        for tree_no, tree in nodes_by_tree.items()
        for point in test_points
    )
    visits = dict(
        zip(
            zip(index.leaves.tree_no, index.leaves.node_no), index.visits(test_points.T)
        )
    )
    assert +Counter(visits) == expected_visits


def test_leaf_index_ignores_unreachable_nodes():
    nodes = make_node_table(
        [
            *[
                (0, 1, 0, 9, 0, 5.0),
                (0, 2, 1, 6, 0, 7.0),
                (0, 4, 2, 5, None, None),
                (0, 5, 2, 1, None, None),
            ],
            *[
                (0, 3, 1, 3, 0, None),
                (0, 6, 2, 2, None, None),
                (0, 7, 2, 1, None, None),
                (4, 1, 0, 9, None, 1.0),
            ],
        ]
    )
    test_points = np.array([[5.0], [6.0], [8.0]])
    expected_scores = [
        reference_score(group_nodes_by_tree(nodes), 9, point) for point in test_points
    ]
    assert LeafIndex(nodes, 1).scores(test_points.T, 9) == pytest.approx(
        expected_scores, abs=1e-12
    )


def test_node_metadata_matches_sampled_rows(spark):
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.integers(0, 3, (900, 2)), np.ones(900), rng.choice([0, 1, INF], 900)]
    )
    matrix_df = make_matrix_df(spark, points, "abcd")
    settings = ForestSettings(n_trees=30, sample_size=40)
    row_ids_by_tree = defaultdict(list)
    for row in collect_rows(training.tree_samples(matrix_df, "row_id", settings)):
        row_ids_by_tree[row["tree_no"]].append(row["row_id"])

    def check_subtree(tree, node_no, rows):
        node = tree[node_no]
        assert (node["node_size"], node["node_depth"]) == (
            len(rows),
            node_no.bit_length() - 1,
        )
        if node["node_depth"] == 6 or (rows == rows[0]).all():
            assert (node["feature_no"], node["split_value"]) == (None, None)
            return 1
        is_left = rows[:, node["feature_no"]] <= node["split_value"]
        return (
            1
            + check_subtree(tree, 2 * node_no, rows[is_left])
            + check_subtree(tree, 2 * node_no + 1, rows[~is_left])
        )

    trees = group_nodes_by_tree(
        training.fit_forest(matrix_df, "row_id", settings, list("abcd")).nodes
    )
    assert sorted(trees) == list(range(30))
    for tree_no, tree in trees.items():
        assert len(set(row_ids_by_tree[tree_no])) == 40
        assert check_subtree(tree, 1, points[row_ids_by_tree[tree_no]]) == len(tree)


def test_tree_samples_are_uniform_and_independent_on_large_table(spark):
    n = 100_000
    sampled_ids = np.array(
        collect_column(training.tree_samples(spark.range(n), "id"), "id")
    )
    assert len(sampled_ids) == 100 * 256
    assert all(
        within_sampling_error(count, len(sampled_ids), 0.1)
        for count in np.bincount(sampled_ids * 10 // n)
    )
    assert within_sampling_error(len(set(sampled_ids)), n, 1 - (1 - 256 / n) ** 100)


def test_fit_depends_on_seed_but_not_partitioning(spark, points, fitted):
    refitted = training.fit(make_matrix_df(spark, points).repartition(5), "row_id")
    reseeded = training.fit_forest(
        make_matrix_df(spark, points), "row_id", ForestSettings(seed=43)
    )
    assert (group_nodes_by_tree(refitted.nodes), refitted.threshold) == (
        group_nodes_by_tree(fitted.nodes),
        fitted.threshold,
    )
    assert group_nodes_by_tree(reseeded.nodes) != group_nodes_by_tree(fitted.nodes)


def test_threshold_is_contamination_quantile_of_training_scores(points, fitted):
    trees = group_nodes_by_tree(fitted.nodes)
    assert fitted.sample_size == len(points)
    scores = [reference_score(trees, len(points), point) for point in points]
    assert fitted.threshold == pytest.approx(np.quantile(scores, 0.05), abs=1e-12)


@pytest.mark.parametrize("seed", [0, 42, -1])
def test_fitted_forest_separates_outlier_from_normal_trip(spark, points, seed):
    forest = training.fit(
        make_matrix_df(spark, points), "row_id", ForestSettings(seed=seed)
    )
    normal, outlier = collect_rows(
        scoring.classify(make_matrix_df(spark, [NORMAL_POINT, OUTLIER_POINT]), forest)
    )
    assert (normal["is_anomaly"], outlier["is_anomaly"]) == (False, True)
    assert -1 <= outlier["anomaly_score"] < -0.5 < normal["anomaly_score"] < 0


def test_identical_rows_produce_single_node_trees_and_no_anomalies(spark):
    matrix_df = make_matrix_df(spark, [NORMAL_POINT] * 5)
    forest = training.fit(matrix_df, "row_id")
    assert len(forest.nodes) == 100
    assert (
        collect_column(scoring.classify(matrix_df, forest), "is_anomaly") == [False] * 5
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_fit_requires_at_least_two_rows(spark, rows):
    with pytest.raises(ModelError, match="at least two"):
        training.fit(make_matrix_df(spark, [NORMAL_POINT] * rows), "row_id")


@pytest.mark.parametrize(
    "settings",
    [
        {"n_trees": 0},
        {"sample_size": 1},
        {"contamination": 0},
        {"contamination": 0.6},
        {"n_trees": 5000},
    ],
)
def test_rejects_invalid_or_oversized_settings(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)


def test_partial_scores_match_truncated_forests(spark, points, fitted):
    tree_counts = [1, 30, 500]
    forests = [
        replace(fitted, nodes=fitted.nodes.filter(pc.field("tree_no") < n_trees))
        for n_trees in tree_counts
    ]
    truncated_scores = array(*map(scoring.score, forests))
    rows = (
        make_matrix_df(spark, points)
        .select(scoring.partial_scores(fitted, tree_counts), truncated_scores)
        .collect()
    )
    assert all(actual == expected for actual, expected in rows)


def test_scoring_plan_has_single_udf_evaluation_and_no_shuffle(spark, data_dir, forest):
    trips_df = validation.filter_valid_trips(
        spark.read.parquet(f"{data_dir}/trips.parquet")
    )
    plan = physical_plan(detection.anomalies(detection.score_trips(trips_df, forest)))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_estimator_works_as_ml_pipeline_stage(spark, points, fitted):
    feature_arrays = [*points.tolist(), None, [1.0]]
    df = create_small_dataframe(
        spark,
        enumerate(feature_arrays),
        {"row_id": "bigint", "values": "array<double>"},
    )
    model = Pipeline(stages=[IsolationForest(featuresCol="values")]).fit(df)
    flags = collect_column(model.transform(df), "is_anomaly", "row_id")
    assert model.stages[0].forest.threshold == fitted.threshold
    assert (flags.count(True), flags[-2:]) == (11, [None, None])
    assert IsolationForest(featuresCol="values", numTrees=3).fit(df).forest.n_trees == 3


def test_saved_model_round_trips_and_overwrites_previous_model(
    spark, folder, fitted, forest
):
    model_store = ModelStore(spark, f"{folder}/new/model")
    model_store.save(replace(forest, model_id=9))
    model_store.save(fitted)
    (loaded,) = model_store.all()
    assert group_nodes_by_tree(loaded.nodes) == group_nodes_by_tree(fitted.nodes)
    assert (loaded.threshold, loaded.trained_at) == (
        fitted.threshold,
        fitted.trained_at,
    )
    assert tuple(loaded.feature_names) == FEATURES
    assert spark.read.parquet(f"{folder}/new/model/{store.NODES_TABLE}").count() == len(
        fitted.nodes
    )


def test_store_retains_releases_and_enforces_node_limit_on_load(
    spark, folder, fitted, forest, monkeypatch
):
    model_store = ModelStore(spark, folder)
    assert [model_store.release(fitted), model_store.release(forest)] == [1, 2]
    assert [version.n_trees for version in model_store.all()] == [100, 2]
    monkeypatch.setattr(store, "MAX_LOADED_NODES", 100)
    assert model_store.newest().model_id == 2
    with pytest.raises(ModelError, match="more than 100 nodes"):
        model_store.all()


@pytest.mark.parametrize(
    ("failing_write", "trees"), [(1, 2), (2, 2), (3, 100), (4, 100)]
)
def test_failed_save_leaves_complete_model(
    spark, folder, forest, fitted, monkeypatch, failing_write, trees
):
    model_store = ModelStore(spark, folder)
    write_counter = count(1)
    original_write = DataFrameWriter.parquet
    model_store.save(forest)

    def write_or_fail(writer, path, mode):
        if next(write_counter) == failing_write:
            original_write(spark.range(0).write, path, mode)
            raise OSError("made-up failure")
        original_write(writer, path, mode)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_or_fail)
    with pytest.raises(OSError, match="made-up"):
        model_store.save(fitted)
    assert model_store.newest().n_trees == trees
    model_store.save(replace(forest, threshold=-0.25))
    assert [version.threshold for version in model_store.all()] == [-0.25]


def test_missing_and_unfitted_models_raise_model_error(spark, folder, forest):
    model_store = ModelStore(spark, folder)
    for unfitted in (
        replace(forest, threshold=None),
        replace(forest, nodes=make_node_table([])),
    ):
        with pytest.raises(ModelError, match="not fitted"):
            model_store.save(unfitted)
    with pytest.raises(ModelError, match="no model"):
        model_store.newest()


@pytest.mark.parametrize("broadcast_nodes", [0, 100_000])
def test_grouped_fit_matches_fitting_each_group_separately(
    spark, points, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(grouped, "BROADCAST_NODES", broadcast_nodes)
    monkeypatch.setattr(grouped, "SHARD_ROWS", 1)
    settings = ForestSettings(n_trees=30, sample_size=32)
    fleet = expr(
        "CASE WHEN row_id < 150 THEN 'hot' WHEN row_id < 209 THEN '' ELSE 'lone' END"
    )
    matrix_df = make_matrix_df(spark, points).withColumn("fleet", fleet)
    group_sizes = Lookup(
        grouped.count_rows_by_group(matrix_df, "fleet").filter("population > 1"),
        ["fleet"],
    )
    forests = grouped.fit_by_group(matrix_df, "row_id", "fleet", group_sizes, settings)
    scores = collect_by_key(forests.score(matrix_df, "row_id"), "row_id")
    assert len(scores) == 209
    for name in ("hot", ""):
        group_df = matrix_df.filter(col("fleet") == name)
        expected = group_df.select(
            "row_id", scoring.score(training.fit_forest(group_df, "row_id", settings))
        ).collect()
        assert all(
            scores[row_id]["anomaly_score"] == score for row_id, score in expected
        )
