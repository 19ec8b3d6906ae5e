"""Training experiments: in-sample scoring, refitting without anomalies, seed ensembles and grid search.

Each function takes a feature matrix with a unique ``row_id`` and scans it several times. Results
are built from materialised scores, so they no longer depend on the matrix.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    col,
    concat,
    create_map,
    desc_nulls_last,
    explode,
    lit,
    posexplode_outer,
    row_number,
)

from tripsieve.forest import scoring, training
from tripsieve.forest.model import DEFAULTS, Forest, ForestSettings
from tripsieve.modelling import evaluation, thresholds
from tripsieve.schema import FEATURES
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import stored, stored_briefly


def fit_and_flag(
    matrix: DataFrame, keep_cols: Sequence[str], settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Fit a forest on the matrix and flag the most anomalous fraction of rows, using one scoring pass.

    Returns ``keep_cols``, ``anomaly_score``, ``threshold`` and ``is_anomaly``.
    """
    row_count = matrix.count()
    forest = training.fit_forest(matrix, "row_id", settings, population=row_count)
    return _flag_top_anomalies(
        stored(_score_matrix(matrix, keep_cols, forest)), forest, row_count
    )


def refit_without_anomalies(
    matrix: DataFrame, num_fits: int = 4, settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Refit iteratively, excluding the rows flagged by the previous forest.

    Anomalies in the training data mask similar anomalies. Every forest scores all rows, so an
    excluded row can re-enter the training set.
    """
    df = matrix.select(
        "row_id", *FEATURES, array().cast("array<boolean>").alias("flags")
    )
    inliers, row_count = df, df.count()
    with ExitStack() as stack:
        for iteration in range(1, num_fits + 1):
            forest = training.fit_forest(
                inliers,
                "row_id",
                settings,
                population=row_count if iteration == 1 else None,
            )
            scores = _score_matrix(df, ["row_id", "flags", *FEATURES], forest)
            if iteration < num_fits:
                stored_scores = stack.enter_context(stored_briefly(scores))
            else:
                stored_scores = stored(scores.drop(*FEATURES))
            df = _flag_top_anomalies(stored_scores, forest, row_count)
            df = df.withColumn("flags", array_append("flags", col("is_anomaly")))
            inliers = df.filter("NOT is_anomaly")
    return df.selectExpr(
        "row_id",
        "flags[0] AS first_flag",
        "size(array_remove(flags, false)) AS rounds_flagged",
        "anomaly_score",
        "threshold",
        "is_anomaly",
    )


def count_seed_votes(
    matrix: DataFrame, num_seeds: int = 5, settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Fit forests with consecutive seeds, count how many flag each row, and classify by majority vote."""
    variants = [
        replace(settings, seed=settings.seed + offset) for offset in range(num_seeds)
    ]
    forests = training.fit_forests(matrix, "row_id", variants)
    scores = {forest.model_id: col(f"score_{forest.model_id}") for forest in forests}
    wide_df = stored(
        matrix.select(
            "row_id", *(scoring.score(f).alias(f"score_{f.model_id}") for f in forests)
        )
    )
    score_map = create_map(
        *(item for model_id, score in scores.items() for item in (lit(model_id), score))
    )
    model_thresholds = thresholds.compute_exact_thresholds(
        wide_df.select(explode(score_map).alias("model_id", "anomaly_score")), forests
    )
    votes = sum(
        (score < model_thresholds[model_id]).cast("int")
        for model_id, score in scores.items()
    )
    return wide_df.select(
        "row_id",
        votes.alias("votes"),
        array_min(array(*scores.values())).alias("min_score"),
        (sum(scores.values()) / num_seeds).alias("mean_score"),
        array_max(array(*scores.values())).alias("max_score"),
        (votes > num_seeds / 2).alias("is_anomaly"),
    )


def tune_hyperparameters(
    matrix: DataFrame,
    labels: DataFrame,
    tree_counts: Sequence[int] = (50, 100, 200),
    sample_sizes: Sequence[int] = (64, 256, 1024),
    settings: ForestSettings = DEFAULTS,
) -> DataFrame:
    """Run a grid search scored by ROC AUC on the labelled rows. Ties go to the cheapest configuration.

    Labels are not used for training. Trees are independent, so only one forest is fitted per sample
    size, and its first N trees are reused as the smaller forests.
    """
    variants = [
        replace(settings, n_trees=max(tree_counts), sample_size=size)
        for size in sample_sizes
    ]
    forests = training.fit_forests(matrix, "row_id", variants)
    scores = concat(
        *(scoring.partial_scores(forest, tree_counts) for forest in forests)
    )
    scored = (
        evaluation.join_labels(matrix, labels)
        .withColumn("scores", scores)
        .select("label", posexplode_outer("scores").alias("model_id", "anomaly_score"))
    )
    grid = [
        (model_id, n_trees, size)
        for model_id, (size, n_trees) in enumerate(product(sample_sizes, tree_counts))
    ]
    grid_df = create_small_dataframe(
        matrix.sparkSession,
        grid,
        {"model_id": "bigint", "n_trees": "int", "sample_size": "int"},
    )
    # An unpartitioned window is safe here: there is only one row per configuration.
    rank_window = Window.orderBy(desc_nulls_last("roc_auc"), "n_trees", "sample_size")
    return (
        evaluation.compute_ranking_metrics(scored, range(len(grid)))
        .join(grid_df, "model_id")
        .select("n_trees", "sample_size", "positives", "negatives", "roc_auc")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def _score_matrix(
    matrix: DataFrame, keep_cols: Sequence[str], forest: Forest
) -> DataFrame:
    return matrix.select(*keep_cols, scoring.score(forest).alias("anomaly_score"))


def _flag_top_anomalies(scores: DataFrame, forest: Forest, row_count: int) -> DataFrame:
    threshold = training.calibrate_threshold(forest, scores, row_count).threshold
    return scoring.flag_anomalies(
        scores.withColumn("threshold", lit(threshold)), threshold
    )
