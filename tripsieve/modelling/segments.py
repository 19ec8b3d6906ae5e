"""Fit and apply a separate forest for each data segment: per vendor or per month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
)

from tripsieve.forest import scoring, training
from tripsieve.forest.grouped import GroupForests, count_rows_by_group, fit_by_group
from tripsieve.forest.model import DEFAULTS, ForestSettings
from tripsieve.operators.joins import Lookup
from tripsieve.operators.quantiles import quantiles
from tripsieve.schema import FEATURES, NODE_SCHEMA
from tripsieve.sources.scratch import stored


def fit_vendor_forests(
    matrix: DataFrame, model_dir: str, settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Fit a forest per vendor, score that vendor's trips with it, and save all forests to a new ``model_dir``.

    Vendors with fewer trips than the per-tree sample size fall back to a shared forest fitted and
    calibrated on all trips. Its ``forest_vendor`` is null in the saved ``nodes`` and ``thresholds``.
    """
    shared_forest = training.fit_forest(matrix, "row_id", settings)
    vendor_counts = count_rows_by_group(matrix, "vendor_id")
    eligible_vendors = Lookup(
        vendor_counts.filter(col("population") >= settings.sample_size), ["vendor_id"]
    )
    vendor_forests = fit_by_group(
        matrix, "row_id", "vendor_id", eligible_vendors, settings
    )

    vendor_scores = vendor_forests.score(matrix, "row_id").withColumn(
        "forest_vendor", col("vendor_id")
    )
    shared_scores = matrix.select(
        "vendor_id", "row_id", scoring.score(shared_forest).alias("anomaly_score")
    )
    scores = stored(vendor_scores.unionByName(shared_scores, allowMissingColumns=True))
    threshold_lookup = _build_threshold_lookup(scores, "forest_vendor", settings)

    vendor_forests.nodes.withColumnRenamed("vendor_id", "forest_vendor").unionByName(
        matrix.sparkSession.createDataFrame(shared_forest.nodes),
        allowMissingColumns=True,
    ).write.parquet(f"{model_dir}/nodes")
    threshold_lookup.table.select(
        "forest_vendor",
        col("n").alias("training_trips"),
        lit(settings.n_trees).alias("n_trees"),
        least("n", lit(settings.sample_size)).cast("int").alias("sample_size"),
        "threshold",
    ).write.parquet(f"{model_dir}/thresholds")

    selected_scores = eligible_vendors.attach(scores, "left").filter(
        "isnull(forest_vendor) = isnull(population)"
    )
    return _flag_vendor_scores(threshold_lookup.attach(selected_scores))


def score_by_vendor(matrix: DataFrame, model_dir: str) -> DataFrame:
    """Score new trips with the forests saved by ``fit_vendor_forests``. Unknown vendors use the shared forest."""
    nodes, thresholds = (
        matrix.sparkSession.read.parquet(f"{model_dir}/{name}")
        for name in ("nodes", "thresholds")
    )
    # Build a non-null join key, since the shared forest has a null vendor.
    forest_key = coalesce(concat(lit("vendor "), "forest_vendor"), lit("shared")).alias(
        "forest"
    )
    vendor_lookup = Lookup(
        thresholds.selectExpr("forest_vendor AS vendor_id", "forest_vendor"),
        ["vendor_id"],
    )
    threshold_lookup = Lookup(
        thresholds.select(forest_key, "forest_vendor", "threshold"), ["forest"]
    )
    forests = GroupForests("forest", nodes.select(forest_key, *NODE_SCHEMA), FEATURES)
    scores = forests.score(
        vendor_lookup.attach(matrix, "left").select("*", forest_key),
        "row_id",
        "vendor_id",
    )
    return _flag_vendor_scores(threshold_lookup.attach(scores))


def monthly_backtest(
    matrix: DataFrame, settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Score each ``pickup_month`` with a forest fitted and calibrated on the previous calendar month."""
    by_month = matrix.withColumn("forest_month", col("pickup_month"))
    month_counts = count_rows_by_group(by_month, "forest_month")
    previous_months = month_counts.select(
        add_months("forest_month", -1).alias("forest_month")
    )
    training_months = month_counts.filter("population >= 2").join(
        previous_months, "forest_month", "left_semi"
    )
    forests = fit_by_group(
        by_month,
        "row_id",
        "forest_month",
        Lookup(training_months, ["forest_month"]),
        settings,
    )

    # Score each trip with its own month's forest for calibration, and the previous month's for prediction.
    forest_months = explode(
        array("pickup_month", add_months("pickup_month", -1))
    ).alias("forest_month")
    scores = stored(
        forests.score(
            matrix.select("row_id", "pickup_month", *FEATURES, forest_months),
            "row_id",
            "pickup_month",
        )
    )
    is_training_month = col("forest_month") == col("pickup_month")
    threshold_lookup = _build_threshold_lookup(
        scores.filter(is_training_month), "forest_month", settings
    )
    test_scores = threshold_lookup.attach(scores.filter(~is_training_month)).selectExpr(
        "row_id", "pickup_month", "n AS training_trips", "anomaly_score", "threshold"
    )
    return scoring.flag_anomalies(test_scores, col("threshold"))


def _flag_vendor_scores(scores: DataFrame) -> DataFrame:
    columns = (
        "row_id",
        "vendor_id",
        "forest_vendor IS NOT NULL AS own_model",
        "anomaly_score",
        "threshold",
    )
    return scoring.flag_anomalies(scores.selectExpr(*columns), col("threshold"))


def _build_threshold_lookup(
    training_scores: DataFrame, group_col: str, settings: ForestSettings
) -> Lookup:
    return Lookup(
        quantiles(
            training_scores,
            "anomaly_score",
            {"threshold": settings.contamination},
            [group_col],
        ),
        [group_col],
    )
