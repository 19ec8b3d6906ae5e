"""Compute and compare anomaly score thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tripsieve.forest import scoring
from tripsieve.forest.model import Forest
from tripsieve.operators.injection import NORMAL
from tripsieve.operators.quantiles import quantiles
from tripsieve.sources import splits
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import stored

SWEEP_PERCENTS = (1, 2, 5, 10, 20, 50)


def compute_exact_thresholds(
    scores: DataFrame, forests: Sequence[Forest]
) -> dict[int, float]:
    """Return each forest's contamination quantile, keyed by model ID, from materialised ``score_with_each`` output."""
    contamination = scoring.lookup_by_model_id(
        {forest.model_id: forest.contamination for forest in forests}
    )
    thresholds = quantiles(
        scores, "anomaly_score", {"threshold": contamination}, ["model_id"]
    )
    return {row.model_id: row.threshold for row in thresholds.collect()}


def recalibration(matrix: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Recompute each forest's threshold on ``matrix`` and count the rows flagged by the old and new thresholds."""
    scores = stored(scoring.score_with_each(matrix, forests))
    old_threshold = scoring.lookup_by_model_id(
        {forest.model_id: forest.threshold for forest in forests}
    )
    new_threshold = scoring.lookup_by_model_id(
        compute_exact_thresholds(scores, forests)
    )
    score = col("anomaly_score")
    # A placeholder row with a null score keeps each forest in the result even if there are no trips.
    placeholders = create_small_dataframe(
        matrix.sparkSession,
        [[forest.model_id, None] for forest in forests],
        dict(scores.dtypes),
    )
    return (
        scores.union(placeholders)
        .groupBy("model_id")
        .agg(
            count(score).alias("trips"),
            old_threshold.alias("stored_threshold"),
            new_threshold.alias("new_threshold"),
            count_if(score < old_threshold).alias("flagged_before"),
            count_if(score < new_threshold).alias("flagged_after"),
        )
    )


def contamination_sweep(
    matrix: DataFrame,
    labels: DataFrame,
    forest: Forest,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute each contamination level's exact threshold, alert volume, and precision and recall on labelled rows."""
    scores = stored(
        matrix.select("row_id", scoring.score(forest).alias("anomaly_score"))
    )
    thresholds = quantiles(
        scores, "anomaly_score", {f"p{percent}": percent / 100 for percent in percents}
    ).first()
    is_positive = col("label") != NORMAL

    def build_metrics_struct(percent: int) -> Column:
        threshold = lit(thresholds[f"p{percent}"] if thresholds else None).cast(
            "double"
        )
        is_flagged = col("anomaly_score") < threshold
        return struct(
            lit(percent).alias("contamination_pct"),
            threshold.alias("threshold"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_positive).alias("true_alerts"),
            count_if(is_flagged & ~is_positive).alias("false_alerts"),
            count_if(~is_flagged & is_positive).alias("missed"),
        )

    return (
        scores.join(labels, "row_id", "left")
        .agg(array(*map(build_metrics_struct, percents)).alias("settings"))
        .select(inline("settings"))
        .withColumn(
            "alert_precision",
            expr("try_divide(true_alerts, true_alerts + false_alerts)"),
        )
        .withColumn(
            "alert_recall", expr("try_divide(true_alerts, true_alerts + missed)")
        )
    )


def estimate_thresholds(
    matrix: DataFrame,
    forest: Forest,
    group_col: str,
    contamination: float = 0.05,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate per-group and overall (null group) thresholds in one scan, with relative rank error 1 / ``accuracy``."""
    scores = splits.coalesce_for_sketches(
        matrix.select(group_col, scoring.score(forest).alias("anomaly_score"))
    )
    estimate = percentile_approx("anomaly_score", contamination, accuracy)
    return scores.rollup(group_col).agg(
        count("*").alias("trips"), estimate.alias("threshold")
    )
