"""Evaluate forests against labelled trips. A label other than ``normal`` marks a true anomaly."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, try_divide

from tripsieve.forest import scoring
from tripsieve.forest.model import Forest
from tripsieve.operators import ordering
from tripsieve.operators.injection import NORMAL
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import stored

# Number of equal-width buckets used to rank distinct scores.
SCORE_BUCKETS = 1 << 15


def join_labels(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels on ``row_id``, keeping only rows with a non-null ``label``."""
    return matrix.join(labels.filter("label IS NOT NULL"), "row_id")


def compute_flag_rates(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the flag rate per group and ``label``: false positive rate for ``normal``, recall otherwise."""
    return scored.groupBy(*group_cols, "label").agg(
        expr("count(*) AS trips"),
        expr("count_if(is_anomaly) AS flagged"),
        expr("count_if(is_anomaly) / count(*) AS flagged_share"),
        expr("avg(anomaly_score) AS mean_score"),
    )


def recall_by_label(matrix: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Run ``compute_flag_rates`` for each forest and add each label's share of that forest's alerts."""
    flag_rates = compute_flag_rates(
        scoring.classify_with_each(matrix, forests, "label"), "model_id"
    )
    total_alerts = F.sum("flagged").over(Window.partitionBy("model_id"))
    return flag_rates.withColumn("alert_share", try_divide("flagged", total_alerts))


def compute_ranking_metrics(scored: DataFrame, model_ids: Iterable[int]) -> DataFrame:
    """Compute exact ROC AUC and average precision per ``model_id`` from ``anomaly_score`` and ``label``.

    Both metrics are null unless both classes are present. Cumulative class counts over the distinct
    scores give the number of positives ranked ahead of each negative, avoiding a pairwise join.
    """
    is_positive = col("label") != NORMAL
    class_counts = scored.groupBy("model_id", "anomaly_score").agg(
        count_if(is_positive).alias("hits"), count_if(~is_positive).alias("misses")
    )
    cumulative_counts = ordering.with_running_totals(
        stored(class_counts),
        {"hits_so_far": col("hits"), "misses_so_far": col("misses")},
        order=["anomaly_score"],
        bucket=floor(col("anomaly_score") * SCORE_BUCKETS),
        by=["model_id"],
    )
    totals = cumulative_counts.groupBy("model_id").agg(
        expr("sum(hits) AS positives"),
        expr("sum(misses) AS negatives"),
        expr("sum(misses * (hits_so_far - hits / 2)) AS ordered_pairs"),
        expr("sum(hits * (hits_so_far / (hits_so_far + misses_so_far))) AS precisions"),
    )
    models = create_small_dataframe(
        scored.sparkSession,
        [[model_id] for model_id in model_ids],
        {"model_id": "bigint"},
    )
    return (
        models.join(totals, "model_id", "left")
        .fillna(0, ["positives", "negatives"])
        .selectExpr(
            "model_id",
            "positives",
            "negatives",
            "try_divide(ordered_pairs, double(positives) * negatives) AS roc_auc",
            "IF(negatives > 0, try_divide(precisions, positives), NULL) AS average_precision",
        )
    )
