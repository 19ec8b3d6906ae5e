"""Compute each feature's normal range by trimming outliers until convergence (sigma clipping).

A naive implementation scans the data once per iteration. However, the retained values always form
an interval, whose mean and standard deviation can be derived from the count, mean and variance of
histogram buckets. Clipping therefore runs on a histogram of bounded size. Buckets that straddle a
clipping threshold are subdivided, in one scan for all iterations and features, until every
threshold falls between two buckets. The result is exact and takes only a few scans.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, var_pop

from tripsieve.functions.buckets import coarse_bucket, equal_width_bucket
from tripsieve.operators.features import unpivot_features, with_names
from tripsieve.schema import Schema, to_ddl
from tripsieve.sources.scratch import stored

_BUCKET_SCHEMA: Schema = {
    "feature_no": "int",
    "coarse": "int",
    "low": "double",
    "high": "double",
}
_SUMMARY_SCHEMA: Schema = {
    **_BUCKET_SCHEMA,
    "n": "bigint",
    "mean": "double",
    "variance": "double",
}
_TRIM_RESULT_SCHEMA: Schema = {
    "is_kept": "boolean",
    "is_unclear": "boolean",
    "rounds": "int",
    "mean_value": "double",
    "stddev_value": "double",
}

_NUM_SUB_BUCKETS = 256
# Refining one threshold shifts those of later iterations, so neighbouring buckets are subdivided too.
_NEIGHBOURS = 2


def compute_trimmed_limits(
    features_df: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 30
) -> DataFrame:
    """Iteratively drop values over ``num_stddevs`` standard deviations from each feature's mean and summarize the rest.

    ``rounds`` counts the iterations that removed at least one value.
    """

    def trim_feature(buckets_pdf: pd.DataFrame) -> pd.DataFrame:
        return _trim_whole_buckets(
            buckets_pdf.sort_values("low"), num_stddevs, max_iterations
        )

    values_df = unpivot_features(features_df).withColumn(
        "coarse", coarse_bucket(col("feature_value"))
    )
    sub_bucket = equal_width_bucket(
        col("feature_value"), col("low"), col("high"), _NUM_SUB_BUCKETS
    )
    histogram_df = _summarize_buckets(values_df)
    while True:
        trim_result_df = stored(
            histogram_df.groupBy("feature_no").applyInPandas(
                trim_feature, to_ddl({**_SUMMARY_SCHEMA, **_TRIM_RESULT_SCHEMA})
            )
        )
        # Each threshold of each iteration marks at most five buckets as unresolved.
        unresolved_buckets_df = trim_result_df.where("is_unclear").select(
            *_BUCKET_SCHEMA
        )
        if unresolved_buckets_df.isEmpty():
            return _summarize_retained(trim_result_df)
        unresolved_values_df = values_df.join(
            broadcast(unresolved_buckets_df), ["feature_no", "coarse"]
        ).where("feature_value BETWEEN low AND high")
        sub_buckets_df = _summarize_buckets(
            unresolved_values_df, col("low").alias("parent"), sub_bucket
        )
        histogram_df = (
            trim_result_df.where("NOT is_unclear")
            .select(*_SUMMARY_SCHEMA)
            .union(sub_buckets_df)
        )


def _summarize_buckets(values_df: DataFrame, *sub_bucket_keys: Column) -> DataFrame:
    buckets_df = values_df.groupBy("feature_no", "coarse", *sub_bucket_keys).agg(
        F.min("feature_value").alias("low"),
        F.max("feature_value").alias("high"),
        count("*").alias("n"),
        avg("feature_value").alias("mean"),
        var_pop("feature_value").alias("variance"),
    )
    return buckets_df.select(*_SUMMARY_SCHEMA)


def _trim_whole_buckets(
    buckets_pdf: pd.DataFrame, num_stddevs: float, max_iterations: int
) -> pd.DataFrame:
    """Sigma-clip one feature's sorted buckets by their means, and flag those that straddle a threshold."""
    low, high, counts, means, variances = (
        buckets_pdf[name].to_numpy()
        for name in ("low", "high", "n", "mean", "variance")
    )
    means = means.clip(low, high)
    is_retained = np.ones(len(counts), bool)
    near_threshold = np.zeros(len(counts), bool)
    with np.errstate(invalid="ignore", over="ignore"):
        for iteration in range(max_iterations + 1):
            mean = np.average(means[is_retained], weights=counts[is_retained]).clip(
                low[is_retained][0], high[is_retained][-1]
            )
            stddev = np.sqrt(
                np.average(
                    variances[is_retained] + (means[is_retained] - mean) ** 2,
                    weights=counts[is_retained],
                )
            )
            if iteration == max_iterations:
                break
            outlier_signs = [
                np.sign(x - mean) * (abs(x - mean) > num_stddevs * stddev)
                for x in (low, means, high)
            ]
            for index in np.flatnonzero(
                is_retained & (outlier_signs[0] < outlier_signs[2])
            ):
                near_threshold[
                    max(index - _NEIGHBOURS, 0) : index + _NEIGHBOURS + 1
                ] = True
            is_outlier = is_retained & (abs(outlier_signs[1]) == 1)
            if not is_outlier.any():
                break
            is_retained &= ~is_outlier
    is_unresolved = near_threshold & (low < high)
    return buckets_pdf.assign(
        is_kept=is_retained,
        is_unclear=is_unresolved,
        rounds=iteration,
        mean_value=mean,
        stddev_value=stddev,
    )


def _summarize_retained(trim_result_df: DataFrame) -> DataFrame:
    feature_stats_df = trim_result_df.groupBy("feature_no", "rounds").agg(
        expr("sum(IF(is_kept, n, 0)) AS kept"),
        expr("sum(IF(is_kept, 0, n)) AS removed"),
        expr("max(mean_value) AS mean_value"),
        expr("max(stddev_value) AS stddev_value"),
        expr("min(low) FILTER (WHERE is_kept) AS min_value"),
        expr("max(high) FILTER (WHERE is_kept) AS max_value"),
    )
    return with_names(feature_stats_df)
