"""Feature distribution reports. Each report takes feature matrices as input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    ln,
    percentile_approx,
    stddev_pop,
)

from tripsieve.operators.features import unpivot_features, with_names
from tripsieve.operators.joins import null_safe_join
from tripsieve.operators.quantiles import medians, nearest_rank, values_at_ranks
from tripsieve.schema import FEATURES
from tripsieve.sources import splits

PROFILE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_NUM_BINS = 10


def profile_features(features_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the range, mean, population standard deviation and exact median of each feature per group."""
    unpivoted_df = unpivot_features(features_df, group_col)
    group_keys = [group_col, "feature_no"]
    stats_df = unpivoted_df.groupBy(*group_keys).agg(
        count("*").alias("trips"),
        F.min("feature_value").alias("min_value"),
        F.max("feature_value").alias("max_value"),
        avg("feature_value").alias("mean_value"),
        stddev_pop("feature_value").alias("stddev_value"),
    )
    medians_df = medians(unpivoted_df, "feature_value", group_keys).selectExpr(
        *group_keys, "median AS median_value"
    )
    return with_names(null_safe_join(stats_df, medians_df, group_keys))


def estimate_feature_quantiles(
    features_df: DataFrame, group_col: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate ``PROFILE_QUANTILES`` per feature and group, with a relative rank error of at most 1 / ``accuracy``."""
    agg_exprs = (
        percentile_approx(name, list(PROFILE_QUANTILES.values()), accuracy).alias(name)
        for name in FEATURES
    )
    quantiles_df = (
        splits.coalesce_for_sketches(features_df)
        .groupBy(group_col)
        .agg(count("*").alias("trips"), *agg_exprs)
    )
    quantile_cols = (
        col("feature_value")[index].alias(name)
        for index, name in enumerate(PROFILE_QUANTILES)
    )
    return with_names(
        unpivot_features(quantiles_df, group_col, "trips").select(
            group_col, "feature_no", "trips", *quantile_cols
        )
    )


def compute_feature_drift(baseline_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each ``feed_df`` feature over exact ``baseline_df`` deciles.

    Additive smoothing of 0.5 per bin gives empty bins a nonzero share. ``feed_df`` is scanned once.
    """
    decile_ranks = {
        f"edge_{k}": nearest_rank(100 * k // _NUM_BINS) for k in range(1, _NUM_BINS)
    }
    # One row per feature.
    bin_edges_df = values_at_ranks(
        unpivot_features(baseline_df), "feature_value", decile_ranks, ["feature_no"]
    )
    combined_df = baseline_df.select(*FEATURES, lit(True).alias("is_base")).union(
        feed_df.select(*FEATURES, lit(False))
    )
    bin_index = expr(
        " + ".join(f"int({edge} < feature_value)" for edge in decile_ranks)
    )
    bins_df = (
        unpivot_features(combined_df, "is_base")
        .join(broadcast(bin_edges_df), "feature_no")
        .groupBy("feature_no", bin_index)
        .agg(
            expr("count_if(is_base) AS base_count"),
            expr("count_if(NOT is_base) AS feed_count"),
            expr("sum(IF(is_base, feature_value, 0)) AS base_sum"),
            expr("sum(IF(is_base, 0, feature_value)) AS feed_sum"),
        )
    )

    def compute_bin_psi(base_count: Column, feed_count: Column) -> Column:
        base_share = (base_count + 0.5) / (col("base_trips") + _NUM_BINS / 2)
        feed_share = (feed_count + 0.5) / (col("feed_trips") + _NUM_BINS / 2)
        return (feed_share - base_share) * ln(feed_share / base_share)

    feature_window = Window.partitionBy("feature_no")
    nonempty_bins_psi = F.sum(compute_bin_psi(col("base_count"), col("feed_count")))
    empty_bins_psi = (_NUM_BINS - count("*")) * compute_bin_psi(lit(0), lit(0))
    return (
        bins_df.withColumns(
            {
                f"{source}_trips": F.sum(f"{source}_count").over(feature_window)
                for source in ("base", "feed")
            }
        )
        .filter("feed_trips > 0")
        .groupBy("feature_no", "base_trips", "feed_trips")
        .agg(
            expr("sum(base_sum) / base_trips AS base_mean"),
            expr("sum(feed_sum) / feed_trips AS feed_mean"),
            (nonempty_bins_psi + empty_bins_psi).alias("psi"),
        )
        .transform(with_names)
    )
