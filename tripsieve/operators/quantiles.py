"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module instead
uses a histogram, partially aggregated before the shuffle, to find the bucket containing each target
rank (its bracket). Oversized buckets are split into finer histograms, and only the final bucket's
distinct values are sorted. The input is scanned twice, plus once per refinement, so materialize it
first if it is expensive to compute. Null and NaN values are ignored.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tripsieve.functions.buckets import coarse_bucket, equal_width_bucket
from tripsieve.operators.joins import Lookup
from tripsieve.sources.scratch import stored_briefly

# Buckets with at most this many rows are sorted instead of being split further.
SORTABLE_ROWS = 1_000_000

Rank = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame, value: str, ranks: Mapping[str, Rank], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty group with ``by``, the group size ``n`` and the value at each of ``ranks``.

    Each entry of ``ranks`` maps the group size to a zero-based index into the group's sorted values.
    """
    values = (
        df.select(*by, col(value).cast("double").alias("_value"))
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .withColumn("_coarse", coarse_bucket(col("_value")))
    )
    brackets, max_bracket_rows = _materialize_brackets(
        _build_initial_brackets(values, ranks, by), by
    )
    while max_bracket_rows > SORTABLE_ROWS:
        fine_bucket = equal_width_bucket(col("_value"), col("_low"), col("_high"))
        brackets, max_bracket_rows = _materialize_brackets(
            _narrow_brackets(values, brackets, by, fine_bucket), by
        )
    resolved = _narrow_brackets(values, brackets, by, col("_value"))
    pivot_exprs = (
        F.max(when(col("_target") == name, col("_low"))).alias(name) for name in ranks
    )
    return resolved.groupBy(*by, "n").agg(*pivot_exprs)


def quantiles(
    df: DataFrame,
    value: str,
    fractions: Mapping[str, float | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles with ``values_at_ranks``, interpolating linearly at position ``fraction * (n - 1)``.

    A fraction may be an expression over the ``by`` columns.
    """
    ranks, quantile_cols = {}, []
    for name, fraction in fractions.items():
        ranks[f"{name}_below"] = lambda n, fraction=fraction: floor((n - 1) * fraction)
        ranks[f"{name}_above"] = lambda n, fraction=fraction: ceil((n - 1) * fraction)
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        weight = (col("n") - 1) * fraction % 1
        quantile_cols.append(
            when(lower == upper, lower)
            .otherwise(lower + (upper - lower) * weight)
            .alias(name)
        )
    return values_at_ranks(df, value, ranks, by).select(*by, "n", *quantile_cols)


def quantile(
    df: DataFrame, value: str, fraction: float, rows: int, *, is_stored: bool = True
) -> float:
    """Compute a single quantile of a column with a known number of ``rows`` and no null or NaN values.

    A column with at most ``SORTABLE_ROWS`` rows skips the histogram and is evaluated only once.
    """
    if rows > SORTABLE_ROWS:
        with (
            nullcontext(df) if is_stored else stored_briefly(df.select(value))
        ) as materialized:
            return quantiles(materialized, value, {"found": fraction}).first().found
    position = (rows - 1) * fraction
    sorted_values = sort_array(collect_list(value))
    lower, upper = df.agg(
        sorted_values[math.floor(position)], sorted_values[math.ceil(position)]
    ).first()
    return lower if lower == upper else lower + (upper - lower) * (position % 1)


def medians(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's size ``n`` and ``median``, averaging the two middle values when ``n`` is even."""
    middle_ranks = {
        "lower": lambda n: shiftright(n - 1, 1),
        "upper": lambda n: shiftright(n, 1),
    }
    return values_at_ranks(df, value, middle_ranks, by).select(
        *by, "n", expr("(lower + upper) / 2 AS median")
    )


def nearest_rank(percent: int) -> Rank:
    """Return a rank function for the lowest value with at least ``percent`` of the group at or below it."""
    return lambda n: ceil(n * percent / 100) - 1


def _build_histogram(values: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(bucket))
    return (
        values.groupBy(*keys, bucket)
        .agg(
            expr("count(*) AS _rows"),
            expr("min(_value) AS _low"),
            expr("max(_value) AS _high"),
        )
        .withColumn("_before", cumulative_count - col("_rows"))
    )


def _build_initial_brackets(
    values: DataFrame, ranks: Mapping[str, Rank], by: Sequence[str]
) -> DataFrame:
    target_ranks = [
        struct(lit(name).alias("_target"), rank(col("n")).cast("bigint").alias("_rank"))
        for name, rank in ranks.items()
    ]
    histogram = _build_histogram(values, by, "_coarse").withColumn(
        "n", F.sum("_rows").over(Window.partitionBy(*by))
    )
    return _select_rank_buckets(histogram.select("*", inline(array(*target_ranks))))


def _narrow_brackets(
    values: DataFrame, brackets: Lookup, by: Sequence[str], bucket: Column
) -> DataFrame:
    in_range = brackets.attach(values).filter("_value BETWEEN _low AND _high")
    histogram = _build_histogram(
        in_range.withColumn("_fine", bucket),
        [*by, "_coarse", "n", "_target", "_rank"],
        "_fine",
    )
    return _select_rank_buckets(histogram).drop("_fine")


def _select_rank_buckets(histogram: DataFrame) -> DataFrame:
    """Select the bucket containing each rank and make the rank relative to that bucket's start."""
    relative_ranks = histogram.withColumn("_rank", expr("_rank - _before")).drop(
        "_before"
    )
    return relative_ranks.filter("_rank >= 0 AND _rank < _rows")


def _materialize_brackets(brackets: DataFrame, by: Sequence[str]) -> tuple[Lookup, int]:
    """Materialize the brackets and return them with the row count of the largest unresolved bracket."""
    observation = Observation()
    observed = brackets.observe(
        observation, expr("max(IF(_low < _high, _rows, 0)) AS fullest")
    )
    return Lookup(observed, [*by, "_coarse"]), observation.get["fullest"] or 0
