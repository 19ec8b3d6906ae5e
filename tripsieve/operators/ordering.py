"""Global row numbering and running totals without moving all rows to a single partition.

The sort order is split into consecutive buckets of bounded size. Each bucket is summed
independently, and a prefix sum over the bucket totals gives each bucket its starting offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tripsieve.functions import draws
from tripsieve.operators.joins import null_safe_join
from tripsieve.sources import splits
from tripsieve.sources.scratch import stored

# Maximum number of bucket sums to accumulate in one task and broadcast.
BROADCAST_BUCKETS = 250_000

# Number of low-order bits dropped when bucketing consecutive integers.
BUCKET_BITS = 13

# Maximum number of rows that take_first_rows sorts in a single task.
TOP_ROWS = 250_000


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    order: Sequence[str],
    bucket: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    ``bucket`` must be an integer that is non-decreasing in ``order``. The input is read twice and
    shuffled once. If there are too many buckets for one task, their sums are accumulated recursively.
    """
    keys = [*by, "_bucket"]
    bucketed = df.withColumn("_bucket", zeroifnull(bucket).cast("bigint"))
    sum_cols = {name: col(f"_sum_{name}") for name in totals}
    sums = stored(
        bucketed.groupBy(*keys).agg(
            *(F.sum(expr).alias(f"_sum_{name}") for name, expr in totals.items())
        )
    )
    n_buckets, min_bucket, max_bucket = sums.agg(
        count("*"), F.min("_bucket"), F.max("_bucket")
    ).first()
    if n_buckets <= BROADCAST_BUCKETS:
        prefix_sums = broadcast(_with_window_sums(sums, sum_cols, by, ["_bucket"]))
    elif max_bucket - min_bucket < BROADCAST_BUCKETS:
        prefix_sums = _with_window_sums(sums, sum_cols, by, ["_bucket"])
    else:
        outer_bucket = shiftright("_inner", BUCKET_BITS)
        inner_sums = sums.withColumnRenamed("_bucket", "_inner")
        prefix_sums = with_running_totals(
            inner_sums, sum_cols, order=["_inner"], bucket=outer_bucket, by=by
        )
        prefix_sums = prefix_sums.withColumnRenamed("_inner", "_bucket")
    offsets = prefix_sums.select(
        *keys,
        *((col(name) - sum_cols[name]).alias(f"_start_{name}") for name in totals),
    )
    return (
        null_safe_join(_with_window_sums(bucketed, totals, keys, order), offsets, keys)
        .withColumns({name: col(name) + col(f"_start_{name}") for name in totals})
        .select(*df.columns, *totals)
    )


def with_index_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a zero-based row index ordered by a unique integer ``key``."""
    return _with_row_index(df, [key], shiftright(key, BUCKET_BITS), name)


def with_shuffled_index(
    df: DataFrame, key: str, name: str, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based row index in a random order determined by ``seed`` and the unique ``key``."""
    n_buckets = 64 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    randomized = df.withColumn("_draw", draws.uniform(seed, "shuffle", key))
    return _with_row_index(
        randomized, ["_draw", key], floor(col("_draw") * n_buckets), name
    ).drop("_draw")


def take_first_rows(
    df: DataFrame, limit: int, sort_col: str, key: str, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by non-null ``sort_col``, then unique ``key``, with a zero-based index.

    A limit of 0 keeps every row.
    """
    if limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}")
    if 0 < limit <= TOP_ROWS:
        candidates = (
            df
            if splits.has_at_most_splits(df, TOP_ROWS // limit)
            else _prefilter_top_k(df, limit, sort_col, key)
        )
        top_rows = candidates.orderBy(sort_col, key).limit(limit)
        return top_rows.withColumn(
            name, (row_number().over(Window.orderBy(sort_col, key)) - 1).cast("bigint")
        )
    candidates = _prefilter_top_k(df, limit, sort_col, key) if limit else df
    # Range boundaries are sampled, so materialize the rows to keep the partitions stable before counting.
    partitioned = stored(
        candidates.repartitionByRange(sort_col, key).withColumn(
            "_range", spark_partition_id()
        )
    )
    indexed = _with_row_index(partitioned, [sort_col, key], col("_range"), name).drop(
        "_range"
    )
    return indexed.filter(col(name) < limit) if limit else indexed


def _prefilter_top_k(df: DataFrame, limit: int, sort_col: str, key: str) -> DataFrame:
    """Filter out most rows that cannot be among the first ``limit``.

    A plain top-k sends ``limit`` rows from every input partition to one task. If the rows hash into
    ``limit`` non-empty buckets, the bucket minima come from ``limit`` distinct rows, so the largest
    minimum is an upper bound for the result. About ``limit * ln(limit)`` rows remain.
    """
    minima = df.groupBy(pmod(xxhash64(key), lit(limit))).agg(
        F.min(sort_col).alias(sort_col)
    )
    n_buckets, cutoff = minima.agg(count("*"), F.max(sort_col).cast("string")).first()
    return (
        df.filter(col(sort_col) <= lit(cutoff).cast(df.schema[sort_col].dataType))
        if n_buckets == limit
        else df
    )


def _with_window_sums(
    df: DataFrame, totals: Mapping[str, Column], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in totals.items()}
    )


def _with_row_index(
    df: DataFrame, order: Sequence[str], bucket: Column, name: str
) -> DataFrame:
    return with_running_totals(
        df, {name: lit(1)}, order=order, bucket=bucket
    ).withColumn(name, col(name) - 1)
