"""Estimate a table's input splits, and repartition or coalesce when there are too few or too many."""

import math
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tripsieve.sources import folders

# Minimum uncompressed input size that justifies a separate task.
MIN_TASK_BYTES = 1 << 20

# Maximum number of sketches that a single task merges per group.
MAX_SKETCHES = 20_000


def spread(
    df: DataFrame, unique_key: Sequence[str] = (), like: DataFrame | None = None
) -> DataFrame:
    """Repartition a DataFrame read from Parquet if a few tasks would otherwise process most of its rows.

    Parquet is splittable only at row group boundaries, so a table with few files may be read by one
    or two tasks, however expensive its rows are to parse or write. Large tables are never repartitioned.
    For a streaming DataFrame, pass a batch DataFrame over the same files as ``like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = _input_files_within_limit(df if like is None else like, parallelism - 1)
    row_group_sizes = [
        size for file in files for size in _row_group_sizes(df.sparkSession, file)
    ]
    num_partitions = min(parallelism, sum(row_group_sizes) // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, *unique_key)
        if num_partitions * max(row_group_sizes, default=0) > 2 * sum(row_group_sizes)
        else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce a large scan to at most ``MAX_SKETCHES`` partitions, without a shuffle.

    This bounds the merge cost, since every map task sends one sketch per group to that group's reduce task.
    """
    return df.coalesce(MAX_SKETCHES)


def has_at_most_splits(df: DataFrame, max_splits: int) -> bool:
    """Return whether the estimated number of input splits for ``df`` is at most ``max_splits``, or False if unknown."""
    file_sizes = [
        folders.measure(df.sparkSession, file)[1]
        for file in _input_files_within_limit(df, min(max_splits, 100))
    ]
    estimated_splits = sum(
        math.ceil(size / folders.ROW_GROUP_BYTES) for size in file_sizes
    )
    return (
        bool(file_sizes)
        and max(estimated_splits, df.sparkSession.sparkContext.defaultParallelism)
        <= max_splits
    )


def _input_files_within_limit(df: DataFrame, limit: int) -> list[str]:
    # DataFrame.inputFiles would transfer every path from the JVM before they could be counted.
    files = df._jdf.inputFiles()
    return [unquote(file) for file in files] if len(files) <= limit else []


def _row_group_sizes(spark: SparkSession, file: str) -> list[int]:
    fs, hadoop_path = folders.resolve_hadoop_path(spark, file)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [
            row_group.getTotalByteSize()
            for row_group in reader.getRowGroups().toArray()
        ]
