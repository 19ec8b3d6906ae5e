"""Manage the intermediate tables of a single operator run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from tripsieve.sources import folders, scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Writes tables to the shared checkpoint directory, so losing an executor recomputes at most one step.

    The first table is assumed to come from a scan of the input. Later tables are smaller than the
    input, so their partition count is capped at the greater of that scan's task count and the core count.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.scan_tasks: int | None = None
        self.catalog_tables: list[str] = []
        self._max_pieces: int | None = None
        self._paths = (f"{folder}/{index}" for index in count())

    def store(self, df: DataFrame) -> DataFrame:
        return self.measure(df)[0]

    def measure(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Materialise ``df``, observing its ``rows`` count and ``aggregates`` (0 if null) during the write."""
        return self._write(df, next(self._paths), "snappy", aggregates)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialise one side of a join, adding a broadcast hint if its size on disk is small enough.

        Larger tables are shuffled directly from their files, which lets Spark split skewed join partitions.
        """
        return self.measure_lookup(df)[0]

    def measure_lookup(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like ``lookup``, but also return the same metrics as ``measure``."""
        path = next(self._paths)
        table, metrics = self._write(df, path, "none", aggregates)
        can_broadcast = folders.measure(self.spark, path)[1] <= scratch.BROADCAST_BYTES
        return broadcast(table) if can_broadcast else table, metrics

    @contextmanager
    def brief(self) -> Iterator["Workspace"]:
        """Yield a nested workspace with the same partition limit, whose tables are deleted on exit."""
        with workspace(self.spark) as inner:
            inner.scan_tasks, inner._max_pieces = self.scan_tasks, self._max_pieces
            yield inner

    def bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Save ``df`` as a bucketed table, so repeated aggregations and joins on ``key`` avoid a shuffle."""
        name = f"tripsieve_{uuid.uuid4().hex}"
        num_buckets = min(
            num_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .options(**folders.SMALL_ROW_GROUP_OPTIONS)
        )
        with shuffles_released(self.spark):
            writer.saveAsTable(
                name, "parquet", path=next(self._paths), compression="zstd"
            )
        self.catalog_tables.append(name)
        return self.spark.table(name)

    def narrowed(self, max_partitions: int) -> "Workspace":
        """Return a view of this workspace for tables known to need at most ``max_partitions`` partitions."""
        capped = copy(self)
        capped._max_pieces = max_partitions
        return capped

    def gathered(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` to this workspace's partition limit, if one is set."""
        return df if self._max_pieces is None else df.coalesce(self._max_pieces)

    def _write(
        self, df: DataFrame, path: str, compression: str, aggregates: dict[str, Column]
    ) -> tuple[DataFrame, dict[str, int]]:
        aggregates = {"rows": F.count("*"), "tasks": F.max("_task") + 1, **aggregates}
        observation = Observation()
        observed = self.gathered(df).withColumn("_task", spark_partition_id())
        observed = observed.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
        with shuffles_released(self.spark):
            observed.drop("_task").write.options(
                **folders.SMALL_ROW_GROUP_OPTIONS
            ).parquet(path, compression=compression)
        metrics = {name: observation.get.get(name) or 0 for name in aggregates}
        if self.scan_tasks is None:
            self.scan_tasks = metrics["tasks"]
            self._max_pieces = max(
                self.scan_tasks, self.spark.sparkContext.defaultParallelism
            )
        return self.spark.read.schema(df.schema).parquet(path), metrics


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted on exit."""
    with scratch.brief_folder(spark, "work") as folder:
        work = Workspace(spark, folder)
        try:
            yield work
        finally:
            for name in work.catalog_tables:
                spark.sql(f"DROP TABLE {name}")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
