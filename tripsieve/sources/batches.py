"""Streaming sink tables partitioned by micro-batch.

Each micro-batch writes to its own directory, which is overwritten on replay. Writes are therefore
idempotent: a table contains every batch exactly once, regardless of where the stream was interrupted.
"""

from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from tripsieve.schema import Schema, to_ddl
from tripsieve.sources import folders, lake
from tripsieve.sources.literals import create_small_dataframe


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with schema ``layout``, partitioned by the ``batch_id`` that wrote each row."""

    path: str
    layout: Schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.selectExpr(*self.layout).write.options(
            **folders.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.folder(batch_id), mode="overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        return folders.read_parquet(
            spark, self.path, {**self.layout, "batch_id": "bigint"}
        )

    def read_batches(self, spark: SparkSession, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, which must exist, without listing other partitions."""
        return self._read_folders(
            spark, [self.folder(batch_id) for batch_id in batch_ids]
        )

    def require_checkpoint(self, spark: SparkSession, checkpoint_path: str) -> None:
        """Raise if a new stream targets a non-empty table, since its batch IDs would restart and overwrite data."""
        if folders.exists(spark, self.path) and not folders.exists(
            spark, f"{checkpoint_path}/offsets"
        ):
            folders.validate_directory_contents(
                spark, self.path, (), f"the new stream at {checkpoint_path}"
            )

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _read_folders(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        schema = {**self.layout, "batch_id": "bigint"}
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return (
            spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema)
        )


class BatchLake(BatchTable):
    """A lake table partitioned by ``payment_type``, then ``batch_id``."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.selectExpr(*self.layout, f"{batch_id}L AS batch_id")
        writer = lake.create_writer(
            lake.rebalance_for_write(batch_df), ["payment_type", "batch_id"]
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return lake.read(spark, self.path, {**self.layout, "batch_id": "bigint"})


class DailyTable(BatchTable):
    """A table partitioned by ``day``, then ``batch_id``, so that individual days can be read without a full scan."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.selectExpr(*self.layout, f"{batch_id}L AS batch_id").hint(
            "rebalance", "day"
        )
        writer = batch_df.write.partitionBy("day", "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def read_days(self, spark: SparkSession, days: Iterable[int]) -> DataFrame:
        paths = (f"{self.path}/day={day}" for day in days)
        return self._read_folders(
            spark, [path for path in paths if folders.exists(spark, path)]
        )


@dataclass(frozen=True)
class ExpiringTable(BatchTable):
    """A table that supports deleting expired batches.

    Only directories created by this instance are deleted, so each restart leaves a few orphaned.
    """

    created: set[int] = field(
        default_factory=set, kw_only=True, repr=False, compare=False
    )

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not folders.exists(df.sparkSession, self.folder(batch_id)):
            self.created.add(batch_id)
        super().write(df, batch_id)

    def expire(self, spark: SparkSession, keep: Container[int]) -> None:
        for batch_id in [batch_id for batch_id in self.created if batch_id not in keep]:
            fs, hadoop_path = folders.resolve_hadoop_path(spark, self.folder(batch_id))
            fs.delete(hadoop_path, True)
            self.created.remove(batch_id)


@dataclass(frozen=True)
class ChangeLog(ExpiringTable):
    """A merge-on-read upsert table. Batches write changed rows, with a full snapshot every ``compact_every`` batches.

    Readers merge the latest snapshot with subsequent changes. The previous snapshot and its changes
    are retained for in-flight readers.
    """

    key: Sequence[str]
    compact_every: int = 10

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        should_compact = batch_id and batch_id % self.compact_every == 0
        if should_compact:
            changes_df = df.select(*self.layout, lit(batch_id).alias("batch_id"))
            df = self._merged(self._log(spark, batch_id - 1).unionByName(changes_df))
        super().write(df, batch_id)
        if should_compact:
            self.expire(spark, keep=range(batch_id - self.compact_every, batch_id + 1))

    def read(self, spark: SparkSession) -> DataFrame:
        batch_ids_desc = reversed(
            folders.list_partition_values(spark, self.path, "batch_id")
        )
        last_batch_id = next(
            (
                batch_id
                for batch_id in batch_ids_desc
                if folders.is_write_complete(spark, self.folder(batch_id))
            ),
            None,
        )
        return self._merged(
            self.read_batches(spark, [])
            if last_batch_id is None
            else self._log(spark, last_batch_id)
        )

    def _log(self, spark: SparkSession, last_batch_id: int) -> DataFrame:
        return self.read_batches(
            spark,
            range(
                last_batch_id - last_batch_id % self.compact_every, last_batch_id + 1
            ),
        )

    def _merged(self, changelog_df: DataFrame) -> DataFrame:
        """Return the latest record for each key, by ``batch_id``. Assumes keys are unique within a batch."""
        latest_values = (
            max_by(name, "batch_id").alias(name)
            for name in self.layout
            if name not in self.key
        )
        return changelog_df.groupBy(*self.key).agg(*latest_values).select(*self.layout)
