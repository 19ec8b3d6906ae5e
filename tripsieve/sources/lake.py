"""Data lake storage for scored trips, as Parquet partitioned by payment type.

Producers can send any string as the payment type. Values that are not valid directory names go to
a single overflow partition and are preserved in a separate column, avoiding job failures and data loss.
As in any partitioned table, an empty payment type is read back as null.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from tripsieve.schema import TRIP_SCHEMA, PREDICTION_SCHEMA, Schema
from tripsieve.sources import folders

OVERFLOW_PARTITION = "__OVERFLOW__"
OVERFLOW_COLUMN = "payment_type_overflow"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File names are limited to 255 bytes, and escaping can triple a value's length.
_MAX_NAME_BYTES = 80
# About 200 MB of trips.
_MAX_FILE_ROWS = 4_000_000


def create_writer(
    trips: DataFrame, partition_columns: Sequence[str] = ("payment_type",)
) -> DataFrameWriter:
    """Create a partitioned Parquet writer for the lake. ``partition_columns`` must include ``payment_type``."""
    payment_type = col("payment_type")
    output_df = trips.withColumns(
        {
            OVERFLOW_COLUMN: when(_is_partition_overflow(payment_type), payment_type),
            "payment_type": _partition_value(payment_type),
        }
    )
    return (
        output_df.write.format("parquet")
        .option("maxRecordsPerFile", _MAX_FILE_ROWS)
        .partitionBy(*partition_columns)
    )


def rebalance_for_write(trips: DataFrame) -> DataFrame:
    """Rebalance trips by payment type to produce a small number of evenly sized files.

    Adaptive query execution splits a skewed payment type across many tasks and keeps a rare one in a single file.
    """
    return trips.hint("rebalance", "payment_type")


def append(trips: DataFrame, path: str) -> None:
    """Append trips to the lake without a shuffle."""
    create_writer(trips).mode("append").save(path)


def read(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    payment_type: str | None = None,
) -> DataFrame:
    """Read the lake with the given or inferred schema. If ``payment_type`` is set, scan only that partition."""
    schema = schema or read_layout(spark, path)
    df = folders.read_parquet(
        spark, path, {**schema, "payment_type": "string", OVERFLOW_COLUMN: "string"}
    )
    original_payment_type = coalesce(OVERFLOW_COLUMN, "payment_type")
    if payment_type is not None:
        df = df.filter(
            (col("payment_type") == _partition_value(lit(payment_type)))
            & (original_payment_type == payment_type)
        )
    return df.withColumn("payment_type", original_payment_type).drop(OVERFLOW_COLUMN)


def read_layout(spark: SparkSession, path: str) -> Schema:
    """Infer the lake's schema. An empty lake has no files to infer from, so default to the trip and prediction columns."""
    if spark.read.schema("trip_id string").parquet(path).isEmpty():
        return {**TRIP_SCHEMA, **PREDICTION_SCHEMA}
    return dict(spark.read.parquet(path).dtypes)


@dataclass(frozen=True)
class VersionedLake:
    """A lake stored as full snapshots, each written to a new version directory.

    Readers use the latest version with a ``_SUCCESS`` marker, so an interrupted write leaves the
    previous version intact. Old versions are not deleted automatically. Concurrent writers are
    not supported.
    """

    root: str

    def current(self, spark: SparkSession) -> str:
        """Return the path of the latest complete version."""
        for version in reversed(self.numbers(spark)):
            if folders.is_write_complete(spark, self._path(version)):
                return self._path(version)
        raise FileNotFoundError(f"There is no complete lake version in {self.root}")

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        return read(spark, self.current(spark), schema)

    def publish(self, trips: DataFrame) -> DataFrame:
        """Write ``trips`` as the next version and return a DataFrame that reads from it."""
        spark = trips.sparkSession
        path = self._path(max(self.numbers(spark), default=0) + 1)
        create_writer(trips).options(**folders.SUCCESS_MARKER_OPTIONS).save(path)
        return read(spark, path, dict(trips.dtypes))

    def numbers(self, spark: SparkSession) -> list[int]:
        """Return all version numbers in ascending order, including incomplete versions."""
        return sorted(
            int(name[1:])
            for name in folders.list_directory(spark, self.root)
            if re.fullmatch(r"v\d+", name)
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"


def _is_partition_overflow(payment_type: Column) -> Column:
    is_too_long = octet_length(payment_type) > _MAX_NAME_BYTES
    return is_too_long | payment_type.contains("\0") | (payment_type == _NULL_PARTITION)


def _partition_value(payment_type: Column) -> Column:
    return when(_is_partition_overflow(payment_type), OVERFLOW_PARTITION).otherwise(
        payment_type
    )
