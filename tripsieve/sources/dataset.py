"""Input tables for the built-in jobs, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.schema import (
    PARTITION_OFFSET_SCHEMA,
    MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    PREDICTION_SCHEMA,
    Schema,
    to_ddl,
)
from tripsieve.sources import folders, splits
from tripsieve.sources.topics import FolderTopic

TRIPS_TABLE_SCHEMA: Schema = {"row_id": "bigint", **TRIP_SCHEMA}
SCORED_TRIPS_TABLE_SCHEMA: Schema = {
    **TRIP_SCHEMA,
    **PREDICTION_SCHEMA,
    "batch_id": "bigint",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "trips": TRIPS_TABLE_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "scored_trips": SCORED_TRIPS_TABLE_SCHEMA,
    "trip_labels": {"row_id": "bigint", "label": "string"},
    "trip_exports": {"file_name": "string", "file_text": "string"},
    "feature_rows": {"vector_id": "bigint", "features": "array<double>"},
    "run_messages": MESSAGE_SCHEMA,
    "run_lake": {**PARTITION_OFFSET_SCHEMA, **SCORED_TRIPS_TABLE_SCHEMA},
    "run_rejects": MESSAGE_SCHEMA,
    "run_outputs": {
        "topic": "string",
        "broker_time": "timestamp_ntz",
        "msg_key": "binary",
        "msg_value": "binary",
    },
}

_UNIQUE_KEYS = {
    "trips": ("row_id",),
    "trip_messages": tuple(PARTITION_OFFSET_SCHEMA),
    "trip_exports": ("file_name",),
    "feature_rows": ("vector_id",),
}


class Dataset:
    """Reads tables from a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
            self.path(table_name)
        )

    def spread(self, table_name: str) -> DataFrame:
        """Read a table, repartitioning it if needed for expensive per-row processing. See ``splits.spread``."""
        return splits.spread(self.table(table_name), _UNIQUE_KEYS.get(table_name, ()))

    def topic(self) -> FolderTopic:
        """Return ``trip_messages`` as the detector's input topic."""
        return FolderTopic(self.path("trip_messages"))

    def stream(self, table_name: str) -> DataFrame:
        return folders.read_parquet_stream(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name]
        )
