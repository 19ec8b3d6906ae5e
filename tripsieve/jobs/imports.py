"""Import JSON files that each contain a single array of trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tripsieve.operators import validation, wire
from tripsieve.schema import TRIP_SCHEMA, Schema
from tripsieve.sources import folders
from tripsieve.sources.scratch import cached

IMPORTED_SCHEMA: Schema = {
    "file_name": "string",
    "item_no": "int",
    **TRIP_SCHEMA,
    "is_valid": "boolean",
}


def import_files(files: DataFrame, trips_path: str, malformed_path: str) -> DataFrame:
    """Parse trips from ``file_name`` and ``file_text`` rows, write them to a new table and return it.

    Files that are not a single JSON array of objects produce no trips and are listed at ``malformed_path``.
    Trips that fail validation are kept and flagged in ``is_valid``.
    """
    files_with_size = files.withColumn("file_bytes", octet_length("file_text"))
    with cached(
        wire.coerce_types(
            wire.decode_arrays(files_with_size, col("file_text")).drop("file_text")
        )
    ) as parsed_df:
        trips = parsed_df.filter("item_no IS NOT NULL").withColumn(
            "is_valid", validation.is_valid(id_required=True)
        )
        trips.select(*IMPORTED_SCHEMA).write.parquet(trips_path)
        parsed_df.filter("malformed").select("file_name", "file_bytes").write.parquet(
            malformed_path
        )
    return folders.read_parquet(files.sparkSession, trips_path, IMPORTED_SCHEMA)
