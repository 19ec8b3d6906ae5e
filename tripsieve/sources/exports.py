"""Import and export trips as JSON files."""

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substr, to_json

from tripsieve.functions.json_text import decode_utf8
from tripsieve.functions.times import ISO_FORMAT
from tripsieve.schema import TRIP_SCHEMA, to_ddl
from tripsieve.sources import folders
from tripsieve.sources.literals import create_small_dataframe

_EXPORT_FILE_GLOBS = ("part-*.json", "part-*.txt", "_SUCCESS", "_temporary", ".*.crc")
_JSON_OPTIONS = {"timestampNTZFormat": ISO_FORMAT, "ignoreNullFields": "false"}

# Paths skipped by Spark's file listing. Of these, the _SUCCESS marker is known to contain no data.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_(?!metadata|common_metadata)[^=/]*(/|$))|\._COPYING_(/|$)"
)
_SUCCESS_MARKER_PATTERN = re.compile(r"(^|/)_SUCCESS$")


def write_json_lines(trips: DataFrame, folder: str) -> None:
    """Export trips as JSON Lines so that the files are splittable, overwriting any previous export.

    Raises ``FileExistsError`` if the directory contains unrelated files.
    """
    folders.validate_directory_contents(
        trips.sparkSession, folder, _EXPORT_FILE_GLOBS, "a trip export"
    )
    trips.select(*TRIP_SCHEMA).write.options(**_JSON_OPTIONS).json(folder, "overwrite")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read trips exported by ``write_json_lines``."""
    return spark.read.json(folder, schema=to_ddl(TRIP_SCHEMA), mode="FAILFAST")


def write_array_files(trips: DataFrame, folder: str) -> None:
    """Export trips like ``write_json_lines``, but as one JSON array per file, readable by ``read_array_files``.

    Each file contains one Arrow batch (at most 10,000 trips by default), which avoids a shuffle.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        json_arrays = (
            "[\n  " + ",\n  ".join(batch[0].to_numpy(zero_copy_only=False)) + "\n]"
            for batch in batches
        )
        # Spark writes a file for partition 0 even when it is empty, and that file must also be a JSON array.
        first = (
            [next(json_arrays, "[]")] if TaskContext.get().partitionId() == 0 else []
        )
        return (
            pa.record_batch({"value": [json_array]})
            for json_array in chain(first, json_arrays)
        )

    folders.validate_directory_contents(
        trips.sparkSession, folder, _EXPORT_FILE_GLOBS, "a trip export"
    )
    json_arrays_df = trips.select(
        to_json(struct(*TRIP_SCHEMA), _JSON_OPTIONS)
    ).mapInArrow(to_json_arrays, "value string")
    json_arrays_df.write.option("maxRecordsPerFile", 1).mode("overwrite").text(folder)


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``file_text`` for every file under a directory, excluding ``_SUCCESS`` markers.

    ``file_text`` is null if the file is not valid UTF-8 or if Spark skips it, either because it is
    empty or because its name or a subdirectory's name marks it as hidden or incomplete.
    """
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    decoded_df = files_df.select(
        substr("path", lit(len(prefix) + 1)), decode_utf8(col("content"))
    )
    all_files = (
        (path.removeprefix(prefix), size)
        for path, size in folders.iter_files_recursive(spark, folder)
    )
    skipped_files = [
        [name, None]
        for name, size in all_files
        if (not size or _HIDDEN_PATH_PATTERN.search(name))
        and not _SUCCESS_MARKER_PATTERN.search(name)
    ]
    return create_small_dataframe(
        spark, skipped_files, {"file_name": "string", "file_text": "string"}
    ).union(decoded_df)
