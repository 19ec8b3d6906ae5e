"""File and directory utilities that use the Hadoop FileSystem API to support any path Spark can read."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession

from tripsieve.schema import Schema, to_ddl
from tripsieve.sources.literals import create_small_dataframe

# Parquet's default row group size, which is also Spark's default input partition size.
ROW_GROUP_BYTES = 128 << 20

# Writer options that force a _SUCCESS marker even on clusters where it is disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Writer options for rows that are expensive to process. Small row groups let a single file be split across
# many tasks. Dictionary encoding is disabled because high-cardinality values would overflow the dictionary.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write using ``SUCCESS_MARKER_OPTIONS`` has completed at ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the full path and size in bytes of every file under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        yield status.getPath().toString(), status.getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``. Return an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job. An interrupted write leaves the file empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(bytearray(text.encode()))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the sorted values of the integer partition column ``column`` under ``path``."""
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_directory(spark, path)
        if name.startswith(prefix)
    )


def measure(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def validate_directory_contents(
    spark: SparkSession, path: str, patterns: Iterable[str], what: str
) -> None:
    """Raise if a directory has entries that match none of ``patterns``, to prevent data loss from a mistyped path."""
    patterns = tuple(patterns)
    unexpected_entries = [
        name
        for name in list_directory(spark, path)
        if not any(fnmatch(name, p) for p in patterns)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of {what}; choose another folder"
        )


def read_parquet(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read an output table using its declared schema. Return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], layout)
    return spark.read.schema(to_ddl(layout)).parquet(path).select(*layout)


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes for a file stream: about one row group per core."""
    return spark.sparkContext.defaultParallelism * ROW_GROUP_BYTES


def read_parquet_stream(
    spark: SparkSession, path: str, layout: Schema, **options: str
) -> DataFrame:
    """Read a single Parquet file or a directory of incoming files as a stream.

    Micro-batches are limited to ``default_batch_bytes`` unless ``options`` sets another limit.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(default_batch_bytes(spark)))
    reader = spark.readStream.schema(to_ddl(layout)).options(
        recursiveFileLookup=True, **options
    )
    if is_file(spark, path):
        # The streaming file source accepts only directories and globs, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    return reader.parquet(path)
