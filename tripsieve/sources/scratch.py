"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Results that several passes read are written there rather than kept on executors, so losing an
executor loses nothing. Only folders created here are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from tripsieve.sources import folders

BROADCAST_BYTES = 16 << 20

_scoped_directories: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripsieve-"))
    return sc.getCheckpointDir()


def create_scratch_directory(spark: SparkSession, name: str) -> str:
    """Create an empty directory, deleted when the enclosing ``scope`` exits or otherwise on application exit."""
    path = f"{shared_root(spark).rstrip('/')}/tripsieve-{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (created_paths := _scoped_directories.get()) is not None:
        created_paths.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Consume their DataFrames before then."""
    created_paths: list[str] = []
    token = _scoped_directories.set(created_paths)
    try:
        yield
    finally:
        _scoped_directories.reset(token)
        for path in created_paths:
            _give_back(spark, path)


@contextmanager
def brief_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create an empty temporary directory that is deleted when the context exits."""
    path = create_scratch_directory(spark, name)
    try:
        yield path
    finally:
        _give_back(spark, path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage and read it back, truncating its lineage."""
    return _write_and_read(df, create_scratch_directory(df.sparkSession, "table"))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` like ``stored`` and also return its row count, collected during the write."""
    observation = Observation()
    return stored(
        df.observe(observation, count("*").alias("rows"))
    ), observation.get.get("rows", 0)


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``stored``, but delete the files when the context exits."""
    with brief_folder(df.sparkSession, "table") as path:
        yield _write_and_read(df, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize_with_size_check(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and also return whether it is small enough to broadcast.

    The data is written uncompressed, so its size on disk approximates its size in memory.
    """
    path = create_scratch_directory(df.sparkSession, "lookup")
    materialized_df = _write_and_read(df, path, compression="none")
    _, size_bytes = folders.measure(df.sparkSession, path)
    return materialized_df, size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized_df, is_small = materialize_with_size_check(df)
    return broadcast(materialized_df) if is_small else materialized_df


def _give_back(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _write_and_read(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    df.write.options(**folders.SMALL_ROW_GROUP_OPTIONS).parquet(
        path, mode="append", compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
