"""Replay an archived topic of any size in multiple micro-batches, to test or benchmark a stream."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripsieve.schema import ARRIVAL_ORDER
from tripsieve.sources import folders, scratch
from tripsieve.sources.topics import FolderTopic


@contextmanager
def in_batches(
    spark: SparkSession, archive: FolderTopic, batches: int
) -> Iterator[FolderTopic]:
    """Yield a topic that reads at most ``1 / batches`` of the archive per batch, capped at the default batch size.

    Batches consume whole files. The archive is read in place if it has more files than ``batches``;
    otherwise it is repartitioned into a temporary directory that lasts until the context exits.
    """
    file_count, total_bytes = folders.measure(spark, archive.path)
    if file_count > batches:
        max_bytes = min(total_bytes // batches + 1, folders.default_batch_bytes(spark))
        yield FolderTopic(archive.path, {"maxBytesPerTrigger": str(max_bytes)})
        return
    with scratch.brief_folder(spark, "replay") as temp_dir:
        repartitioned = archive.read(spark).repartitionByRange(
            batches + total_bytes // folders.default_batch_bytes(spark), *ARRIVAL_ORDER
        )
        repartitioned.write.options(**folders.SMALL_ROW_GROUP_OPTIONS).parquet(
            temp_dir, mode="append"
        )
        yield FolderTopic(temp_dir, {"maxFilesPerTrigger": "1"})
