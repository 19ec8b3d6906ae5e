"""Jobs that rewrite a lake. Each publishes a new version and returns the stored result."""

from pyspark.sql import DataFrame

from tripsieve.forest.model import Forest
from tripsieve.operators import detection, upkeep, wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, PREDICTION_SCHEMA
from tripsieve.sources import folders
from tripsieve.sources.lake import VersionedLake, rebalance_for_write
from tripsieve.sources.scratch import stored_briefly


def compact(lake: VersionedLake, df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` to one row per trip and publish it in a small number of files."""
    return lake.publish(rebalance_for_write(upkeep.compact(df)))


def rescore(lake: VersionedLake, df: DataFrame, forest: Forest) -> DataFrame:
    """Rescore ``df`` with ``forest`` and publish the result, without a shuffle."""
    return lake.publish(upkeep.rescore(df, forest))


def upsert_messages(
    lake: VersionedLake, messages: DataFrame, forest: Forest, rejects_path: str
) -> DataFrame:
    """Upsert new, corrected and resent trips into the lake, and append invalid messages to the rejects.

    The merged version has the lake's columns plus ``merge_action``. Messages already in the
    rejects table are not appended again, so the merge is safe to rerun.
    """
    spark = messages.sparkSession
    target_df = lake.read(spark)
    rejected_offsets = folders.read_parquet(
        spark, rejects_path, PARTITION_OFFSET_SCHEMA
    )
    with stored_briefly(detection.validate_and_score(messages, forest)) as scored_df:
        wire.refused(scored_df).join(
            rejected_offsets, list(PARTITION_OFFSET_SCHEMA), "left_anti"
        ).write.parquet(rejects_path, mode="append")
        return lake.publish(
            upkeep.upsert(
                target_df,
                wire.accepted(scored_df, "duration_seconds", *PREDICTION_SCHEMA),
            )
        )
