"""Data lake maintenance: deduplication, upserts and rescoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from tripsieve.forest.model import Forest
from tripsieve.operators import detection
from tripsieve.schema import ARRIVAL_ORDER, TRIP_KEY
from tripsieve.sources.scratch import broadcast_if_small


def compact(lake: DataFrame) -> DataFrame:
    """Deduplicate to one row per trip, recording its original row count in ``copies``.

    The row with the highest ``batch_id`` is kept. Ties go to the greatest row, compared column by column,
    so the result does not depend on partitioning. Duplicates are partially aggregated before the shuffle.
    """
    columns = [name for name in lake.columns if name != "copies"]
    sort_cols = sorted(
        (name for name in columns if name not in TRIP_KEY),
        key=lambda name: name != "batch_id",
    )
    return (
        lake.groupBy(*TRIP_KEY)
        .agg(F.max(struct(*sort_cols)).alias("kept"), count("*").alias("copies"))
        .select(*TRIP_KEY, "kept.*", "copies")
        .select(*columns, "copies")
    )


def upsert(lake: DataFrame, scored_messages: DataFrame) -> DataFrame:
    """Upsert the latest message for each trip into a compacted lake and record the ``merge_action``.

    All lake columns are preserved. Those missing from the messages, such as ``batch_id``, are null in upserted rows.
    ``scored_messages`` is read twice. As long as its keys can be broadcast, the lake is not shuffled.
    """
    keys = list(TRIP_KEY)
    columns = [name for name in lake.columns if name != "merge_action"]
    shared_cols = [name for name in columns if name in scored_messages.columns]
    value_cols = [name for name in shared_cols if name not in (*keys, *ARRIVAL_ORDER)]
    latest = F.max(struct(*ARRIVAL_ORDER, *value_cols)).alias("last")
    changes = scored_messages.groupBy(*keys).agg(latest).select(*keys, "last.*")
    changed_keys = broadcast_if_small(scored_messages.select(*keys).distinct())
    matched = (
        lake.join(changed_keys, keys, "left_semi")
        .select(*keys, lit("updated").alias("action"))
        .distinct()
    )
    unchanged = lake.join(changed_keys, keys, "left_anti").select(
        *columns, lit("kept").alias("merge_action")
    )
    action = coalesce("action", lit("inserted")).alias("merge_action")
    return unchanged.unionByName(
        changes.join(matched, keys, "left").select(*shared_cols, action),
        allowMissingColumns=True,
    )


def rescore(lake: DataFrame, forest: Forest) -> DataFrame:
    """Rescore every row from its stored values, keeping the previous score and flag and adding ``flag_change``."""
    renames = {"anomaly_score": "old_score", "is_anomaly": "old_flag"}
    renamed = lake.drop(*renames.values()).withColumnsRenamed(renames)
    flag_change = expr(
        "CASE WHEN is_anomaly = old_flag THEN 'same' WHEN is_anomaly THEN 'raised' ELSE 'cleared' END"
    )
    return detection.score_trips(renamed, forest).withColumns(
        {"model_id": lit(forest.model_id).cast("bigint"), "flag_change": flag_change}
    )
