"""Test hot-key skew handling and large-input code paths, triggered by lowering the size thresholds."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import physical_plan
from tripsieve.forest import grouped, store
from tripsieve.operators import components, joins, ordering, quantiles
from tripsieve.sources import folders, scratch, splits

TINY_LIMITS = [
    (scratch, "BROADCAST_BYTES", 0),
    (joins, "HOT_KEYS", 2),
    (quantiles, "SORTABLE_ROWS", 5),
    (ordering, "BROADCAST_BUCKETS", 3),
    (ordering, "TOP_ROWS", 10),
    (grouped, "BROADCAST_NODES", 0),
    (grouped, "SHARD_ROWS", 100),
    (components, "SLAB_LAYERS", 8),
    (splits, "MAX_SKETCHES", 1),
    (store, "MAX_LOADED_NODES", 100),
    (folders, "ROW_GROUP_BYTES", 1),
]


@pytest.fixture
def no_help_from_spark(spark):
    """Disable automatic broadcast joins and adaptive query execution for the test."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_avoids_hot_key_skew_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, no_help_from_spark, hot_key
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = joins.Lookup(
        skewed_df.groupBy("key").agg(count("*").alias("n")), ["key"]
    ).attach(skewed_df)
    assert joined_df.count() == 30_000
    assert largest_partition_fraction(joined_df) < 0.15


def test_repartitions_only_tables_with_few_row_groups(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1_000_000, numPartitions=1).selectExpr(
        "id", "xxhash64(id) AS noise"
    )
    df.write.parquet(f"{folder}/one piece")
    df.write.option("parquet.block.size", 16_000_000 // (2 * cores)).parquet(
        f"{folder}/many pieces"
    )
    single_group_df, multi_group_df = (
        splits.spread(spark.read.parquet(f"{folder}/{name}"))
        for name in ("one piece", "many pieces")
    )
    assert ("Exchange" in physical_plan(single_group_df)) == (cores > 2)
    assert "Exchange" not in physical_plan(multi_group_df)
