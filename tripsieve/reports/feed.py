"""Health reports for the input topic: invalid messages, schema drift, missing offsets and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lag,
    map_keys,
    map_values,
    shiftright,
    transform,
)

from tripsieve.functions.json_text import (
    JsonShape,
    json_type,
    tag_values,
    untag,
    decode_utf8,
)
from tripsieve.functions.times import seconds_between
from tripsieve.operators import wire
from tripsieve.operators.quantiles import nearest_rank, values_at_ranks
from tripsieve.schema import TRIP_SCHEMA
from tripsieve.sources.scratch import stored

# Offsets are aggregated in stages: in blocks of 2^16, then in blocks of 2^40, then per partition.
_BLOCK_BITS = (16, 40)


def quality_by_vendor(messages_df: DataFrame) -> DataFrame:
    """Count invalid messages and valid messages with a mismatched key, per vendor and arrival day."""
    return (
        wire.decode_and_validate(messages_df)
        .groupBy("vendor_id", col("broker_time").cast("date").alias("arrival_day"))
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(malformed) AS malformed"),
            expr("count_if(reasons IS NULL) AS accepted"),
            expr("count_if(reasons IS NOT NULL AND NOT malformed) AS rule_breaks"),
            expr("count(reasons) / count(*) AS reject_rate"),
            expr(
                "count_if(reasons IS NULL AND msg_key IS DISTINCT FROM binary(trip_id)) AS wrong_keys"
            ),
        )
    )


def profile_json_keys(messages_df: DataFrame) -> DataFrame:
    """Return each top-level JSON key and value type sent by producers, with first and last seen timestamps.

    Messages are first grouped by their keys and types, so only the few distinct schemas are exploded.
    If a message contains duplicate keys, the last occurrence is used.
    """
    parsed_json = JsonShape().parse(tag_values(decode_utf8(col("msg_value"))))
    schemas_df = (
        messages_df.select("broker_time", parsed_json.alias("parsed"))
        .select("broker_time", JsonShape().sound_value(col("parsed")).alias("fields"))
        .groupBy(
            map_keys("fields").alias("keys"),
            transform(map_values("fields"), json_type).alias("types"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    return (
        schemas_df.withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            untag(col("key")).alias("key_name"),
            expr(
                "element_at(types, -int(array_position(reverse(keys), key))) AS json_type"
            ),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_schema", col("key_name").isin(*TRIP_SCHEMA))
    )


def audit_offsets(messages_df: DataFrame) -> DataFrame:
    """Report offset gaps, longest idle time and relative load for each topic partition.

    Comparing adjacent offsets in a single window would sort a whole partition in one task. Instead, each
    message starts as its own offset range, and ranges are merged within progressively larger offset blocks.
    """
    ranges_df = messages_df.selectExpr(
        "partition_no",
        "msg_offset AS first_offset",
        "msg_offset AS last_offset",
        "broker_time AS first_time",
        "broker_time AS last_time",
        "1L AS messages",
        "0L AS gaps",
        "double(NULL) AS silence",
        "coalesce(length(msg_value), 0L) AS value_bytes",
    )
    for bits in _BLOCK_BITS:
        ranges_df = _merge_offset_ranges(
            ranges_df.withColumn("block", shiftright("first_offset", bits)), "block"
        )
    partition_stats_df = _merge_offset_ranges(ranges_df)
    mean_load = messages_df.agg(
        expr("try_divide(count(*), count(DISTINCT partition_no))")
    ).scalar()
    return partition_stats_df.selectExpr(
        "partition_no",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset + 1 - messages AS missing_offsets",
        "silence AS longest_silence_seconds",
        "value_bytes",
    ).withColumn("load_ratio", col("messages") / mean_load)


def arrival_delays(trips_df: DataFrame) -> DataFrame:
    """Summarise the pickup-to-arrival delay of each vendor's valid messages, in seconds, with exact quantiles."""
    delay_seconds = seconds_between(col("pickup_datetime"), col("broker_time"))
    delays_df = stored(trips_df.select("vendor_id", delay_seconds.alias("delay")))
    counts_df = delays_df.groupBy("vendor_id").agg(
        expr("count(*) AS messages"),
        expr("count_if(delay < 0) AS early"),
        expr("count_if(delay > 1800) AS over_30_minutes"),
        expr("count_if(delay > 3600) AS over_60_minutes"),
    )
    quantile_ranks = {
        "median_delay": nearest_rank(50),
        "p99_delay": nearest_rank(99),
        "max_delay": nearest_rank(100),
    }
    return counts_df.join(
        values_at_ranks(delays_df, "delay", quantile_ranks, ["vendor_id"]).drop("n"),
        "vendor_id",
    )


def _merge_offset_ranges(ranges_df: DataFrame, *block_cols: str) -> DataFrame:
    offset_window = Window.partitionBy("partition_no", *block_cols).orderBy(
        "first_offset"
    )
    return (
        ranges_df.withColumns(
            {
                "jump": col("first_offset") - lag("last_offset").over(offset_window),
                "pause": seconds_between(
                    lag("last_time").over(offset_window), col("first_time")
                ),
            }
        )
        .groupBy("partition_no", *block_cols)
        .agg(
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("min_by(first_time, first_offset) AS first_time"),
            expr("max_by(last_time, last_offset) AS last_time"),
            expr("sum(messages) AS messages"),
            expr("sum(gaps) + count_if(jump > 1) AS gaps"),
            expr("max(greatest(silence, pause)) AS silence"),
            expr("sum(value_bytes) AS value_bytes"),
        )
    )
