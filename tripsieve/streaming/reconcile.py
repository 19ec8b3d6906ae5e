"""Reconcile the detector's input and outputs to verify its delivery guarantees."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, md5, nullif, struct, to_json, unhex

from tripsieve.functions.times import ISO_FORMAT
from tripsieve.operators import wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, TRIP_SCHEMA, PREDICTION_SCHEMA
from tripsieve.sources.topics import Topic
from tripsieve.streaming.detector import Outputs

_CONTENT_LAYOUT = {**TRIP_SCHEMA, **PREDICTION_SCHEMA}


def reconcile(spark: SparkSession, topic: Topic, outputs: Outputs) -> DataFrame:
    """Run ``compare_tables`` on a detector's input and outputs. Unprocessed messages are reported as missing."""
    sources = (topic, outputs.lake, outputs.rejects, outputs.alerts, outputs.normal)
    return compare_tables(*(source.read(spark) for source in sources))


def compare_tables(
    messages: DataFrame,
    lake: DataFrame,
    rejects: DataFrame,
    alerts: DataFrame,
    normal: DataFrame,
) -> DataFrame:
    """Count ``items`` per ``finding`` for two delivery guarantees.

    ``stored``: every message is in the lake or the rejects table exactly once. ``routed``: every lake row
    is in the topic for its predicted class at least once. IDs are not unique, so routed rows are matched on
    all trip and prediction fields. A finding is ``as_expected``, ``missing``, ``repeated`` or
    ``unknown`` (no matching source row), and ``is_fault`` indicates whether it violates the guarantee.
    """
    stored = _compare_key_counts(
        "stored",
        *(df.select(*PARTITION_OFFSET_SCHEMA) for df in (messages, lake, rejects))
    )
    # An empty payment type reads back from the lake as null.
    fields = [
        nullif(name, lit("")).alias(name) if name == "payment_type" else name
        for name in _CONTENT_LAYOUT
    ]
    content_hash = unhex(
        md5(to_json(struct(*fields), {"timestampNTZFormat": ISO_FORMAT}))
    ).alias("content")
    routed = _compare_key_counts(
        "routed",
        lake.select(content_hash, "is_anomaly"),
        wire.deserialize(alerts, _CONTENT_LAYOUT).select(content_hash, lit(True)),
        wire.deserialize(normal, _CONTENT_LAYOUT).select(content_hash, lit(False)),
    )
    is_allowed = expr(
        "finding = 'as_expected' OR (promise = 'routed' AND finding = 'repeated')"
    )
    return stored.union(routed).withColumn("is_fault", ~is_allowed)


def _compare_key_counts(
    guarantee: str, expected: DataFrame, *actual: DataFrame
) -> DataFrame:
    """Compare counts per key in a single aggregation, which, unlike a join, combines hot keys before the shuffle."""
    tagged = [
        expected.withColumn("is_expected", lit(True)),
        *(df.select("*", lit(False)) for df in actual),
    ]
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*expected.columns)
        .agg(
            expr("count_if(is_expected) AS expected"),
            expr("count_if(NOT is_expected) AS found"),
        )
        .agg(
            expr("sum(least(expected, found)) AS as_expected"),
            expr("sum(greatest(expected - found, 0)) AS missing"),
            expr(
                "sum(found - expected) FILTER (WHERE found > expected AND expected > 0) AS repeated"
            ),
            expr("sum(found) FILTER (WHERE expected = 0) AS unknown"),
        )
        .withColumn("promise", lit(guarantee))
        .unpivot("promise", None, "finding", "items")
        .filter("items > 0")
    )
