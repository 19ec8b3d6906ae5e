"""Score trips and messages with a forest, and filter or aggregate the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, expr

from tripsieve.forest import scoring
from tripsieve.forest.model import Forest
from tripsieve.functions.numbers import percent
from tripsieve.operators import features, wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, SCORED_TRIP_SCHEMA


def score_trips(trips: DataFrame, forest: Forest) -> DataFrame:
    """Add ``duration_seconds`` (in whole seconds), ``anomaly_score`` and ``is_anomaly`` to valid trips."""
    return scoring.classify(trips, forest, features.of_trip()).withColumn(
        "duration_seconds", features.duration_whole_seconds()
    )


def score_messages(messages: DataFrame, forest: Forest) -> DataFrame:
    """Parse valid messages into trips and score them."""
    return score_trips(wire.parse_valid_messages(messages), forest)


def validate_and_score(messages: DataFrame, forest: Forest) -> DataFrame:
    """Validate and score messages in one pass, returning one row per message.

    Rows with null ``reasons`` are scored trips. Invalid messages keep their raw bytes, and their
    trip columns and prediction should be ignored.
    """
    raw_exprs = (
        f"IF(reasons IS NULL, NULL, {name}) AS {name}"
        for name in ("msg_key", "msg_value")
    )
    return score_trips(wire.decode_and_validate(messages), forest).selectExpr(
        *PARTITION_OFFSET_SCHEMA,
        "broker_time",
        *SCORED_TRIP_SCHEMA,
        "reasons",
        *raw_exprs,
    )


def anomalies(scored: DataFrame) -> DataFrame:
    return scored.filter("is_anomaly")


def filter_normal_trips(scored: DataFrame) -> DataFrame:
    return scored.filter("NOT is_anomaly")


def to_result_records(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Build a result record for each scored trip: ID, prediction, features and processing timestamp."""
    return scored.select(
        *keep_cols,
        "trip_id",
        "is_anomaly",
        "anomaly_score",
        array(*features.of_trip().values()).alias("features"),
        current_timestamp().alias("processed_at"),
    )


def trip_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count scored ``trips`` and the ``anomalies`` among them."""
    return [expr("count(*) AS trips"), expr("count_if(is_anomaly) AS anomalies")]


def message_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count valid messages (``total``), their ``anomalies``, and ``rejected`` messages."""
    return [
        expr("count_if(reasons IS NULL) AS total"),
        expr("count_if(reasons IS NULL AND is_anomaly) AS anomalies"),
        expr("count(reasons) AS rejected"),
    ]


def with_anomaly_rate(totals: DataFrame) -> DataFrame:
    """Add ``rate_pct``, the ``anomalies`` as a percentage of the ``total``."""
    return totals.withColumn("rate_pct", percent(col("anomalies"), col("total")))
