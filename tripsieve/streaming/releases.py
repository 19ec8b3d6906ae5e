"""Score the trip feed, picking up new model releases without restarting the stream."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, lit, size

from tripsieve.forest import scoring
from tripsieve.forest.model import Forest
from tripsieve.forest.store import ModelStore, union_sequentially
from tripsieve.operators import features, wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, SCORED_TRIP_SCHEMA
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.topics import Topic
from tripsieve.streaming.runs import StreamRun, Schedule


def in_force(
    versions: Sequence[Row], start_time: datetime, end_time: datetime
) -> list[Row]:
    """Return the model version active at ``start_time``, then those released through ``end_time``, in order.

    The latest release is active, with ties going to the higher model ID. Before the first
    release, the lowest model ID is used.
    """
    releases = sorted(
        versions, key=lambda version: (version.trained_at, version.model_id)
    )
    prior_releases = [
        version for version in releases if version.trained_at <= start_time
    ]
    initial_version = (
        prior_releases[-1]
        if prior_releases
        else min(versions, key=lambda version: version.model_id)
    )
    return [
        initial_version,
        *(
            version
            for version in releases
            if start_time < version.trained_at <= end_time
        ),
    ]


def score_with_released_models(
    messages: DataFrame, store: ModelStore
) -> DataFrame | None:
    """Score each valid message once with the model active at its arrival time. Return None for empty input.

    Only the required models are loaded, one group at a time.
    """
    start_time, end_time = messages.agg(
        F.min("broker_time"), F.max("broker_time")
    ).first()
    if start_time is None:
        return None
    groups = store.groups(in_force(store.versions(), start_time, end_time))
    group_index = _active_release_index([group[0] for group in groups])

    def score_group(index: int) -> DataFrame:
        return _score_by_release(
            messages.filter(group_index == index), store.load(groups[index])
        )

    return union_sequentially(
        [partial(score_group, index) for index in range(len(groups))]
    )


def _active_release_index(releases: Sequence[Row | Forest]) -> Column:
    """Return the index of the release active at each message's arrival time."""
    release_times = (
        lit(release.trained_at.isoformat()).cast("timestamp_ntz")
        for release in releases[1:]
    )
    return size(
        array_remove(
            array(lit(False), *(col("broker_time") >= time for time in release_times)),
            False,
        )
    )


def _score_by_release(messages: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    release_index = _active_release_index(forests)
    scored = wire.parse_valid_messages(messages).withColumns(
        {
            "model_id": lit([forest.model_id for forest in forests])[
                release_index
            ].cast("bigint"),
            "anomaly_score": scoring.score_with_selected_forest(
                forests, release_index, features.of_trip()
            ),
            "duration_seconds": features.duration_whole_seconds(),
        }
    )
    return scoring.flag_anomalies(
        scored, lit([forest.threshold for forest in forests])[release_index]
    )


def scored_table(path: str) -> BatchTable:
    return BatchTable(
        path, {**PARTITION_OFFSET_SCHEMA, **SCORED_TRIP_SCHEMA, "model_id": "bigint"}
    )


def start_scoring(
    spark: SparkSession,
    topic: Topic,
    store: ModelStore,
    table: BatchTable,
    schedule: Schedule,
) -> StreamRun:
    """Start a stream that writes scored trips with their ``model_id``. Each batch checks the store for new releases."""
    table.require_checkpoint(spark, schedule.checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_with_released_models(batch, store)
        if scored is not None:
            table.write(scored, batch_id)

    return StreamRun(topic.stream(spark, schedule.checkpoint), process_batch, schedule)
