"""Jobs that publish raw trips to the input topic and scored trips to the two output topics."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tripsieve.functions.draws import DEFAULT_SEED
from tripsieve.operators import (
    detection,
    identifiers,
    injection,
    repair,
    sampling,
    validation,
    wire,
)
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, to_ddl
from tripsieve.sources import folders, splits
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.dataset import TRIPS_TABLE_SCHEMA
from tripsieve.sources.scratch import cached, stored
from tripsieve.sources.topics import Topic
from tripsieve.streaming.runs import StreamRun, Schedule

log = logging.getLogger(__name__)

DEFAULT_LIMIT = 10_000


def prepare_outgoing_trips(
    trips: DataFrame,
    limit: int = DEFAULT_LIMIT,
    spike_rate: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the valid trips, with values rounded and missing ids assigned.

    ``limit`` keeps only the earliest trips and numbers them in ``send_no``; 0 means no limit.
    ``spike_rate`` is the fraction of trips given a fare spike, to add known anomalies to a test feed.
    """
    outgoing_df = validation.filter_valid_trips(identifiers.with_trip_ids(trips))
    if limit:
        outgoing_df = sampling.get_earliest_trips(outgoing_df, limit).withColumn(
            "send_no", col("place") + 1
        )
    return (
        injection.inject_fare_spikes(outgoing_df, spike_rate, seed)
        if spike_rate
        else outgoing_df
    )


def publish(trips: DataFrame, topic: Topic) -> int:
    """Publish each trip as JSON keyed by its id, and return the number published."""
    observation = Observation()
    topic.publish(wire.encode(trips).observe(observation, count("*").alias("trips")))
    log.info("Published %d trips", observation.get["trips"])
    return observation.get["trips"]


def id_collision_table(checkpoint: str) -> BatchTable:
    """Return the table of trips whose existing id matches the streaming publisher's generated id format."""
    return BatchTable(
        f"{checkpoint}/id_clashes", {"row_id": "bigint", "trip_id": "string"}
    )


def start_publisher(
    spark: SparkSession,
    path: str,
    topic: Topic,
    schedule: Schedule,
    spike_rate: float = 0.0,
) -> StreamRun:
    """Stream a table of raw trips to ``topic`` as new files arrive, with at-least-once delivery.

    The width of generated ids is chosen on the first start to avoid all ids in the table at that time.
    It is persisted with the checkpoint, so ids do not depend on batch boundaries. A later trip whose id
    has the same format is published with that id, and reported in the log and ``id_collision_table``.
    """
    source_df = spark.read.schema(to_ddl(TRIPS_TABLE_SCHEMA)).parquet(
        path, recursiveFileLookup=True
    )
    id_width_path = f"{schedule.checkpoint}/id_digits"
    if not folders.read_text(spark, id_width_path):
        folders.write_text(
            spark, id_width_path, str(identifiers.find_unused_id_width(source_df))
        )
    id_width = int(folders.read_text(spark, id_width_path))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as trips:
            collisions = trips.filter(
                identifiers.existing_id_width(id_width) == id_width
            )
            if collision_count := collisions.count():
                id_collision_table(schedule.checkpoint).write(collisions, batch_id)
                log.warning(
                    "Batch %d: %d given ids may equal assigned ones",
                    batch_id,
                    collision_count,
                )
            valid_df = validation.filter_valid_trips(
                identifiers.with_ids_of_width(trips, id_width)
            )
            publish(
                (
                    injection.inject_fare_spikes(valid_df, spike_rate)
                    if spike_rate
                    else valid_df
                ),
                topic,
            )

    return StreamRun(
        splits.spread(
            folders.read_parquet_stream(spark, path, TRIPS_TABLE_SCHEMA),
            ["row_id"],
            like=source_df,
        ),
        process_batch,
        schedule,
    )


def resend_repaired_rejects(
    rejects: DataFrame, topic: Topic, sent_path: str
) -> DataFrame:
    """Repair the rejected trips that can be fixed, then publish and return them.

    Their partitions and offsets are then recorded at ``sent_path`` so later runs do not resend them.
    """
    sent_offsets = folders.read_parquet(
        rejects.sparkSession, sent_path, PARTITION_OFFSET_SCHEMA
    )
    repaired_df = stored(
        repair.repair_rejected_trips(rejects)
        .join(sent_offsets, list(PARTITION_OFFSET_SCHEMA), "left_anti")
        .dropDuplicates(list(PARTITION_OFFSET_SCHEMA))
    )
    if not repaired_df.isEmpty():
        publish(repaired_df, topic)
        repaired_df.select(*PARTITION_OFFSET_SCHEMA).write.parquet(
            sent_path, mode="append"
        )
    return repaired_df


def route_scored_rows(
    scored_df: DataFrame, alerts_topic: Topic, normal_topic: Topic
) -> None:
    """Publish each scored row, with all its columns, to the alerts or normal topic. Topics with no rows are skipped."""
    for topic, df in (
        (alerts_topic, detection.anomalies(scored_df)),
        (normal_topic, detection.filter_normal_trips(scored_df)),
    ):
        if not df.isEmpty():
            topic.publish(wire.encode(splits.spread(df), df.columns))
