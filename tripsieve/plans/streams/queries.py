"""Queries that run a streaming job to the end of the data directory's topic and return its output table.

Several are recovery tests: they stop and restart the stream partway through, as an operator would
before deploying it against a live feed.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from tripsieve.forest.store import ModelStore
from tripsieve.jobs import publish
from tripsieve.jobs.train import TrainingSettings, train
from tripsieve.operators import injection, wire
from tripsieve.schema import (
    PARTITION_OFFSET_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TRIP_KEY,
    PREDICTION_SCHEMA,
    Schema,
)
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.dataset import Dataset
from tripsieve.sources.scratch import create_scratch_directory
from tripsieve.sources.topics import (
    ALERTS_TOPIC,
    NORMAL_TOPIC,
    TRIPS_TOPIC,
    FolderTopic,
    offsets_for_timestamp,
)
from tripsieve.streaming import (
    bursts,
    dedup,
    progress,
    releases,
    replay,
    totals,
    windows,
)
from tripsieve.streaming.detector import (
    InvalidMessageError,
    Outputs,
    start_detector,
    start_quarantine,
)
from tripsieve.streaming.reconcile import compare_tables, reconcile
from tripsieve.streaming.runs import Schedule

REPLAY_FROM = "2025-06-13 00:00:00"

STRICT_STOP_SCHEMA: Schema = {
    "batch_id": "bigint",
    "invalid_messages": "bigint",
    **PARTITION_OFFSET_SCHEMA,
    "reasons": "string",
}


class PlannedStop(Exception):
    """Raised in recovery tests to stop a stream after a batch is written but before it is committed."""


def detect_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detector pipeline over the topic and return the resulting lake."""
    return _run_detector(spark, data_dir).lake.read(spark).drop("batch_id")


def reconcile_detector_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector, then check that every message was stored exactly once and every trip reached its topic."""
    return reconcile(
        spark, Dataset(spark, data_dir).topic(), _run_detector(spark, data_dir)
    )


def reconcile_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and misrouted records in the ``run_`` tables of a previous detector run."""
    dataset = Dataset(spark, data_dir)
    is_alert = col("topic") == ALERTS_TOPIC
    tables = (dataset.table(f"run_{name}") for name in ("messages", "lake", "rejects"))
    published_df = dataset.table("run_outputs").filter(
        col("topic").isin(ALERTS_TOPIC, NORMAL_TOPIC)
    )
    return compare_tables(
        *tables, published_df.filter(is_alert), published_df.filter(~is_alert)
    )


def stream_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detector pipeline over the topic and return the alert line for each flagged trip."""
    return (
        _run_detector(spark, data_dir)
        .alert_lines.read(spark)
        .select(*PARTITION_OFFSET_SCHEMA, "trip_id", "batch_id", "alert_line")
    )


def resume_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the detector mid-topic between a batch's write and commit, restart it and return the lake."""
    scratch_dir = create_scratch_directory(spark, "detector")
    outputs = Outputs.under(scratch_dir)
    schedule = Schedule.catch_up(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    with replay.in_batches(spark, Dataset(spark, data_dir).topic(), 2) as topic:
        with suppress(PlannedStop):
            start_detector(
                spark, topic, forest, outputs, schedule, on_batch=_raise_planned_stop
            ).wait()
        start_detector(spark, topic, forest, outputs, schedule).wait()
    return outputs.lake.read(spark).select(
        *PARTITION_OFFSET_SCHEMA, "trip_id", *PREDICTION_SCHEMA
    )


def train_publish_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, publish the trips with injected fare spikes, run the detector on them and return the lake."""
    scratch_dir = create_scratch_directory(spark, "end-to-end")
    dataset = Dataset(spark, data_dir)
    model_path = f"{scratch_dir}/model"
    topic = FolderTopic(f"{scratch_dir}/{TRIPS_TOPIC}")
    train(dataset.table("trips"), TrainingSettings(model_path))
    publish.publish(
        publish.prepare_outgoing_trips(
            dataset.spread("trips"), limit=0, spike_rate=injection.SPIKE_RATE
        ),
        topic,
    )
    outputs = Outputs.under(scratch_dir)
    forest = ModelStore(spark, model_path).newest()
    start_detector(spark, topic, forest, outputs, Schedule.catch_up(scratch_dir)).wait()
    threshold = lit(forest.threshold).alias("threshold")
    return outputs.lake.read(spark).select(
        *TRIP_KEY,
        "vendor_id",
        "fare_amount",
        "trip_distance",
        "anomaly_score",
        threshold,
        "is_anomaly",
    )


def publish_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table as a file stream, publish the valid trips and return the topic's messages."""
    scratch_dir = create_scratch_directory(spark, "publisher")
    topic = FolderTopic(f"{scratch_dir}/{TRIPS_TOPIC}")
    publish.start_publisher(
        spark,
        Dataset(spark, data_dir).path("trips"),
        topic,
        Schedule.catch_up(scratch_dir),
    ).wait()
    return wire.deserialize(topic.read(spark))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages and return their payload sizes and rejection reasons."""
    scratch_dir = create_scratch_directory(spark, "quarantine")
    rejects_table = BatchTable(f"{scratch_dir}/rejects", REJECTED_MESSAGE_SCHEMA)
    start_quarantine(
        spark,
        Dataset(spark, data_dir).topic(),
        rejects_table,
        Schedule.catch_up(scratch_dir),
    ).wait()
    payload_size = length("msg_value").cast("bigint").alias("value_bytes")
    return rejects_table.read(spark).select(
        *PARTITION_OFFSET_SCHEMA, "broker_time", payload_size, "reasons"
    )


def replay_from_offsets(
    spark: SparkSession, data_dir: str, moment: str = REPLAY_FROM
) -> DataFrame:
    """Run a new detector from the offsets at timestamp ``moment`` and summarise the results per partition."""
    scratch_dir = create_scratch_directory(spark, "reprocess")
    topic = Dataset(spark, data_dir).topic()
    outputs = Outputs.under(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    starting_offsets = offsets_for_timestamp(topic.read(spark), moment)
    start_detector(
        spark,
        topic,
        forest,
        outputs,
        Schedule.catch_up(scratch_dir),
        start=starting_offsets,
    ).wait()
    scored_df = outputs.lake.read(spark).select(*PARTITION_OFFSET_SCHEMA, "is_anomaly")
    return (
        scored_df.unionByName(
            outputs.rejects.read(spark).select(*PARTITION_OFFSET_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("partition_no")
        .agg(
            F.expr("min(msg_offset) AS start_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("count(*) AS messages"),
            F.expr("count(is_anomaly) AS scored"),
            F.expr("count_if(is_anomaly) AS anomalies"),
            F.expr("count_if(is_anomaly IS NULL) AS rejected"),
        )
    )


def stream_stop_on_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector in strict mode and return one row with a ``stopped`` flag, failure details and row counts.

    ``lake_rows`` counts the trips written by batches before the failure. ``rows_of_stopped_batch`` must be 0.
    """
    scratch_dir = create_scratch_directory(spark, "strict")
    topic = Dataset(spark, data_dir).topic()
    outputs = Outputs.under(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    failure = None
    try:
        start_detector(
            spark, topic, forest, outputs, Schedule.catch_up(scratch_dir), strict=True
        ).wait()
    except InvalidMessageError as error:
        failure = error
    failure_cols = {
        name: lit(getattr(failure, name, None)).cast(data_type)
        for name, data_type in STRICT_STOP_SCHEMA.items()
    }
    return outputs.lake.read(spark).agg(
        lit(failure is not None).alias("stopped"),
        *(expr.alias(name) for name, expr in failure_cols.items()),
        count("*").alias("lake_rows"),
        count_if(col("batch_id") == failure_cols["batch_id"]).alias(
            "rows_of_stopped_batch"
        ),
    )


def stream_batch_latency(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the archived topic through the detector and return each micro-batch's duration and backlog."""
    scratch_dir = create_scratch_directory(spark, "detector")
    archived_topic = Dataset(spark, data_dir).topic()
    outputs = Outputs.under(scratch_dir)
    schedule = Schedule.catch_up(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    with replay.in_batches(spark, archived_topic, batches) as topic:
        progress_log = progress.ProgressLog(
            spark,
            f"{scratch_dir}/progress",
            topic.backlog_meter(spark, schedule.checkpoint),
        )
        progress_log.watch(
            start_detector(
                spark, topic, forest, outputs, schedule, on_batch=progress_log.note
            )
        )
    return progress_log.table.read(spark).select("batch_id", *progress.PROGRESS_LAYOUT)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, anomaly and reject counts and the anomaly rate for each 30-second window of the feed."""
    scratch_dir = create_scratch_directory(spark, "slices")
    forest = ModelStore(spark, data_dir).newest()
    table = totals.slice_table(f"{scratch_dir}/metrics")
    totals.start_slice_counts(
        spark,
        Dataset(spark, data_dir).topic(),
        forest,
        table,
        Schedule.catch_up(scratch_dir),
    ).wait()
    return totals.read_slices(spark, table)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored messages, deduplicated within a one-hour window."""
    scratch_dir = create_scratch_directory(spark, "dedup")
    topic = Dataset(spark, data_dir).topic()
    tables = dedup.DedupTables.under(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    dedup.start_dedup(
        spark, topic, forest, tables, Schedule.catch_up(scratch_dir)
    ).wait()
    return tables.read(spark).select(
        *PARTITION_OFFSET_SCHEMA, *TRIP_KEY, "tip_amount", *PREDICTION_SCHEMA
    )


def stream_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly rates per payment type over one-hour sliding windows of pickup time."""
    scratch_dir = create_scratch_directory(spark, "windows")
    topic = Dataset(spark, data_dir).topic()
    tables = windows.WindowTables.under(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    windows.start_window_rates(
        spark, topic, forest, tables, Schedule.catch_up(scratch_dir)
    ).wait()
    return tables.read(spark)


def stream_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's running totals and latest alert, restarting the stream after its first batch."""
    scratch_dir = create_scratch_directory(spark, "totals")
    topic = Dataset(spark, data_dir).topic()
    table = totals.vendor_table(f"{scratch_dir}/totals")
    forest = ModelStore(spark, data_dir).newest()
    schedule = Schedule.catch_up(
        scratch_dir, state_partitions=spark.sparkContext.defaultParallelism
    )
    with suppress(PlannedStop):
        totals.start_vendor_totals(
            spark, topic, forest, table, schedule, on_batch=_raise_planned_stop
        ).wait()
    totals.start_vendor_totals(spark, topic, forest, table, schedule).wait()
    return table.read(spark)


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scored trips and group each vendor's alerts into bursts."""
    scratch_dir = create_scratch_directory(spark, "bursts")
    summary_table = bursts.summary_table(f"{scratch_dir}/summaries")
    bursts.start_bursts(
        Dataset(spark, data_dir).stream("scored_trips"),
        summary_table,
        Schedule.catch_up(scratch_dir),
    ).wait()
    return bursts.read_bursts(spark, summary_table)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with the model that was active when it arrived."""
    scratch_dir = create_scratch_directory(spark, "releases")
    store = ModelStore(spark, data_dir)
    table = releases.scored_table(f"{scratch_dir}/scored")
    releases.start_scoring(
        spark,
        Dataset(spark, data_dir).topic(),
        store,
        table,
        Schedule.catch_up(scratch_dir),
    ).wait()
    return table.read(spark).select(
        *PARTITION_OFFSET_SCHEMA, "trip_id", "model_id", *PREDICTION_SCHEMA
    )


def _run_detector(spark: SparkSession, data_dir: str) -> Outputs:
    scratch_dir = create_scratch_directory(spark, "detector")
    outputs = Outputs.under(scratch_dir)
    forest = ModelStore(spark, data_dir).newest()
    start_detector(
        spark,
        Dataset(spark, data_dir).topic(),
        forest,
        outputs,
        Schedule.catch_up(scratch_dir),
    ).wait()
    return outputs


def _raise_planned_stop(batch: object) -> None:
    raise PlannedStop(f"Stopping on purpose after writing {batch}")
