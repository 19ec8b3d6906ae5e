"""CLI commands for streaming jobs. Each runs until interrupted or, with ``--catch-up``, until the input is exhausted."""

import signal
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from threading import Thread

from pyspark.sql import SparkSession

from tripsieve.cli.options import (
    DETECTOR_OUTPUT,
    Options,
    Parser,
    add_command,
    detector_outputs,
    load_forest,
    model_option,
    open_topic,
    output_option,
    topic_options,
    trips_option,
)
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.publish import start_publisher
from tripsieve.operators import wire
from tripsieve.schema import REJECTED_MESSAGE_SCHEMA, TRIP_SCHEMA, PREDICTION_SCHEMA
from tripsieve.sources import folders
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.topics import FolderTopic, Topic
from tripsieve.streaming import bursts, dedup, releases, totals, windows
from tripsieve.streaming.detector import start_detector, start_quarantine
from tripsieve.streaming.progress import ProgressLog
from tripsieve.streaming.runs import DEFAULT_INTERVAL, StreamRun, Schedule


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers, detect, model_option, topic_options, _schedule_options
    )
    parser.add_argument(
        "--output",
        default=DETECTOR_OUTPUT,
        help="folder of the lake and the other tables",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at an invalid message instead of setting it aside",
    )
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--starting-offsets",
        default="latest",
        choices=["earliest", "latest"],
        help="for a new stream",
    )
    start_group.add_argument(
        "--starting-time",
        type=datetime.fromisoformat,
        help="start a new stream at this UTC time",
    )

    parser = add_command(
        subparsers,
        deduplicate,
        model_option,
        topic_options,
        output_option,
        _schedule_options,
    )
    parser.add_argument(
        "--lag",
        type=int,
        default=dedup.MAX_LAG_MINUTES,
        help="minutes that a new message may lag",
    )
    for handler in (window_rates, vendor_totals, slice_metrics, score_releases):
        add_command(
            subparsers,
            handler,
            model_option,
            topic_options,
            output_option,
            _schedule_options,
        )
    for handler in (quarantine, alert_bursts):
        add_command(
            subparsers, handler, topic_options, output_option, _schedule_options
        )
    parser = add_command(
        subparsers,
        publish_stream,
        trips_option,
        topic_options,
        output_option,
        _schedule_options,
    )
    parser.add_argument(
        "--spike-rate",
        type=float,
        default=0.0,
        help="share of trips to turn into fare spikes",
    )


def detect(spark: SparkSession, options: Options) -> None:
    """Validate and score the input topic, write every trip to the lake, and route it to an output topic."""
    forest = load_forest(spark, options)
    topic = _open_source_topic(spark, options, options.input_topic)
    outputs = detector_outputs(options)
    schedule = _build_schedule(options)
    start = options.starting_time or options.starting_offsets
    progress_log = ProgressLog(
        spark,
        f"{options.output}/progress",
        topic.backlog_meter(spark, schedule.checkpoint, start),
    )
    run = start_detector(
        spark,
        topic,
        forest,
        outputs,
        schedule,
        start=start,
        strict=options.strict,
        on_batch=progress_log.note,
    )
    with _stop_on_signal(run):
        progress_log.watch(run)


def deduplicate(spark: SparkSession, options: Options) -> None:
    """Score the input topic, dropping duplicate trips seen within an hour."""
    tables = dedup.DedupTables.under(options.output)
    topic = _open_source_topic(spark, options, options.input_topic)
    _await_termination(
        dedup.start_dedup(
            spark,
            topic,
            load_forest(spark, options),
            tables,
            _build_schedule(options),
            options.lag,
        )
    )


def window_rates(spark: SparkSession, options: Options) -> None:
    """Compute anomaly rates over one-hour sliding windows of pickup time."""
    tables = windows.WindowTables.under(options.output)
    topic = _open_source_topic(spark, options, options.input_topic)
    _await_termination(
        windows.start_window_rates(
            spark, topic, load_forest(spark, options), tables, _build_schedule(options)
        )
    )


def vendor_totals(spark: SparkSession, options: Options) -> None:
    """Track each vendor's running totals and latest alert."""
    table = totals.vendor_table(f"{options.output}/totals")
    topic = _open_source_topic(spark, options, options.input_topic)
    _await_termination(
        totals.start_vendor_totals(
            spark, topic, load_forest(spark, options), table, _build_schedule(options)
        )
    )


def slice_metrics(spark: SparkSession, options: Options) -> None:
    """Count trips, anomalies and rejects per 30-second window of arrival time."""
    table = totals.slice_table(f"{options.output}/slices")
    topic = _open_source_topic(spark, options, options.input_topic)
    _await_termination(
        totals.start_slice_counts(
            spark, topic, load_forest(spark, options), table, _build_schedule(options)
        )
    )


def score_releases(spark: SparkSession, options: Options) -> None:
    """Score each message with the model version active at its arrival time, loading new versions on release."""
    table = releases.scored_table(f"{options.output}/scored")
    topic = _open_source_topic(spark, options, options.input_topic)
    _await_termination(
        releases.start_scoring(
            spark,
            topic,
            ModelStore(spark, options.model),
            table,
            _build_schedule(options),
        )
    )


def quarantine(spark: SparkSession, options: Options) -> None:
    """Write invalid messages from the input topic to a rejects table."""
    table = BatchTable(f"{options.output}/rejects", REJECTED_MESSAGE_SCHEMA)
    _await_termination(
        start_quarantine(
            spark,
            _open_source_topic(spark, options, options.input_topic),
            table,
            _build_schedule(options),
        )
    )


def alert_bursts(spark: SparkSession, options: Options) -> None:
    """Consume the alert topic and maintain the summaries used to derive each vendor's alert bursts."""
    schedule = _build_schedule(options)
    messages_df = _open_source_topic(spark, options, options.alerts_topic).stream(
        spark, schedule.checkpoint
    )
    table = bursts.summary_table(f"{options.output}/summaries")
    _await_termination(
        bursts.start_bursts(
            wire.deserialize(messages_df, {**TRIP_SCHEMA, **PREDICTION_SCHEMA}),
            table,
            schedule,
        )
    )


def publish_stream(spark: SparkSession, options: Options) -> None:
    """Watch a folder of trips and publish each new file's valid trips to the input topic."""
    topic = open_topic(options, options.input_topic)
    _await_termination(
        start_publisher(
            spark, options.trips, topic, _build_schedule(options), options.spike_rate
        )
    )


def _schedule_options(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", help="checkpoint folder (by default inside the output folder)"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger", default=DEFAULT_INTERVAL, help="time between batches"
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="process what is there, then stop"
    )


def _build_schedule(options: Options) -> Schedule:
    return Schedule(
        options.checkpoint or f"{options.output}/checkpoint",
        None if options.catch_up else options.trigger,
    )


def _open_source_topic(spark: SparkSession, options: Options, name: str) -> Topic:
    """Open a source topic, creating its folder if needed so that a consumer can start before its producer."""
    topic = open_topic(options, name)
    if isinstance(topic, FolderTopic) and not folders.exists(spark, topic.path):
        folders.create_directory(spark, topic.path)
    return topic


def _await_termination(run: StreamRun) -> None:
    with _stop_on_signal(run):
        run.wait()


@contextmanager
def _stop_on_signal(run: StreamRun) -> Iterator[None]:
    """Stop the stream on SIGINT or SIGTERM. An interrupted micro-batch is replayed on restart."""

    def handle_signal(*_: object) -> None:
        # The interrupted thread is blocked in a JVM call and cannot make another, so stop from a new thread.
        Thread(target=run.stop).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        run.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
