"""Streaming anomaly detector: validate, score, store and route each message.

Each message is written exactly once to the lake or the rejects table, and each anomaly gets one alert line.
Scored trips are also published at least once to the alerts or normal topic. Processing is row-wise,
so it scales with the number of input partitions and is not affected by key skew.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tripsieve.forest.model import Forest
from tripsieve.operators import detection, wire
from tripsieve.reports.contents import alert_line
from tripsieve.schema import (
    PARTITION_OFFSET_SCHEMA,
    ARRIVAL_ORDER,
    REJECTED_MESSAGE_SCHEMA,
    SCORED_TRIP_SCHEMA,
    Schema,
)
from tripsieve.sources.batches import BatchLake, BatchTable
from tripsieve.sources.scratch import cached
from tripsieve.sources.topics import (
    ALERTS_TOPIC,
    NORMAL_TOPIC,
    FolderTopic,
    StartPosition,
    Topic,
)
from tripsieve.streaming.runs import StreamRun, Schedule, run_concurrently

log = logging.getLogger(__name__)

METRICS_LAYOUT: Schema = {
    "total": "bigint",
    "anomalies": "bigint",
    "rejected": "bigint",
    "rate_pct": "double",
}
ALERT_LINES_LAYOUT: Schema = {
    **PARTITION_OFFSET_SCHEMA,
    "trip_id": "string",
    "alert_line": "string",
}


@dataclass(frozen=True)
class Outputs:
    """The detector's output tables and topics."""

    lake: BatchLake
    rejects: BatchTable
    metrics: BatchTable
    alert_lines: BatchTable
    alerts: Topic
    normal: Topic

    @classmethod
    def under(
        cls, base_path: str, alerts: Topic | None = None, normal: Topic | None = None
    ) -> "Outputs":
        """Define the four tables under ``base_path``. Topics default to directories under the same path."""
        return cls(
            lake=BatchLake(
                f"{base_path}/lake", {**PARTITION_OFFSET_SCHEMA, **SCORED_TRIP_SCHEMA}
            ),
            rejects=BatchTable(f"{base_path}/rejects", REJECTED_MESSAGE_SCHEMA),
            metrics=BatchTable(f"{base_path}/metrics", METRICS_LAYOUT),
            alert_lines=BatchTable(f"{base_path}/alert_lines", ALERT_LINES_LAYOUT),
            alerts=alerts or FolderTopic(f"{base_path}/{ALERTS_TOPIC}"),
            normal=normal or FolderTopic(f"{base_path}/{NORMAL_TOPIC}"),
        )


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one non-empty micro-batch. ``total`` counts only valid messages."""

    batch_id: int
    total: int
    anomalies: int
    rejected: int
    rate_pct: float


@dataclass(eq=False)
class InvalidMessageError(Exception):
    """Raised in strict mode when a batch contains invalid messages. Identifies the first one."""

    batch_id: int
    invalid_messages: int
    partition_no: int
    msg_offset: int
    reasons: str

    def __str__(self) -> str:
        return (
            f"Batch {self.batch_id} has {self.invalid_messages} invalid message(s); the first is at "
            f"offset {self.msg_offset} of partition {self.partition_no}: {self.reasons}"
        )


def log_batch(report: BatchReport) -> None:
    log.info(
        "Batch %(batch_id)d: %(total)d trips, %(anomalies)d anomalies (%(rate_pct).1f%%), %(rejected)d rejected",
        asdict(report),
    )


def start_detector(
    spark: SparkSession,
    topic: Topic,
    forest: Forest,
    outputs: Outputs,
    schedule: Schedule,
    *,
    start: StartPosition = "earliest",
    strict: bool = False,
    on_batch: Callable[[BatchReport], None] = log_batch,
) -> StreamRun:
    """Start the detector, or resume it from its checkpoint.

    With ``strict``, an invalid message fails the stream before any of its batch is scored or written.
    ``on_batch`` is called after a batch is written but before it is committed.
    """
    for table in (outputs.lake, outputs.rejects, outputs.metrics, outputs.alert_lines):
        table.require_checkpoint(spark, schedule.checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        report = write_batch(batch, batch_id, outputs)
        if report is not None:
            on_batch(report)

    def process_batch_strict(batch: DataFrame, batch_id: int) -> None:
        invalid_messages = wire.refused(wire.decode_and_validate(batch))
        count, first = invalid_messages.agg(
            F.count("*"), F.min(struct(*ARRIVAL_ORDER, "reasons"))
        ).first()
        if count:
            raise InvalidMessageError(
                batch_id, count, first.partition_no, first.msg_offset, first.reasons
            )
        process_batch(detection.validate_and_score(batch, forest), batch_id)

    messages = topic.stream(spark, schedule.checkpoint, start)
    if strict:
        return StreamRun(messages, process_batch_strict, schedule)
    return StreamRun(
        detection.validate_and_score(messages, forest), process_batch, schedule
    )


def write_batch(
    scored_messages: DataFrame, batch_id: int, outputs: Outputs
) -> BatchReport | None:
    """Write a batch of validated and scored messages, caching it to avoid recomputation. Skip empty outputs."""
    spark = scored_messages.sparkSession
    with cached(scored_messages) as batch:
        report = BatchReport(
            batch_id,
            *detection.with_anomaly_rate(
                batch.agg(*detection.message_count_aggregates())
            ).first(),
        )
        if not report.total and not report.rejected:
            return None
        scored = batch.filter("reasons IS NULL")
        rejected = wire.refused(batch)
        metrics = spark.range(1, numPartitions=1).select(
            *(
                lit(getattr(report, name)).cast(data_type).alias(name)
                for name, data_type in METRICS_LAYOUT.items()
            )
        )
        anomalies = detection.anomalies(scored)
        normal = detection.filter_normal_trips(scored)
        writes = [
            (report.total, lambda: outputs.lake.write(scored, batch_id)),
            (
                report.anomalies,
                lambda: outputs.alerts.publish(
                    wire.encode(anomalies, SCORED_TRIP_SCHEMA)
                ),
            ),
            (
                report.anomalies,
                lambda: outputs.alert_lines.write(
                    _with_alert_line(anomalies), batch_id
                ),
            ),
            (
                report.total - report.anomalies,
                lambda: outputs.normal.publish(wire.encode(normal, SCORED_TRIP_SCHEMA)),
            ),
            (report.rejected, lambda: outputs.rejects.write(rejected, batch_id)),
            (1, lambda: outputs.metrics.write(metrics, batch_id)),
        ]
        run_concurrently(spark, [write for row_count, write in writes if row_count])
    return report


def start_quarantine(
    spark: SparkSession, topic: Topic, rejects: BatchTable, schedule: Schedule
) -> StreamRun:
    """Stream only invalid messages, with their raw key and value, to ``rejects``. No model is required."""
    rejects.require_checkpoint(spark, schedule.checkpoint)
    return StreamRun(
        wire.refused(
            wire.decode_and_validate(topic.stream(spark, schedule.checkpoint))
        ),
        rejects.write,
        schedule,
    )


def _with_alert_line(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumn("alert_line", alert_line())
