"""Record processing time, throughput and backlog for each detector micro-batch."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tripsieve.schema import Schema
from tripsieve.sources.batches import BatchTable
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.topics import BacklogMeter
from tripsieve.streaming.detector import BatchReport, log_batch
from tripsieve.streaming.runs import StreamRun

# ``processing_ms`` covers the whole trigger; ``writing_ms`` covers only processing and writing messages (``addBatch``).
PROGRESS_LAYOUT: Schema = {
    "started_at": "timestamp_ntz",
    "messages": "bigint",
    "processing_ms": "bigint",
    "writing_ms": "bigint",
    "messages_per_second": "double",
    "backlog_messages": "bigint",
}


class ProgressLog:
    """Per-batch progress log. Pass ``note`` as the detector's ``on_batch`` callback, then call ``watch`` with the run.

    Timings come from Spark's progress reports. Message counts come from the detector, because
    Spark's counts include rows that were re-read after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str, backlog_meter: BacklogMeter
    ) -> None:
        self.table = BatchTable(path, PROGRESS_LAYOUT)
        self._spark, self._backlog = spark, backlog_meter
        self._unrecorded: dict[int, int] = {}
        (self._consumed,) = (
            self.table.read(spark).agg(zeroifnull(F.sum("messages"))).first()
        )

    def note(self, report: BatchReport) -> None:
        log_batch(report)
        self._unrecorded[report.batch_id] = report.total + report.rejected

    def watch(self, run: StreamRun, poll_seconds: float = 2.0) -> None:
        """Poll until the stream terminates, writing one row per batch without blocking the stream.

        Completed batches are still recorded if the stream fails.
        """
        terminated = False
        while not terminated:
            try:
                terminated = run.wait(poll_seconds)
            finally:
                for progress in run.query.recentProgress if self._unrecorded else ():
                    if (
                        progress.batchId in self._unrecorded
                        and "addBatch" in progress.durationMs
                    ):
                        self._record(progress, self._unrecorded.pop(progress.batchId))

    def _record(self, progress: StreamingQueryProgress, message_count: int) -> None:
        self._consumed += message_count
        elapsed_ms = progress.durationMs["triggerExecution"]
        row = {
            "started_at": datetime.fromisoformat(progress.timestamp).replace(
                tzinfo=None
            ),
            "messages": message_count,
            "processing_ms": elapsed_ms,
            "writing_ms": progress.durationMs["addBatch"],
            "messages_per_second": 1000 * message_count / max(elapsed_ms, 1),
            "backlog_messages": self._backlog(progress.sources[0], self._consumed),
        }
        self.table.write(
            create_small_dataframe(
                self._spark, [[row[name] for name in PROGRESS_LAYOUT]], PROGRESS_LAYOUT
            ),
            progress.batchId,
        )
