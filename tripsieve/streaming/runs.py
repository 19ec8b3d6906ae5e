"""Start checkpointed streams, await their termination, and write a batch's outputs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tripsieve.sources import scratch

DEFAULT_INTERVAL = "30 seconds"

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval.

    If ``interval`` is None, the stream processes all available input and then stops. For stateful
    streams, ``state_partitions`` defaults to the session's shuffle partition count and is fixed
    when the stream first starts.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    state_partitions: int | None = None

    @classmethod
    def catch_up(
        cls, base_path: str, state_partitions: int | None = None
    ) -> "Schedule":
        """Return an ``availableNow`` schedule with its checkpoint under ``base_path``."""
        return cls(f"{base_path}/checkpoint", None, state_partitions)


class StreamRun:
    """A running query that passes each micro-batch to ``handler`` and then frees the batch's scratch space."""

    def __init__(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        schedule: Schedule,
        mode: str = "append",
    ) -> None:
        self._handler = handler
        self._failure: Exception | None = None
        trigger = (
            {"processingTime": schedule.interval}
            if schedule.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", schedule.checkpoint
        )
        num_partitions = schedule.state_partitions
        with (
            _override_shuffle_partitions(stream.sparkSession, num_partitions)
            if num_partitions
            else nullcontext()
        ):
            self.query = writer.trigger(**trigger).foreachBatch(self._handle).start()

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Await termination and return whether the query terminated. If the handler failed, re-raise its exception."""
        try:
            return self.query.awaitTermination(timeout_seconds) is not False
        except StreamingQueryException as error:
            if self._failure is None:
                raise
            raise self._failure from error

    def stop(self) -> None:
        self.query.stop()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        try:
            with scratch.scope(batch.sparkSession):
                self._handler(batch, batch_id)
        except Exception as error:
            self._failure = error
            raise


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently. Once all finish, return their results or raise the first failure."""

    def run_with_active_session(action: Callable[[], object]) -> object:
        # New threads have no active session, which Spark needs to resolve the session's data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run_with_active_session), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Streams copy the config at startup, so it can then be restored."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
