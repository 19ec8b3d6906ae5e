"""Deduplicate retried and re-sent trips before scoring.

A message is a duplicate if the previous message for its trip, kept or not, arrived at most an hour earlier.
Spark's built-in operators cannot express this: ``dropDuplicatesWithinWatermark`` neither extends state
expiry on a duplicate nor guarantees which copy it keeps, and a watermark silently drops late data.
The job therefore manages its own state in tables alongside the checkpoint.

Each message is classified in the batch that reads it. More data can turn a kept message into a
duplicate but never the reverse, so an earlier copy read out of order retracts the later one.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tripsieve.forest.model import Forest
from tripsieve.functions.times import microsecond_no
from tripsieve.operators import detection, wire
from tripsieve.schema import (
    PARTITION_OFFSET_SCHEMA,
    SCORED_TRIP_SCHEMA,
    TRIP_SCHEMA,
    TRIP_KEY,
    Schema,
)
from tripsieve.sources import folders
from tripsieve.sources.batches import BatchTable, ExpiringTable
from tripsieve.sources.scratch import cached
from tripsieve.sources.topics import Topic
from tripsieve.streaming.runs import StreamRun, Schedule, run_concurrently

# Allowed lateness: how far a new message's arrival time may lag behind the messages already read.
MAX_LAG_MINUTES = 10

_MINUTE_MICROS = 60_000_000
_DEDUP_WINDOW_MICROS = 60 * _MINUTE_MICROS

# One row per trip, batch and clock hour: the first message, whether it was kept, and the last arrival time.
DEDUP_STATE_LAYOUT: Schema = {
    **{name: TRIP_SCHEMA[name] for name in TRIP_KEY},
    **PARTITION_OFFSET_SCHEMA,
    "first_seen": "bigint",
    "last_seen": "bigint",
    "kept": "boolean",
}


@dataclass(frozen=True)
class DedupTables:
    """Output tables of the deduplication job. ``late`` holds scored messages that were behind the watermark."""

    kept: BatchTable
    withdrawn: BatchTable
    late: BatchTable

    @classmethod
    def under(cls, base_path: str) -> "DedupTables":
        scored_schema = {**PARTITION_OFFSET_SCHEMA, **SCORED_TRIP_SCHEMA}
        late_table = BatchTable(
            f"{base_path}/late", {**scored_schema, "broker_time": "timestamp_ntz"}
        )
        return cls(
            BatchTable(f"{base_path}/kept", scored_schema),
            BatchTable(f"{base_path}/withdrawn", PARTITION_OFFSET_SCHEMA),
            late_table,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the deduplicated scored messages, excluding retracted ones."""
        return self.kept.read(spark).join(
            self.withdrawn.read(spark), list(PARTITION_OFFSET_SCHEMA), "left_anti"
        )


@dataclass(frozen=True)
class _WatermarkState:
    """The job's progress after a batch. Times are ``microsecond_no`` values.

    ``frontier`` is the watermark: no earlier message is expected. ``remembered`` lists the ID and
    latest arrival time of each batch whose state rows can still mark a message as a duplicate.
    """

    consumed: int = 0
    newest: int = 0
    frontier: int = 0
    remembered: list[tuple[int, int]] = field(default_factory=list)


class DedupStateStore:
    """Deduplication state from one hour before the watermark onward, stored in one directory per batch."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._spark = spark
        self._table = ExpiringTable(f"{checkpoint}/sightings", DEDUP_STATE_LAYOUT)

    def clock(self, batch_id: int) -> _WatermarkState:
        return (
            _WatermarkState(
                **json.loads(folders.read_text(self._spark, self._note(batch_id)))
            )
            if batch_id >= 0
            else _WatermarkState()
        )

    def sightings(self, state: _WatermarkState) -> DataFrame:
        state_rows = self._table.read_batches(
            self._spark, [batch_id for batch_id, _ in state.remembered]
        )
        return state_rows.filter(
            col("last_seen") >= state.frontier - _DEDUP_WINDOW_MICROS
        ).drop("batch_id")

    def record(
        self,
        state_rows: DataFrame,
        batch_id: int,
        prev_state: _WatermarkState,
        next_state: _WatermarkState,
    ) -> None:
        """Save a batch's state and evict state that is no longer needed, even to replay this batch."""
        self._table.write(
            state_rows.filter(
                col("last_seen") >= next_state.frontier - _DEDUP_WINDOW_MICROS
            ),
            batch_id,
        )
        folders.write_text(
            self._spark, self._note(batch_id), json.dumps(asdict(next_state))
        )
        self._table.expire(
            self._spark, keep={batch_id - 1, batch_id, *dict(prev_state.remembered)}
        )

    def _note(self, batch_id: int) -> str:
        return f"{self._table.folder(batch_id)}/_clock.json"


def start_dedup(
    spark: SparkSession,
    topic: Topic,
    forest: Forest,
    tables: DedupTables,
    schedule: Schedule,
    max_lag_minutes: int = MAX_LAG_MINUTES,
) -> StreamRun:
    """Start a stream that deduplicates and scores messages, then writes them to ``tables``.

    A trip's state expires one hour plus ``max_lag_minutes`` after its last message, unless the topic still
    has older unread messages. The result is therefore independent of the order in which a backlog is read.
    """
    tables.kept.require_checkpoint(spark, schedule.checkpoint)
    state_store = DedupStateStore(spark, schedule.checkpoint)
    get_oldest_unread = topic.arrival_meter(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            prev_state = state_store.clock(batch_id - 1)
            count, min_arrival, max_arrival = (
                messages.agg(F.count("*"), F.min("arrival"), F.max("arrival"))
                .fillna(0)
                .first()
            )
            next_state = _advance_watermark(
                prev_state,
                batch_id,
                count,
                max_arrival,
                max_lag_minutes,
                get_oldest_unread(messages, prev_state.consumed + count),
            )

            trips = messages.filter("is_valid")
            is_late = col("arrival") < prev_state.frontier
            overlaps_batch = f"last_seen >= {min_arrival - _DEDUP_WINDOW_MICROS} AND first_seen <= {max_arrival + _DEDUP_WINDOW_MICROS}"
            with cached(
                _flag_duplicates(
                    trips.filter(~is_late),
                    state_store.sightings(prev_state).filter(overlaps_batch),
                )
            ) as classified:
                tables.kept.write(
                    detection.score_trips(classified.filter("is_new AND kept"), forest),
                    batch_id,
                )
                writes = [
                    lambda: state_store.record(
                        classified.filter("is_new"), batch_id, prev_state, next_state
                    )
                ]
                if min_arrival <= prev_state.newest:
                    writes.append(
                        lambda: tables.withdrawn.write(
                            classified.filter("is_withdrawn"), batch_id
                        )
                    )
                if min_arrival < prev_state.frontier:
                    late_trips = detection.score_trips(trips.filter(is_late), forest)
                    writes.append(lambda: tables.late.write(late_trips, batch_id))
                run_concurrently(batch.sparkSession, writes)

    validated = wire.decode_and_validate(topic.stream(spark, schedule.checkpoint))
    derived_cols = microsecond_no(col("broker_time")).alias("arrival"), isnull(
        "reasons"
    ).alias("is_valid")
    return StreamRun(
        validated.select(
            *PARTITION_OFFSET_SCHEMA, "broker_time", *TRIP_SCHEMA, *derived_cols
        ),
        process_batch,
        schedule,
    )


def _advance_watermark(
    state: _WatermarkState,
    batch_id: int,
    count: int,
    max_arrival: int,
    max_lag_minutes: int,
    oldest_unread: int | None,
) -> _WatermarkState:
    latest_seen = max(state.newest, max_arrival)
    watermark = max(
        state.frontier,
        min(latest_seen, latest_seen if oldest_unread is None else oldest_unread)
        - max_lag_minutes * _MINUTE_MICROS,
    )
    retained_batches = [
        (batch, last_seen)
        for batch, last_seen in (*state.remembered, (batch_id, max_arrival))
        if last_seen >= watermark - _DEDUP_WINDOW_MICROS
    ]
    return _WatermarkState(
        state.consumed + count, latest_seen, watermark, retained_batches
    )


def _flag_duplicates(trips: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Union each trip's first message per hour with the stored state, and set ``kept`` and ``is_withdrawn``.

    Only a trip's first message in a clock hour can be kept. Duplicates of a hot key are therefore combined
    before the shuffle, and each trip contributes at most one row per hour and batch to its task.
    """
    message_cols = [
        col("arrival").alias("first_seen"),
        *PARTITION_OFFSET_SCHEMA,
        *(name for name in TRIP_SCHEMA if name not in TRIP_KEY),
    ]
    combined = (
        trips.groupBy(*TRIP_KEY, expr(f"arrival DIV {_DEDUP_WINDOW_MICROS}"))
        .agg(
            F.min(struct(*message_cols)).alias("first"),
            F.max("arrival").alias("last_seen"),
        )
        .selectExpr(*TRIP_KEY, "first.*", "last_seen", "true AS is_new")
        .unionByName(
            state_rows.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
    )
    preceding_window = (
        Window.partitionBy(*TRIP_KEY)
        .orderBy("first_seen", *PARTITION_OFFSET_SCHEMA)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_duplicate, is_duplicate_of_new = (
        (
            F.max(last_seen).over(preceding_window)
            >= col("first_seen") - _DEDUP_WINDOW_MICROS
        ).eqNullSafe(True)
        for last_seen in (col("last_seen"), when(col("is_new"), col("last_seen")))
    )
    is_withdrawn = ~col("is_new") & col("kept") & is_duplicate_of_new
    return combined.withColumns({"is_withdrawn": is_withdrawn, "kept": ~is_duplicate})
