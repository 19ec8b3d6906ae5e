"""Tests for streaming invariants that hold regardless of batch count or run length. Messages are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    OVERPRICED_FIELDS,
    make_alert,
    pickup_plus,
    make_message,
    make_payload,
)
from tests.support import assert_same_rows, collect_column, collect_rows
from tripsieve.cli import main
from tripsieve.forest.store import ModelStore
from tripsieve.operators import wire
from tripsieve.plans.catalog import QUERIES
from tripsieve.schema import TRIP_SCHEMA, PREDICTION_SCHEMA
from tripsieve.sources import folders, scratch
from tripsieve.sources.batches import BatchTable, ChangeLog
from tripsieve.sources.topics import FolderTopic
from tripsieve.streaming import bursts, dedup, windows
from tripsieve.streaming.runs import StreamRun, Schedule


def write_files(folder: str, files: list[list[dict]]) -> FolderTopic:
    """Write each message list to a Parquet file and return a topic that streams one file per batch, in order."""
    Path(folder).mkdir(exist_ok=True)
    for messages in files:
        file_index = len(os.listdir(folder))
        table = pa.Table.from_pylist([row | {"msg_key": b""} for row in messages])
        pq.write_table(table, f"{folder}/{file_index}.parquet")
        os.utime(f"{folder}/{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))
    return FolderTopic(folder, {"maxFilesPerTrigger": "1"})


def make_partitioned_feed(num_partitions: int) -> list[list[dict]]:
    """Generate twelve hours of messages, one list per partition, with duplicate trips randomly spread across partitions."""
    rng = random.Random(1)
    files = [[] for _ in range(num_partitions)]
    for offset, minute in enumerate(range(0, 720, 3)):
        payload = make_payload(
            trip_id=rng.choice("abcdefgh"),
            pickup_datetime=pickup_plus(hours=minute // 180 * 3 + 1),
            **OVERPRICED_FIELDS,
        )
        partition = rng.randrange(num_partitions)
        files[partition].append(
            make_message(offset, payload, pickup_plus(minutes=minute), partition)
        )
    return files


@pytest.fixture
def rows_read(monkeypatch):
    """Record the total row count of the files selected by each `BatchTable._read_folders` call."""
    counts = []
    original_read = BatchTable._read_folders

    def read_and_count(table, spark, paths):
        counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for path in paths
                for file in Path(path).rglob("*.parquet")
            )
        )
        return original_read(table, spark, paths)

    monkeypatch.setattr(BatchTable, "_read_folders", read_and_count)
    return counts


@pytest.mark.parametrize(
    ("command", "tables"),
    [("deduplicate", dedup.DedupTables), ("window-rates", windows.WindowTables)],
)
def test_partitioned_topic_output_is_independent_of_batch_count(
    spark, forest, folder, command, tables
):
    ModelStore(spark, f"{folder}/model").save(forest)
    write_files(f"{folder}/taxi.trips", make_partitioned_feed(5))
    for files_per_trigger in (5, 1):
        cli_options = f"--model {folder}/model --topics-dir {folder} --topic-option maxFilesPerTrigger {files_per_trigger}"
        main(
            f"{command} {cli_options} --output {folder}/{files_per_trigger} --catch-up".split()
        )
    assert Path(folder, "1/checkpoint/commits/4").exists()
    single_batch_rows, multi_batch_rows = (
        collect_rows(
            tables.under(f"{folder}/{files_per_trigger}").read(spark).drop("batch_id")
        )
        for files_per_trigger in (5, 1)
    )
    assert len(single_batch_rows) >= 16
    assert_same_rows(multi_batch_rows, single_batch_rows)


def test_dedup_reads_and_state_stay_bounded_across_batches(
    spark, forest, folder, rows_read
):
    files = [
        [
            make_message(
                3 * n + k, make_payload(trip_id=f"{n}-{k}"), pickup_plus(minutes=30 * n)
            )
            for k in range(3)
        ]
        for n in range(20)
    ]
    tables = dedup.DedupTables.under(folder)
    schedule = Schedule.catch_up(folder)
    dedup.start_dedup(
        spark, write_files(f"{folder}/topic", files), forest, tables, schedule
    ).wait()
    assert tables.read(spark).count() == 60
    assert rows_read == [0, 3, 6] + [9] * 17
    assert folders.list_partition_values(
        spark, f"{schedule.checkpoint}/sightings", "batch_id"
    ) == [16, 17, 18, 19]


def test_bursts_use_no_state_operators_and_read_only_affected_days(
    spark, folder, rows_read
):
    files = [
        [
            make_message(
                n, make_payload(**make_alert(pickup_datetime=pickup_plus(days=n // 2)))
            )
        ]
        for n in range(20)
    ]
    summaries = bursts.summary_table(f"{folder}/summaries")
    schedule = Schedule.catch_up(folder)
    alerts_df = wire.deserialize(
        write_files(f"{folder}/topic", files).stream(spark, schedule.checkpoint),
        {**TRIP_SCHEMA, **PREDICTION_SCHEMA},
    )
    run = bursts.start_bursts(alerts_df, summaries, schedule)
    run.wait()
    assert collect_column(bursts.read_bursts(spark, summaries), "alerts") == [1] * 10
    assert rows_read == [0, 1] * 10 and not run.query.lastProgress.stateOperators


def test_change_log_compaction_deletes_only_its_own_batch_directories(
    spark, folder, rows_read
):
    def open_change_log():
        return ChangeLog(
            folder, {"key": "bigint", "value": "bigint"}, key=["key"], compact_every=3
        )

    for table, batch_ids in (
        (open_change_log(), range(2)),
        (open_change_log(), range(1, 11)),
    ):
        for batch_id in batch_ids:
            table.write(
                spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                    "id % 7 AS key", "id AS value"
                ),
                batch_id,
            )
    assert collect_column(open_change_log().read(spark), "value") == list(range(4, 11))
    assert folders.list_partition_values(spark, folder, "batch_id") == [
        0,
        1,
        *range(6, 11),
    ]
    assert max(rows_read) <= 7 + 2


def test_backlog_meter_scans_each_file_once(spark, folder):
    first_file, *later_files = make_partitioned_feed(3)
    measure_backlog = write_files(folder, [first_file]).backlog_meter(
        spark, checkpoint=""
    )
    assert measure_backlog(None, 5) == len(first_file) - 5
    Path(folder, "0.parquet").write_bytes(b"a second scan would fail on this")
    write_files(folder, later_files)
    assert measure_backlog(None, len(first_file)) == sum(map(len, later_files))


def test_each_batch_cleans_up_its_scratch_directories(spark, folder):
    schedule = Schedule.catch_up(folder)
    scratch_dirs = []
    stream_df = write_files(f"{folder}/topic", make_partitioned_feed(2)).stream(
        spark, schedule.checkpoint
    )
    StreamRun(
        stream_df,
        lambda batch_df, _: scratch_dirs.append(
            scratch.create_scratch_directory(spark, "test")
        ),
        schedule,
    ).wait()
    assert [folders.exists(spark, path) for path in scratch_dirs] == [False, False]


STARTS = {
    "stream_dedup_trips": 1,
    "stream_window_rates": 1,
    "stream_vendor_totals": 2,
    "resume_trip_stream": 2,
    "stream_batch_latency": 1,
    "stream_stop_on_invalid": 1,
}


@pytest.mark.parametrize("name", STARTS)
def test_query_starts_fixed_number_of_streams_and_reads_bounded_batches(
    spark, forest, folder, monkeypatch, name
):
    ModelStore(spark, folder).save(forest)
    write_files(f"{folder}/trip_messages.parquet", make_partitioned_feed(4))
    runs, original_init = [], StreamRun.__init__
    monkeypatch.setattr(
        StreamRun,
        "__init__",
        lambda run, *args, **kwargs: runs.append(run)
        or original_init(run, *args, **kwargs),
    )
    monkeypatch.setattr(folders, "ROW_GROUP_BYTES", 1)
    QUERIES[name](spark, folder)
    assert len(runs) == STARTS[name]
    last_progress = runs[-1].query.lastProgress
    assert last_progress.batchId == 3 and folder in last_progress.sources[0].description
