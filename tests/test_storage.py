"""Tests for topics, exports, the data lake and table maintenance. Corrupt files here are synthetic."""

import json
import tempfile
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming.listener import SourceProgress

from tests.builders import (
    NAN,
    OVERPRICED_FIELDS,
    pickup_plus,
    make_lake_df,
    make_message,
    make_messages_df,
    make_payload,
    make_scored_trip,
    make_trip,
    make_trips_df,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    query_duckdb,
    collect_by_key,
    physical_plan,
    collect_rows,
    run_reference_query,
)
from tripsieve.jobs import imports, publish
from tripsieve.jobs.backfill import Backfill
from tripsieve.jobs.rewrite import upsert_messages
from tripsieve.operators import upkeep, wire
from tripsieve.plans.intake import queries
from tripsieve.plans.streams.queries import publish_trip_stream
from tripsieve.schema import TRIP_SCHEMA
from tripsieve.sources import exports, lake, scratch, topics
from tripsieve.sources.dataset import SCORED_TRIPS_TABLE_SCHEMA
from tripsieve.sources.lake import VersionedLake
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.topics import FolderTopic, KafkaTopic


@pytest.mark.parametrize("publisher", [queries.publish_trips, publish_trip_stream])
def test_publishes_all_valid_trips_keyed_by_trip_id(spark, data_dir, publisher):
    assigned_ids = collect_by_key(queries.assign_trip_ids(spark, data_dir), "row_id")
    expected = [
        {name: row[name] for name in TRIP_SCHEMA}
        | dict.fromkeys(("msg_key", "trip_id"), assigned_ids[row["row_id"]]["trip_id"])
        for row in run_reference_query(data_dir, "validate_trips")
    ]
    assert_same_rows(collect_rows(publisher(spark, data_dir)), expected)


def test_publish_first_trips_selects_earliest_pickups(spark, data_dir):
    valid_rows = sorted(
        run_reference_query(data_dir, "validate_trips"),
        key=lambda row: (row["pickup_datetime"], row["row_id"]),
    )
    published = collect_by_key(queries.publish_first_trips(spark, data_dir), "send_no")
    assert len(valid_rows) > len(published) == 10_000
    for send_no, row in enumerate(valid_rows[:10_000], start=1):
        assert published[send_no]["row_id"] == row["row_id"]
        assert row["trip_id"] in (None, published[send_no]["msg_key"])


@pytest.mark.parametrize(
    ("limit", "keys"), [(3, [b"3", b"4", b"5"]), (0, [b"1", b"2", b"3", b"4", b"5"])]
)
def test_invalid_trips_do_not_count_toward_limit(spark, folder, limit, keys):
    trips = [
        make_trip(trip_id=str(n), pickup_datetime=pickup_plus(hours=-n))
        for n in range(1, 6)
    ]
    trips.append(make_trip(pickup_datetime=pickup_plus(days=-1), passenger_count=0))
    topic = FolderTopic(folder)
    assert publish.publish(
        publish.prepare_outgoing_trips(make_trips_df(spark, trips), limit), topic
    ) == len(keys)
    assert collect_column(topic.read(spark), "msg_key") == keys


def test_offsets_increase_across_publishes(spark, folder):
    topic = FolderTopic(folder)
    for trip_id in "ab":
        publish.publish(make_trips_df(spark, [make_trip(trip_id=trip_id)] * 20), topic)
    assert (
        topic.read(spark).select("partition_no", "msg_offset").distinct().count() == 40
    )
    assert (
        collect_column(topic.read(spark), "msg_key", "msg_offset")
        == [b"a"] * 20 + [b"b"] * 20
    )


def test_routing_skips_topic_with_no_matching_rows(spark, folder):
    publish.route_scored_rows(
        make_lake_df(spark, [make_scored_trip()]),
        FolderTopic(f"{folder}/alerts"),
        FolderTopic(f"{folder}/normal"),
    )
    assert [path.name for path in Path(folder).iterdir()] == ["normal"]


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic("taxi.trips", options={"maxOffsetsPerTrigger": "9"})
    common_options = {
        "kafka.bootstrap.servers": "localhost:9092",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.reader_options("latest") == common_options | {
        "subscribe": "taxi.trips",
        "startingOffsets": "latest",
    }
    starting_offsets = topics.offsets_for_timestamp(
        make_messages_df(spark, [make_message(7, None, partition=2)]), "2024-01-01"
    )
    offset_options = {
        "assign": '{"taxi.trips": [2]}',
        "startingOffsets": '{"taxi.trips": {"2": 7}}',
    }
    assert topic.reader_options(starting_offsets) == common_options | offset_options
    timestamp_options = {
        "startingTimestamp": "86400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert (
        topic.reader_options(datetime(1970, 1, 2))
        == common_options | {"subscribe": "taxi.trips"} | timestamp_options
    )
    assert (
        topic.writer_options().items()
        >= {"topic": "taxi.trips", "kafka.acks": "all", "kafka.retries": "3"}.items()
    )
    progress_offsets = {"startOffset": 0, "endOffset": 6, "latestOffset": 9}
    offsets = {
        name: {"taxi.trips": {"0": offset, "1": 4}}
        for name, offset in progress_offsets.items()
    }
    rates = dict.fromkeys(
        ("numInputRows", "inputRowsPerSecond", "processedRowsPerSecond"), 6
    )
    source_progress = SourceProgress.fromJson(
        {"description": "Kafka"} | offsets | rates
    )
    assert topic.backlog_meter(spark, checkpoint="")(source_progress, 0) == 3
    kafka_schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "key": "binary",
        "value": "binary",
    }
    kafka_df = create_small_dataframe(
        spark, [(2, 7, pickup_plus().replace(tzinfo=UTC), b"k", b"v")], kafka_schema
    )
    assert collect_rows(topics.from_kafka_columns(kafka_df)) == [
        make_message(7, b"v", pickup_plus(), 2, b"k")
    ]


def test_export_is_lossless_and_only_overwrites_previous_export(spark, folder):
    string_fields = {"trip_id": None, "vendor_id": "", "payment_type": " e\u0301\n"}
    trips = [
        make_trip(
            **string_fields,
            pickup_datetime=pickup_plus(microseconds=7),
            tip_amount=1 / 3,
        )
    ]
    for copies in (5, 2):
        exports.write_json_lines(make_trips_df(spark, trips * copies), folder)
    assert collect_rows(exports.read_json_lines(spark, folder)) == trips * 2
    Path(folder, "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        exports.write_json_lines(make_trips_df(spark, trips), folder)


def test_import_quarantines_entire_corrupt_file(spark, folder):
    def make_json_array(*items):
        return b"[\n  " + b",\n  ".join(items) + b"\n]\n"

    valid_files = {
        "a b/one.json": make_json_array(
            make_payload(), make_payload(fare_amount="15", tip_amount=NAN), b"{}"
        ),
        "none.json": b"[]",
    }
    corrupt_contents = [
        make_json_array(make_payload())[:-3],
        make_payload(),
        make_json_array(make_payload(), b"null"),
        make_json_array(b'"{}"'),
        b"null",
        b"\xff",
    ]
    corrupt_contents += [
        make_json_array() + b"x",
        make_json_array() + b', "note": 1',
        make_json_array() + b"," + make_json_array(),
        make_json_array() + b'],"x":[1',
        b"",
    ]
    valid_files |= {"UPPER.JSON": b"[]", "notes.txt": b"[]", "_SUCCESS": b""}
    hidden_files = dict.fromkeys(
        ("_c.json", "a b/.d.json"), make_json_array(make_payload())
    )
    files = (
        valid_files
        | hidden_files
        | {f"broken{n}.json": content for n, content in enumerate(corrupt_contents)}
    )
    Path(folder, "in/a b").mkdir(parents=True)
    for name, content in files.items():
        Path(folder, "in", name).write_bytes(content)
    files_df = exports.read_array_files(spark, f"{folder}/in")
    imported_df = imports.import_files(files_df, f"{folder}/trips", f"{folder}/broken")
    expected = [
        make_trip(is_valid=True),
        make_trip(fare_amount=None, tip_amount=NAN, is_valid=False),
        dict.fromkeys(TRIP_SCHEMA),
    ]
    assert_same_rows(
        collect_rows(imported_df),
        [
            {"file_name": "a b/one.json", "item_no": n, "is_valid": False} | row
            for n, row in enumerate(expected)
        ],
    )
    assert collect_column(
        spark.read.parquet(f"{folder}/broken"), "file_name"
    ) == sorted(files.keys() - valid_files.keys())
    assert collect_column(files_df, "file_name") == sorted(files.keys() - {"_SUCCESS"})


def test_array_export_overwrites_previous_export_and_round_trips(spark, folder):
    string_fields = {
        "trip_id": None,
        "vendor_id": "",
        "payment_type": ' e\u0301\n"2.50',
    }
    trips = [
        make_trip(
            **string_fields,
            pickup_datetime=pickup_plus(microseconds=7),
            tip_amount=1 / 3,
        ),
        make_trip(trip_id="1.10"),
    ]
    for copies in (5, 1):
        exports.write_array_files(
            make_trips_df(spark, trips * copies).repartition(7), f"{folder}/files"
        )
    files_df = exports.read_array_files(spark, f"{folder}/files")
    imported_df = imports.import_files(
        files_df, f"{folder}/trips", f"{folder}/broken"
    ).drop("file_name", "item_no")
    assert_same_rows(
        collect_rows(imported_df),
        [row | {"is_valid": row["trip_id"] is not None} for row in trips],
    )
    assert spark.read.parquet(f"{folder}/broken").isEmpty()


def test_export_import_round_trip_preserves_all_valid_trips(spark, data_dir):
    imported_df = queries.export_import_trips(spark, data_dir)
    expected = [
        {name: row[name] for name in TRIP_SCHEMA}
        for row in run_reference_query(data_dir, "validate_trips")
    ]
    assert_same_rows(collect_rows(imported_df.select(*TRIP_SCHEMA)), expected)
    gaps_df = imported_df.groupBy("file_name").agg(
        expr("max(item_no) + 1 - count(DISTINCT item_no) AS gaps")
    )
    assert set(collect_column(gaps_df, "gaps")) == {0}


def test_file_import_matches_message_decoding(spark, data_dir):
    items = []
    for file in query_duckdb(
        data_dir, "FROM trip_exports WHERE json_valid(file_text)"
    ).to_pylist():
        for item_no, item in enumerate(json.loads(file["file_text"])):
            items.append((file["file_name"], item_no, json.dumps(item).encode()))
    decoded_by_offset = collect_by_key(
        wire.decode_and_validate(
            make_messages_df(spark, [payload for *_, payload in items])
        ),
        "msg_offset",
    )
    expected = [
        {
            "file_name": name,
            "item_no": item_no,
            "is_valid": decoded_by_offset[offset]["reasons"] is None,
        }
        | {field: decoded_by_offset[offset][field] for field in TRIP_SCHEMA}
        for offset, (name, item_no, _) in enumerate(items)
    ]
    assert len(expected) > 500
    assert_same_rows(
        collect_rows(queries.import_json_exports(spark, data_dir)), expected
    )


def test_payment_type_filter_prunes_partitions(spark, folder):
    payment_types = [
        "card",
        "card ",
        "CARD",
        None,
        "x" * 300,
        "y" * 300,
        lake.OVERFLOW_PARTITION,
    ]
    lake.append(
        make_lake_df(
            spark,
            [
                make_scored_trip(payment_type=payment_type)
                for payment_type in payment_types
            ],
        ),
        folder,
    )
    assert sorted(
        collect_column(lake.read(spark, folder), "payment_type"), key=str
    ) == sorted(payment_types, key=str)
    for payment_type in ("card", "x" * 300, lake.OVERFLOW_PARTITION):
        assert collect_column(
            lake.read(spark, folder, SCORED_TRIPS_TABLE_SCHEMA, payment_type),
            "payment_type",
        ) == [payment_type]
    partition_filters = physical_plan(
        lake.read(spark, folder, SCORED_TRIPS_TABLE_SCHEMA, "card")
    ).partition("PartitionFilters")[2]
    assert "= card)" in partition_filters.partition("]")[0]


def test_compaction_deduplicates_trips_without_mixing_row_values(spark):
    latest = make_scored_trip(batch_id=2, pickup_longitude=-74.0, tip_amount=0.0)
    duplicates = [
        make_scored_trip(tip_amount=99.0),
        make_scored_trip(batch_id=2, pickup_longitude=None, tip_amount=50.0),
        latest,
    ]
    other_trip = make_scored_trip(pickup_datetime=pickup_plus(microseconds=1))
    compacted_df = upkeep.compact(
        make_lake_df(spark, [*duplicates, latest, other_trip])
    )
    assert_same_rows(
        collect_rows(compacted_df), [latest | {"copies": 4}, other_trip | {"copies": 1}]
    )
    assert_same_rows(
        collect_rows(upkeep.compact(compacted_df).drop("copies")), [latest, other_trip]
    )


def test_failed_rewrite_keeps_previous_version_current(spark, folder):
    versioned_lake = VersionedLake(folder)
    df = make_lake_df(spark, [make_scored_trip(batch_id=n) for n in range(9)])
    versioned_lake.publish(df)
    with pytest.raises(PySparkException):
        versioned_lake.publish(
            df.repartition(3).withColumn(
                "batch_id", expr("1 div (spark_partition_id() - 1)")
            )
        )
    assert collect_column(
        versioned_lake.read(spark, SCORED_TRIPS_TABLE_SCHEMA), "batch_id"
    ) == list(range(9))
    versioned_lake.publish(df.limit(1))
    assert versioned_lake.read(spark, SCORED_TRIPS_TABLE_SCHEMA).count() == 1


def test_upsert_uses_latest_valid_message_per_trip_and_is_idempotent(
    spark, folder, forest
):
    versioned_lake = VersionedLake(f"{folder}/lake")
    versioned_lake.publish(
        make_lake_df(
            spark,
            [
                make_scored_trip(trip_id="kept"),
                make_scored_trip(trip_id="updated", vendor_id=None),
            ],
        )
    )
    messages_df = make_messages_df(
        spark,
        [
            make_message(
                0,
                make_payload(
                    trip_id="updated", payment_type="cash", **OVERPRICED_FIELDS
                ),
                pickup_plus(seconds=1),
            ),
            make_message(1, make_payload(trip_id="updated")),
            make_message(2, make_payload(trip_id="kept", passenger_count=0)),
            make_message(3, make_payload(trip_id="inserted")),
        ],
    )
    merged_df = upsert_messages(
        versioned_lake, messages_df, forest, f"{folder}/rejects"
    )
    rows_by_id = collect_by_key(merged_df, "trip_id")
    assert [row["merge_action"] for row in rows_by_id.values()] == list(rows_by_id)
    assert [
        rows_by_id["updated"][name]
        for name in ("payment_type", "vendor_id", "is_anomaly")
    ] == ["cash", "VN1", True]
    assert collect_column(spark.read.parquet(f"{folder}/rejects"), "msg_offset") == [2]
    rerun_df = upsert_messages(versioned_lake, messages_df, forest, f"{folder}/rejects")
    assert_same_rows(
        collect_rows(rerun_df.drop("merge_action")),
        collect_rows(merged_df.drop("merge_action")),
    )
    assert collect_column(spark.read.parquet(f"{folder}/rejects"), "msg_offset") == [2]
    assert (
        set(rerun_df.columns) == {*SCORED_TRIPS_TABLE_SCHEMA, "merge_action"}
        and rows_by_id["kept"]["batch_id"] == 1
    )


def test_backfill_skips_completed_months_and_overwrites_only_reprocessed_month(
    spark, folder, forest
):
    pickups = [
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
        datetime(2025, 3, 1),
    ]
    rows = [
        *(make_trip(pickup_datetime=pickup) for pickup in pickups),
        make_trip(pickup_datetime=None),
    ]
    job = Backfill(spark, folder)
    trips_df = make_trips_df(spark, rows)
    assert job.run(trips_df, forest, max_months=1) == ["2024-12-01"]
    december_files = set(Path(job.lake_path).rglob("*.parquet"))
    assert job.run(trips_df, forest) == ["2025-01-01", "2025-03-01"]
    assert job.run(trips_df, forest) == []
    job.write_months(
        trips_df.withColumn("payment_type", lit("cash")), forest, ["2025-01-01"]
    )
    assert collect_column(job.read(), "payment_type", "row_id") == [
        "card",
        "cash",
        "card",
    ]
    assert december_files < set(Path(job.lake_path).rglob("*.parquet"))
    assert collect_column(spark.read.parquet(job.rejects_path), "reasons") == [
        "pickup_datetime:missing"
    ]


def test_backfill_resumes_after_failure_without_losing_months_or_rejects(
    spark, folder, forest
):
    rows = [
        make_trip(pickup_datetime=datetime(2025, month, 1), tip_amount=tip)
        for month in (1, 2, 3, 4)
        for tip in (1, -1)
    ]
    job = Backfill(spark, folder)
    trips_df = make_trips_df(spark, rows).repartition(1)
    failing_df = trips_df.filter("row_id < 6").withColumn(
        "row_id", expr("IF(row_id = 4, raise_error('made up'), row_id)")
    )
    with pytest.raises(PySparkException):
        job.run(failing_df, forest)
    assert collect_column(job.read(), "row_id") == [0, 2]
    assert job.run(trips_df, forest) == ["2025-03-01", "2025-04-01"]
    assert collect_column(spark.read.parquet(job.rejects_path), "row_id") == [
        1,
        3,
        5,
        7,
    ]


def test_failed_reprocessing_leaves_month_pending(spark, folder, forest):
    job = Backfill(spark, folder)
    trips_df = make_trips_df(spark, [make_trip()])
    job.run(trips_df, forest)
    with pytest.raises(ValueError, match="first day"):
        job.write_months(trips_df, forest, ["2024-06-01/.."])
    failing_df = trips_df.repartition(1).withColumn(
        "row_id", expr("1 div spark_partition_id()")
    )
    with pytest.raises(PySparkException):
        job.write_months(failing_df, forest, ["2024-06-01"])
    assert job.run(trips_df, forest) == ["2024-06-01"]
    assert job.read().count() == 1


@pytest.mark.parametrize(
    "left_in", ["", "_temporary/0/task_1_0001_m_000000/"], ids=["job done", "task done"]
)
def test_orphan_files_from_crashed_backfill_do_not_create_duplicates(
    spark, folder, forest, left_in
):
    job = Backfill(spark, folder)
    trips_df = make_trips_df(spark, [make_trip()])
    lake.append(trips_df, f"{job.lake_path}/{left_in}pickup_month=2024-06-01")
    job.run(trips_df, forest)
    assert collect_column(job.read(), "is_anomaly") == [False]


def test_temporary_table_is_stored_under_shared_root_and_deleted_on_exit(spark):
    with scratch.stored_briefly(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.is_relative_to(scratch.shared_root(spark).removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_temporary_checkpoint_dir(folder, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", folder)
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.shared_root(session) == scratch.shared_root(session)
    assert [Path(path).parent for path in checkpoint_dirs[1:]] == [Path(folder)]


def test_broadcast_hint_applies_only_to_small_lookup_tables(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100_000)
    lookup_dfs = [
        scratch.broadcast_if_small(spark.range(num_rows)) for num_rows in (10, 50_000)
    ]
    plans = [df._jdf.queryExecution().analyzed().toString() for df in lookup_dfs]
    assert ["broadcast" in plan for plan in plans] == [True, False]
