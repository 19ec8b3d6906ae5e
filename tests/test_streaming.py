"""Tests for streaming jobs, driven one micro-batch at a time. Invalid messages here are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    OVERPRICED_FIELDS,
    make_alert,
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
    collect_rows,
    run_reference_query,
)
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.publish import id_collision_table, start_publisher
from tripsieve.operators import wire
from tripsieve.plans.streams import queries
from tripsieve.schema import SCORED_TRIP_SCHEMA, TRIP_SCHEMA
from tripsieve.sources import folders
from tripsieve.sources.dataset import SCORED_TRIPS_TABLE_SCHEMA, Dataset
from tripsieve.sources.topics import FolderTopic, offsets_for_timestamp
from tripsieve.streaming import bursts, dedup, releases, replay, totals, windows
from tripsieve.streaming.detector import (
    BatchReport,
    InvalidMessageError,
    Outputs,
    start_detector,
)
from tripsieve.streaming.progress import ProgressLog
from tripsieve.streaming.reconcile import reconcile
from tripsieve.streaming.runs import StreamRun, Schedule


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def crashing_after_write(table):
    """Return a copy of the table that raises SimulatedCrash after every write."""

    class CrashingTable(type(table)):
        def write(self, df, batch_id):
            super().write(df, batch_id)
            crash()

    return CrashingTable(**vars(table))


@pytest.fixture
def topic(spark, folder):
    folders.create_directory(spark, f"{folder}/input")
    return FolderTopic(f"{folder}/input")


@pytest.fixture
def send(spark, topic):
    return (
        lambda *messages: make_messages_df(spark, messages)
        .coalesce(2)
        .write.parquet(topic.path, mode="append")
    )


@pytest.fixture
def schedule(folder):
    return Schedule.catch_up(folder)


@pytest.fixture
def outputs(folder):
    return Outputs.under(f"{folder}/out")


@pytest.fixture
def detect(spark, topic, forest, outputs, schedule):
    def run_detector(**options):
        reports = []
        start_detector(
            spark,
            topic,
            forest,
            outputs,
            schedule,
            **{"on_batch": reports.append} | options,
        ).wait()
        return reports

    return run_detector


def test_routes_valid_messages_to_lake_and_one_topic_and_invalid_to_rejects(
    spark, send, detect, outputs
):
    malformed_message = make_message(3, b"\xff{", key=b"\x00k")
    send(
        make_payload(trip_id="a"),
        make_payload(trip_id="b", **OVERPRICED_FIELDS),
        make_payload(trip_id="a"),
        malformed_message,
    )
    assert detect() == [
        BatchReport(batch_id=0, total=3, anomalies=1, rejected=1, rate_pct=33.3)
    ]
    lake_rows = collect_by_key(outputs.lake.read(spark), "msg_offset")
    assert {name: lake_rows[1][name] for name in TRIP_SCHEMA} == make_trip(
        trip_id="b", **OVERPRICED_FIELDS
    )
    assert [
        (lake_rows[offset]["duration_seconds"], lake_rows[offset]["is_anomaly"])
        for offset in sorted(lake_rows)
    ] == [
        (1200, False),
        (1200, True),
        (1200, False),
    ]
    published_alerts = collect_rows(
        wire.deserialize(outputs.alerts.read(spark), SCORED_TRIP_SCHEMA)
    )
    assert published_alerts == [
        {"msg_key": "b"} | {name: lake_rows[1][name] for name in SCORED_TRIP_SCHEMA}
    ]
    assert collect_column(outputs.normal.read(spark), "msg_key") == [b"a", b"a"]
    expected_reject = malformed_message | {"reasons": "malformed", "batch_id": 0}
    assert collect_rows(outputs.rejects.read(spark)) == [expected_reject]
    assert list(outputs.metrics.read(spark).first()) == [3, 1, 1, 33.3, 0]
    expected_line = (
        "Anomaly: trip_id=b fare=$450.00 distance=0.2mi duration=20min score=-0.69"
    )
    assert collect_column(outputs.alert_lines.read(spark), "alert_line") == [
        expected_line
    ]


def test_empty_outputs_are_not_written(send, detect, folder):
    send()
    assert detect() == []
    assert not Path(folder, "out").exists()
    send(b"nonsense")
    assert detect() == [
        BatchReport(batch_id=1, total=0, anomalies=0, rejected=1, rate_pct=0.0)
    ]
    assert {path.name for path in Path(folder, "out").iterdir()} == {
        "rejects",
        "metrics",
    }


def test_detector_handles_valid_edge_case_messages(spark, send, detect, outputs):
    payment_types = ["card", "CARD", "02", "a/b=50%", "..", "é", "e\u0301"]
    payment_types += ["x" * 3000, "a\0b", "__HIVE_DEFAULT_PARTITION__"]
    extreme_payload = make_payload(
        fare_amount=1.7e308,
        trip_distance=0,
        pickup_datetime="0001-01-01T00:00:00",
        payment_type="",
    )
    send(
        *(make_payload(payment_type=payment_type) for payment_type in payment_types),
        extreme_payload,
    )
    detect()
    assert collect_column(outputs.lake.read(spark), "payment_type", "msg_offset") == [
        *payment_types,
        None,
    ]


def test_replayed_batch_is_stored_once_and_committed_batches_are_unchanged(
    spark, send, detect, outputs, folder
):
    send(make_message(0, make_payload(trip_id="a")))
    detect()
    send(make_message(1, make_payload(trip_id="b")), make_message(2, None))
    with pytest.raises(SimulatedCrash):
        detect(on_batch=crash)
    send(make_message(3, make_payload(trip_id="c", payment_type="cash")))
    assert [report.batch_id for report in detect()] == [1, 2]
    assert collect_column(outputs.lake.read(spark), "msg_offset") == [0, 1, 3]
    assert collect_column(outputs.rejects.read(spark), "msg_offset") == [2]
    assert collect_column(outputs.metrics.read(spark), "batch_id") == [0, 1, 2]
    assert collect_column(outputs.normal.read(spark), "msg_key") == [
        b"a",
        b"b",
        b"b",
        b"c",
    ]
    files_before = set(Path(folder, "out").rglob("*"))
    assert detect() == []
    assert set(Path(folder, "out").rglob("*")) == files_before


def test_reconciliation_detects_missing_duplicate_and_unexpected_messages(
    spark, send, detect, topic, outputs
):
    send(make_payload(trip_id="a"), make_payload(trip_id="b"), None)
    detect()
    send(make_message(3, make_payload()), make_message(4, make_payload()))
    outputs.rejects.write(
        wire.refused(
            wire.decode_and_validate(make_messages_df(spark, [make_message(2, None)]))
        ),
        batch_id=9,
    )
    duplicate_df = make_messages_df(spark, collect_rows(outputs.normal.read(spark))[:1])
    for output_topic in (outputs.normal, outputs.alerts):
        output_topic.publish(duplicate_df)
    assert set(map(tuple, reconcile(spark, topic, outputs).collect())) == {
        ("stored", "as_expected", 3, False),
        ("stored", "missing", 2, True),
        ("stored", "repeated", 1, True),
        ("routed", "as_expected", 2, False),
        ("routed", "repeated", 1, False),
        ("routed", "unknown", 1, True),
    }


def test_reconciliation_detects_missing_trip_with_shared_id(
    spark, send, detect, topic, outputs, folder
):
    send(make_payload(payment_type=""), make_payload(tip_amount=4))
    detect()
    faulty_outputs = replace(outputs, normal=FolderTopic(f"{folder}/faulty"))
    faulty_outputs.normal.publish(
        make_messages_df(spark, collect_rows(outputs.normal.read(spark))[:1] * 2)
    )
    for run_outputs, expected_findings in (
        (outputs, {"as_expected": 2}),
        (faulty_outputs, {"as_expected": 1, "missing": 1, "repeated": 1}),
    ):
        routed_df = reconcile(spark, topic, run_outputs).filter("promise = 'routed'")
        assert dict(routed_df.select("finding", "items").collect()) == expected_findings


def test_new_checkpoint_cannot_overwrite_existing_lake(
    spark, send, detect, topic, forest, outputs, folder
):
    send(make_payload())
    detect()
    with pytest.raises(FileExistsError):
        start_detector(
            spark, topic, forest, outputs, Schedule(f"{folder}/another", None)
        )


def test_strict_mode_reports_first_invalid_message_and_aborts_batch(
    spark, send, detect, outputs
):
    send(make_payload())
    detect(strict=True)
    send(
        make_message(1, make_payload()),
        make_message(2, None, pickup_plus(seconds=2)),
        make_message(7, make_payload(tip_amount=-1), pickup_plus(seconds=1), 3),
    )
    with pytest.raises(
        InvalidMessageError, match="offset 7 of partition 3: tip_amount:out_of_range"
    ):
        detect(strict=True)
    tables = (outputs.lake, outputs.normal, outputs.metrics, outputs.rejects)
    assert [table.read(spark).count() for table in tables] == [1, 1, 1, 0]
    assert detect() == [
        BatchReport(batch_id=1, total=1, anomalies=0, rejected=2, rate_pct=0.0)
    ]


def test_starting_at_latest_skips_backlog_only_on_first_run(
    spark, send, detect, outputs
):
    send(make_message(5, make_payload()))
    assert detect(start="latest") == []
    send(make_message(6, make_payload()), make_message(0, make_payload(), partition=1))
    detect(start="latest")
    assert collect_column(outputs.lake.read(spark), "msg_offset") == [0, 6]


def test_starting_offsets_include_later_offsets_regardless_of_timestamp(
    spark, send, detect, topic, outputs
):
    hours_by_offset = {1: -1, 2: 0, 3: -2}
    send(
        *(
            make_message(offset, make_payload(), pickup_plus(hours=hour))
            for offset, hour in hours_by_offset.items()
        ),
        make_message(9, make_payload(), pickup_plus(hours=-1), 1),
    )
    detect(start=offsets_for_timestamp(topic.read(spark), pickup_plus().isoformat()))
    assert collect_column(outputs.lake.read(spark), "msg_offset") == [2, 3]


def test_partition_idle_at_starting_timestamp_is_still_consumed(
    spark, send, detect, outputs
):
    send(
        make_message(1, make_payload(), pickup_plus(hours=-1)),
        make_message(2, make_payload()),
        make_message(3, make_payload(), pickup_plus(hours=-1), partition=1),
    )
    detect(start=pickup_plus())
    send(
        make_message(4, make_payload(), pickup_plus(hours=-2), partition=1),
        make_message(0, make_payload(), pickup_plus(hours=1), partition=2),
    )
    detect(start=pickup_plus())
    assert collect_column(outputs.lake.read(spark), "msg_offset") == [0, 2, 4]


def test_streamed_ids_are_independent_of_batching_and_later_collisions_are_reported(
    spark, topic, folder, monkeypatch
):
    monkeypatch.setattr(folders, "ROW_GROUP_BYTES", 1)
    schedule = Schedule.catch_up(folder)
    source_id = f"TXN-{1:016}"
    generated_id = f"TXN-{1:017}"
    for trips in ([(1, None), (2, source_id)], [(3, generated_id), (4, None)]):
        for row_id, trip_id in trips:
            make_trips_df(
                spark, [make_trip(row_id=row_id, trip_id=trip_id)]
            ).write.parquet(f"{folder}/trips", mode="append")
        start_publisher(spark, f"{folder}/trips", topic, schedule).wait()
    assert collect_column(wire.deserialize(topic.read(spark)), "trip_id") == [
        generated_id,
        generated_id,
        f"TXN-{4:017}",
        source_id,
    ]
    assert collect_column(
        id_collision_table(schedule.checkpoint).read(spark), "row_id"
    ) == [3]


def test_running_detector_consumes_messages_from_streaming_publisher(
    spark, topic, forest, outputs, folder
):
    detector = start_detector(
        spark, topic, forest, outputs, Schedule(f"{folder}/live", "100 milliseconds")
    )
    try:
        for trips in (
            [make_trip(trip_id=None), make_trip(passenger_count=0)],
            [make_trip(**OVERPRICED_FIELDS)],
        ):
            make_trips_df(spark, trips).write.parquet(f"{folder}/trips", mode="append")
            start_publisher(
                spark, f"{folder}/trips", topic, Schedule.catch_up(folder)
            ).wait()
            detector.query.processAllAvailable()
    finally:
        detector.query.stop()
    assert collect_column(outputs.lake.read(spark), "is_anomaly", "msg_offset") == [
        False,
        True,
    ]


def remembered(spark, schedule) -> list[str]:
    """Return the trip IDs in the deduplication state after the last committed batch."""
    state_store = dedup.DedupStateStore(spark, schedule.checkpoint)
    last_batch_id = max(
        int(path.name) for path in Path(schedule.checkpoint, "commits").glob("[0-9]*")
    )
    return collect_column(
        state_store.sightings(state_store.clock(last_batch_id)), "trip_id"
    )


def test_dedup_tracks_chained_duplicates_across_restarts_and_evicts_expired_state(
    spark, send, topic, forest, schedule, folder
):
    rng = random.Random(5)
    minutes = sorted(rng.randrange(0, 1500, 10) for _ in range(150))
    pickups = [pickup_plus(), pickup_plus(days=-400)]
    events = [
        (n, pickup_plus(minutes=minute), rng.choice("abc"), rng.choice(pickups))
        for n, minute in enumerate(minutes)
    ]
    expected, last_seen = [], {}
    for offset, arrival, *key in events:
        if (
            tuple(key) not in last_seen
            or (arrival - last_seen[tuple(key)]).total_seconds() > 3600
        ):
            expected.append(offset)
        last_seen[tuple(key)] = arrival
    tables = dedup.DedupTables.under(folder)
    for batch in (events[:40], events[40:43], events[43:]):
        send(
            *(
                make_message(
                    n, make_payload(trip_id=trip_id, pickup_datetime=pickup), arrival
                )
                for n, arrival, trip_id, pickup in batch
            )
        )
        with pytest.raises(SimulatedCrash):
            crashing_tables = replace(tables, kept=crashing_after_write(tables.kept))
            dedup.start_dedup(spark, topic, forest, crashing_tables, schedule).wait()
        dedup.start_dedup(spark, topic, forest, tables, schedule).wait()
    assert collect_column(tables.read(spark), "msg_offset") == expected
    assert len(remembered(spark, schedule)) <= 2 * len(last_seen)


def test_dedup_handles_out_of_order_messages_within_watermark_and_quarantines_late_ones(
    spark, send, topic, forest, schedule, folder
):
    tables = dedup.DedupTables.under(folder)

    def send_and_deduplicate(offset, trip_id, **arrival_delta):
        send(
            make_message(
                offset, make_payload(trip_id=trip_id), pickup_plus(**arrival_delta)
            )
        )
        dedup.start_dedup(spark, topic, forest, tables, schedule).wait()
        return collect_column(tables.read(spark), "msg_offset")

    assert send_and_deduplicate(0, "a", minutes=5) == [0]
    assert send_and_deduplicate(1, "a", minutes=3) == [1]
    assert send_and_deduplicate(2, "b", minutes=75) == [1, 2]
    assert remembered(spark, schedule) == ["a", "b"]
    assert send_and_deduplicate(3, "b", minutes=75, microseconds=1) == [1, 2]
    assert remembered(spark, schedule) == ["b", "b"]
    assert send_and_deduplicate(4, "a", minutes=65) == [1, 2]
    assert collect_column(tables.late.read(spark), "msg_offset") == [4]


def test_dedup_window_is_one_hour_inclusive_and_ignores_invalid_messages(
    spark, send, topic, forest, schedule, folder
):
    send(
        make_message(0, make_payload(tip_amount=-1), pickup_plus(minutes=-1)),
        make_message(1, make_payload(), partition=1),
        make_message(2, make_payload()),
        make_message(3, make_payload(tip_amount=9), pickup_plus(hours=1)),
        make_message(4, make_payload(), pickup_plus(hours=2, microseconds=1)),
    )
    tables = dedup.DedupTables.under(folder)
    dedup.start_dedup(spark, topic, forest, tables, schedule).wait()
    assert collect_column(tables.read(spark), "msg_offset") == [2, 4]


def test_windows_count_on_time_trips_and_quarantine_late_or_future_ones(
    spark, send, topic, forest, schedule, folder
):
    tables = windows.WindowTables.under(folder)
    batches = [
        [
            (pickup_plus(days=900), pickup_plus()),
            (pickup_plus(hours=1), pickup_plus()),
            (pickup_plus(hours=-1), pickup_plus()),
        ],
        [
            (pickup_plus(hours=-1), pickup_plus()),
            (pickup_plus(hours=-1, microseconds=-1), pickup_plus()),
        ],
        [(pickup_plus(days=1), pickup_plus(days=1))],
    ]
    offsets = iter(range(6))
    for batch in batches:
        send(
            *(
                make_message(
                    next(offsets), make_payload(pickup_datetime=pickup), arrival
                )
                for pickup, arrival in batch
            )
        )
        run = windows.start_window_rates(spark, topic, forest, tables, schedule)
        run.wait()
    rates = collect_by_key(tables.read(spark), "window_start")
    assert {start: row["trips"] for start, row in rates.items()} == {
        pickup_plus(hours=hours, minutes=-15 * slide_index): trip_count
        for hours, trip_count in {-1: 2, 1: 1, 24: 1}.items()
        for slide_index in range(4)
    }
    assert collect_column(tables.untimely.read(spark), "msg_offset") == [0, 4]
    assert not run.query.lastProgress.stateOperators
    recent_rates = collect_by_key(
        tables.read(spark, since=pickup_plus(hours=1, minutes=20).isoformat()),
        "window_start",
    )
    assert recent_rates == {
        start: row for start, row in rates.items() if start > pickup_plus(minutes=20)
    }


def test_late_alert_merges_two_bursts_and_duplicates_count_once(
    spark, schedule, folder
):
    summaries = bursts.summary_table(f"{folder}/summaries")

    def append_and_collect_bursts(*rows):
        make_lake_df(spark, [row | {"vendor_id": None} for row in rows]).write.parquet(
            f"{folder}/scored", mode="append"
        )
        bursts.start_bursts(
            folders.read_parquet_stream(
                spark, f"{folder}/scored", SCORED_TRIPS_TABLE_SCHEMA
            ),
            summaries,
            schedule,
        ).wait()
        return sorted(
            tuple(row.values())[1:]
            for row in collect_rows(bursts.read_bursts(spark, summaries))
        )

    first = pickup_plus()
    middle = pickup_plus(minutes=30)
    last = pickup_plus(minutes=60)
    beyond_gap = pickup_plus(minutes=90, microseconds=1)
    alerts = [
        make_alert(pickup_datetime=pickup) for pickup in (first, last, beyond_gap)
    ]
    before = append_and_collect_bursts(
        *alerts, make_scored_trip(pickup_datetime=middle)
    )
    assert before == [(pickup, pickup, 1, -0.7) for pickup in (first, last, beyond_gap)]
    after = append_and_collect_bursts(
        make_alert(pickup_datetime=middle), make_alert(anomaly_score=-0.9), make_alert()
    )
    assert after == [(first, last, 3, -0.9), (beyond_gap, beyond_gap, 1, -0.7)]


def test_vendor_totals_are_idempotent_on_batch_replay(
    spark, send, topic, forest, schedule, folder
):
    table = totals.vendor_table(f"{folder}/totals")
    send(
        make_message(
            0, make_payload(trip_id="last", **OVERPRICED_FIELDS), pickup_plus(hours=1)
        ),
        make_message(1, make_payload(vendor_id="")),
    )
    totals.start_vendor_totals(spark, topic, forest, table, schedule).wait()
    send(
        make_message(2, make_payload(trip_id="late", **OVERPRICED_FIELDS)),
        make_message(3, make_payload()),
    )
    with pytest.raises(SimulatedCrash):
        totals.start_vendor_totals(
            spark, topic, forest, crashing_after_write(table), schedule
        ).wait()
    totals.start_vendor_totals(spark, topic, forest, table, schedule).wait()
    assert sorted(
        tuple(row.values())
        for row in collect_rows(table.read(spark).drop("worst_score"))
    ) == [
        ("", 1, 0, 0.0, None, None),
        ("VN1", 3, 2, 900.0, pickup_plus(hours=1), "last"),
    ]


def test_slice_counts_accumulate_across_batches_regardless_of_lateness(
    spark, send, topic, forest, schedule, folder
):
    table = totals.slice_table(f"{folder}/slices")
    late_message = make_message(
        2, make_payload(**OVERPRICED_FIELDS), pickup_plus(seconds=29)
    )
    for batch in (
        [make_message(0, make_payload()), make_message(1, None, pickup_plus(days=9))],
        [late_message],
    ):
        send(*batch)
        totals.start_slice_counts(spark, topic, forest, table, schedule).wait()
    slice_counts = sorted(
        tuple(row.values()) for row in collect_rows(totals.read_slices(spark, table))
    )
    assert slice_counts == [
        (pickup_plus(), 2, 1, 0, 50.0),
        (pickup_plus(days=9), 0, 0, 1, 0.0),
    ]


def test_messages_are_scored_by_model_active_at_arrival_time(
    spark, send, topic, forest, schedule, folder
):
    store = ModelStore(spark, f"{folder}/models")
    table = releases.scored_table(f"{folder}/scored")
    for hour in (2, 1, 3, 3):
        store.release(replace(forest, trained_at=pickup_plus(hours=hour)))
    send(
        *(
            make_message(hour, make_payload(), pickup_plus(hours=hour))
            for hour in range(4)
        )
    )
    releases.start_scoring(spark, topic, store, table, schedule).wait()
    store.release(replace(forest, trained_at=pickup_plus(hours=5), threshold=-0.1))
    send(
        *(
            make_message(hour, make_payload(), pickup_plus(hours=hour))
            for hour in (4, 5)
        )
    )
    releases.start_scoring(spark, topic, store, table, schedule).wait()
    assert collect_column(table.read(spark), "model_id", "msg_offset") == [
        1,
        2,
        1,
        4,
        4,
        5,
    ]
    assert collect_column(table.read(spark), "is_anomaly", "msg_offset") == [
        False
    ] * 5 + [True]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_uses_multiple_batches_and_copies_only_archives_with_few_files(
    spark, folder, schedule, files
):
    archive = FolderTopic(f"{folder}/archive")
    batch_sizes = []
    make_messages_df(spark, [None] * 60).repartition(files).write.parquet(archive.path)
    with replay.in_batches(spark, archive, 3) as topic:
        StreamRun(
            topic.stream(spark, schedule.checkpoint),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            schedule,
        ).wait()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 60
    assert (topic.path == archive.path) == (files == 6)


def test_failed_run_logs_progress_for_all_completed_batches(
    spark, send, topic, forest, outputs, schedule, folder
):
    for offset, payload in enumerate([make_payload(), make_payload(), None]):
        send(make_message(offset, payload))
    rate_limited_topic = replace(topic, options={"maxFilesPerTrigger": "1"})
    log = ProgressLog(
        spark, f"{folder}/progress", topic.backlog_meter(spark, schedule.checkpoint)
    )
    with pytest.raises(InvalidMessageError):
        log.watch(
            start_detector(
                spark,
                rate_limited_topic,
                forest,
                outputs,
                schedule,
                strict=True,
                on_batch=log.note,
            ),
            600,
        )
    assert collect_column(log.table.read(spark), "backlog_messages", "batch_id") == [
        2,
        1,
    ]


def test_batch_latency_metrics_account_for_entire_backlog(spark, data_dir):
    batches = sorted(
        collect_rows(queries.stream_batch_latency(spark, data_dir)),
        key=lambda row: row["batch_id"],
    )
    backlog = Dataset(spark, data_dir).table("trip_messages").count()
    for batch in batches:
        backlog -= batch["messages"]
        assert batch["backlog_messages"] == backlog
        assert 0 < batch["writing_ms"] <= batch["processing_ms"]
        assert batch["messages_per_second"] == pytest.approx(
            1000 * batch["messages"] / batch["processing_ms"], rel=0.1
        )
    assert (len(batches), backlog) == (3, 0)


def test_strict_mode_query_stops_at_earliest_invalid_message(spark, data_dir):
    first_invalid = min(
        run_reference_query(data_dir, "quarantine_messages"),
        key=lambda row: row["broker_time"],
    )
    (result,) = collect_rows(queries.stream_stop_on_invalid(spark, data_dir))
    assert all(
        result[name] == first_invalid[name]
        for name in ("partition_no", "msg_offset", "reasons")
    )
    assert result["invalid_messages"] == len(
        run_reference_query(data_dir, "quarantine_messages")
    )
    assert (result["stopped"], result["batch_id"], result["lake_rows"]) == (True, 0, 0)


def test_reconciliation_counts_discrepancies_in_finished_run(spark, data_dir):
    def count_by_partition_offset(table_name):
        return Counter(
            (row["partition_no"], row["msg_offset"])
            for row in query_duckdb(data_dir, f"FROM {table_name}").to_pylist()
        )

    sent = count_by_partition_offset("run_messages")
    stored = count_by_partition_offset("run_lake") + count_by_partition_offset(
        "run_rejects"
    )
    findings = {
        row[:2]: row["items"]
        for row in queries.reconcile_finished_run(spark, data_dir).collect()
    }
    assert findings["stored", "as_expected"] == (sent & stored).total()
    assert findings["stored", "missing"] == (sent - stored).total()
    assert (
        findings["routed", "as_expected"] + findings["routed", "missing"]
        == count_by_partition_offset("run_lake").total()
    )
    assert findings["routed", "as_expected"] > 5 * findings["routed", "missing"] > 0


def test_end_to_end_detects_fare_spikes_without_data_loss(spark, data_dir):
    lake_df = queries.train_publish_detect(spark, data_dir)
    unchanged_columns = ("pickup_datetime", "vendor_id")
    source_rows = [
        {name: row[name] for name in unchanged_columns}
        for row in run_reference_query(data_dir, "validate_trips")
    ]
    assert_same_rows(collect_rows(lake_df.select(*unchanged_columns)), source_rows)
    labeled_df = lake_df.selectExpr(
        "fare_amount >= 200 AND trip_distance <= 0.5 AS spike",
        "int(is_anomaly) AS flag",
    )
    anomaly_rates = dict(labeled_df.groupBy("spike").avg("flag").collect())
    assert anomaly_rates[True] >= 0.9
    assert anomaly_rates[False] <= 0.15
