"""Tests for repairing rejected messages. The invalid messages used here are synthetic."""

import json
import re

from tests.builders import make_messages_df, make_payload, make_trip
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_by_key,
    collect_rows,
    run_reference_query,
)
from tripsieve.operators import repair, wire
from tripsieve.plans.intake.queries import repair_quarantined_messages
from tripsieve.schema import TRIP_SCHEMA, WIRE_TRIP_SCHEMA


def test_repairs_only_unambiguous_errors(spark):
    wrong_case_payload = make_payload().replace(b"fare_amount", b"Fare_Amount")
    repairable = [
        make_payload(fare_amount="15.001", passenger_count="2"),
        wrong_case_payload,
        make_payload(FARE_AMOUNT=1, tip_amount="3e0"),
    ]
    unrepairable = [
        *(
            make_payload(fare_amount=value)
            for value in ("n/a", " 15", "15d", "0x15", "NaN", "", [15], True)
        ),
        *(
            wrong_case_payload[:-1] + suffix
            for suffix in (b', "FARE_AMOUNT": 9}', b', "fare_amount": null}')
        ),
        *(
            make_payload(fare_amount="15", passenger_count="10"),
            make_payload(trip_id=None),
            make_payload()[:-1],
            None,
        ),
    ]
    rejected_df = wire.refused(
        wire.decode_and_validate(make_messages_df(spark, repairable + unrepairable))
    )
    assert rejected_df.count() == len(repairable + unrepairable)
    repaired = collect_by_key(repair.repair_rejected_trips(rejected_df), "msg_offset")
    assert {
        offset: {name: row[name] for name in TRIP_SCHEMA}
        for offset, row in repaired.items()
    } == dict.fromkeys(range(3), make_trip())
    assert repaired[1]["reasons"] == "fare_amount:missing"


def test_repair_query_matches_reference_implementation(spark, data_dir):
    reasons = {
        (r["partition_no"], r["msg_offset"]): r["reasons"]
        for r in run_reference_query(data_dir, "quarantine_messages")
    }
    corrected_messages = []
    for message in query_duckdb(data_dir, "FROM trip_messages").to_pylist():
        if (
            reasons.get((message["partition_no"], message["msg_offset"]), "malformed")
            != "malformed"
        ):
            fields = {
                name.lower(): value
                for name, value in json.loads(message["msg_value"]).items()
            }
            for name, value in fields.items():
                if WIRE_TRIP_SCHEMA.get(name) == "double" and re.fullmatch(
                    r"-?[\d.]+", str(value)
                ):
                    fields[name] = float(value)
            corrected_messages.append(
                message | {"msg_value": json.dumps(fields).encode()}
            )
    valid_rows = collect_rows(
        wire.parse_valid_messages(make_messages_df(spark, corrected_messages)).drop(
            "broker_time"
        )
    )
    expected = [
        row | {"reasons": reasons[row["partition_no"], row["msg_offset"]]}
        for row in valid_rows
    ]
    assert expected
    assert_same_rows(
        collect_rows(repair_quarantined_messages(spark, data_dir)), expected
    )
