"""Tests for message decoding and encoding. The malformed messages are synthetic test data."""

import json
import math
import random

import pytest

from tests.builders import (
    INF,
    NAN,
    pickup_plus,
    make_messages_df,
    make_payload,
    make_trip,
    make_trips_df,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_by_key,
    physical_plan,
    collect_rows,
)
from tripsieve.operators import wire
from tripsieve.reports import feed
from tripsieve.schema import TRIP_SCHEMA, WIRE_TRIP_SCHEMA

MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b"  ",
        b"null",
        b"42",
        b'"ok"',
        b"[]",
        b"[" + make_payload() + b"]",
        b"heartbeat",
        b"\x01\xc3(",
    ),
    *(
        make_payload()[:-1],
        make_payload() + b" x",
        make_payload() + b"]",
        make_payload() * 2,
        make_payload() + b"," + make_payload(),
    ),
    *(
        b"{'trip_id': 'a'}",
        b'{"trip_id": "a",}',
        b'{"fare_amount": 01}',
        b'{"trip_id": "\xff"}',
        b'{"x": "\\q"}',
    ),
    *(
        b'{"fare_amount": "1", "trip_id": "a\tb"}',
        b'{"fare_amount": "1", "x": [1}',
        b'{"fare_amount": NaN',
    ),
    *(
        make_payload() + b'],"closed":true}',
        make_payload() + b'],"x":[1',
        make_payload() + b",{}]}",
        b'{}],"values":[{},' + make_payload(),
    ),
    *(
        b'{1: 2, "tip_amount": "x"}',
        b'{"tip_amount": "x", "a": 1.}',
        b'{"' + b"k" * 60_000 + b'\\q": 1}',
    ),
]


def reference_decode(value: bytes | None) -> dict:
    """Compute the expected output of ``decode`` using Python's JSON parser."""
    try:
        parsed = json.loads(value.decode())
    except (AttributeError, ValueError):
        parsed = None
    fields = parsed if isinstance(parsed, dict) else {}
    row = {"malformed": not isinstance(parsed, dict)}
    for name, data_type in WIRE_TRIP_SCHEMA.items():
        field_value = fields.get(name)
        if data_type == "double":
            row[name] = (
                float(field_value) if type(field_value) in (int, float) else None
            )
        else:
            row[name] = (
                field_value
                if isinstance(field_value, str | None)
                else json.dumps(field_value, separators=(",", ":"))
            )
    return row


def assert_decodes_like_python(spark, payloads):
    decoded_df = wire.decode(make_messages_df(spark, payloads)).select(
        "msg_offset", "malformed", *WIRE_TRIP_SCHEMA
    )
    assert_same_rows(
        collect_rows(decoded_df),
        [
            {"msg_offset": offset} | reference_decode(payload)
            for offset, payload in enumerate(payloads)
        ],
    )


def test_anything_but_one_json_object_is_malformed(spark):
    assert all(reference_decode(payload)["malformed"] for payload in MALFORMED_PAYLOADS)
    assert_decodes_like_python(spark, MALFORMED_PAYLOADS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    edge_values = [
        "1.5",
        "NaN",
        "-Infinity",
        "",
        True,
        [1.5],
        {"usd": 2},
        None,
        NAN,
        INF,
        -INF,
        2,
        10**30,
        'say "s" \\',
    ]
    payloads = [
        make_payload(**{name: value})
        for name in ("tip_amount", "vendor_id")
        for value in edge_values
    ]
    assert_decodes_like_python(spark, payloads)


def test_decode_matches_exact_top_level_keys_and_keeps_last_duplicate(spark):
    payloads = [
        b"{}",
        b' \n{ "Trip_Id" : "a", "meter" : {"trip_id": "b", "fare_amount": 1} }\t',
        b'{"trip\\u005fid": "caf\\u00e9 \\ud83d\\ude95", "tip_amount": "x"}',
        b'{"fare_amount": 1, "fare_amount": 2, "trip_id": "a", "trip_id": null}',
        b'{"fare_amount": 1, "fare_amount": "x", "tip_amount": "x", "tip_amount": 2}',
        b'{"fare_amount": "\\u004eaN", "tip_amount": 1e999}',
        make_payload(note='"quoted" \\ ' * 20_000, fare_amount="15"),
    ]
    assert_decodes_like_python(spark, payloads)


def test_numbers_in_string_fields_keep_original_formatting(spark):
    literals = [
        "2",
        "2.50",
        "-0",
        "1e400",
        "12345678901234567890.5",
        "1E+2",
        '[1.10,"n1",{"s":-2e0}]',
    ]
    payloads = [f'{{"trip_id": {literal}}}'.encode() for literal in literals]
    assert (
        collect_column(
            wire.decode(make_messages_df(spark, payloads)), "trip_id", "msg_offset"
        )
        == literals
    )


def test_ignores_oversized_keys_and_numbers_and_reports_deep_nesting(spark):
    extra_fields = [b'"' + b"k" * 60_000 + b'" : 1', b'"x": ' + b"7" * 1100]
    extra_fields += [b'"x": ' + b"[" * depth + b"]" * depth for depth in (900, 1100)]
    payloads = [
        make_payload()[:-1] + b", " + field + b"}" for field in extra_fields
    ] + [b"[" * 5000]
    reasons = collect_column(
        wire.decode_and_validate(make_messages_df(spark, payloads)),
        "reasons",
        "msg_offset",
    )
    assert reasons == [None, None, None, "nested_too_deeply", "malformed"]


def test_fuzzed_messages_decode_like_python(spark):
    rng = random.Random(1)
    payloads = []
    for _ in range(4000):
        mutated = bytearray(
            make_payload(
                tip_amount=rng.choice([3.0, "3", NAN]),
                meter={"seals": [1, "a\\", None]},
            )
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 2)] = rng.choice(
                [b"", *(bytes([c]) for c in b'"\\{}[],: 0e-\xff')]
            )
        payloads.append(bytes(mutated))
    assert_decodes_like_python(spark, payloads)


def test_coercion_truncates_passenger_count_and_rounds_amounts_except_tip(spark):
    counts = [2.7, 0.9, -0.9, 3e9, NAN, INF]
    payloads = [
        make_payload(
            passenger_count=count, fare_amount=2.675, tip_amount=2.675, total_amount=NAN
        )
        for count in counts
    ]
    rows_by_offset = collect_by_key(
        wire.coerce_types(wire.decode(make_messages_df(spark, payloads))), "msg_offset"
    )
    assert [rows_by_offset[offset]["passenger_count"] for offset in range(6)] == [
        2,
        0,
        0,
        None,
        None,
        None,
    ]
    assert (rows_by_offset[0]["fare_amount"], rows_by_offset[0]["tip_amount"]) == (
        2.67,
        2.675,
    )
    assert math.isnan(rows_by_offset[0]["total_amount"])


def test_validation_lists_all_rejection_reasons_in_order(spark):
    cases = [
        (make_payload(), None),
        (
            make_payload(
                passenger_count=9.9,
                trip_distance=-0.004,
                fare_amount=-5,
                payment_type="",
                trip_id="",
            ),
            None,
        ),
        (
            make_payload(dropoff_datetime=pickup_plus(hours=-1), pickup_latitude=999),
            None,
        ),
        (b"{", "malformed"),
        (
            make_payload(trip_id=None, passenger_count=0.9),
            "passenger_count:out_of_range,trip_id:missing",
        ),
        (
            make_payload(tip_amount=-0.004, trip_distance=-0.005),
            "tip_amount:out_of_range,trip_distance:out_of_range",
        ),
        (
            make_payload(tip_amount=-INF, fare_amount="15"),
            "fare_amount:missing,tip_amount:not_finite",
        ),
        (
            make_payload(pickup_datetime="soon", passenger_count=NAN),
            "passenger_count:missing,pickup_datetime:missing",
        ),
    ]
    payloads, reasons = zip(*cases)
    validated_df = wire.decode_and_validate(make_messages_df(spark, payloads))
    assert collect_column(validated_df, "reasons", "msg_offset") == list(reasons)
    assert collect_column(wire.accepted(validated_df), "msg_offset") == [0, 1, 2]
    assert collect_column(
        wire.refused(validated_df), "msg_value", "msg_offset"
    ) == list(payloads[3:])


def test_encoded_trips_are_plain_json_and_round_trip(spark):
    trips = [
        make_trip(),
        make_trip(
            trip_id="",
            vendor_id=' é "x"\n',
            pickup_datetime=pickup_plus(microseconds=1),
            tip_amount=1e-7 / 3,
        ),
    ]
    encoded_df = wire.encode(make_trips_df(spark, trips))
    parsed_payload = json.loads(collect_by_key(encoded_df, "msg_key")[b""]["msg_value"])
    assert list(parsed_payload) == list(TRIP_SCHEMA)
    assert parsed_payload["pickup_datetime"] == "2024-06-15T14:30:00.000001"
    assert collect_rows(wire.deserialize(encoded_df)) == [
        {"msg_key": row["trip_id"]} | row for row in trips
    ]
    assert (
        collect_rows(
            wire.decode_and_validate(encoded_df)
            .filter("reasons IS NULL")
            .select(*TRIP_SCHEMA)
        )
        == trips
    )


@pytest.mark.parametrize("pick", [wire.accepted, wire.refused])
def test_filters_do_not_reparse_json(spark, data_dir, pick):
    plan = physical_plan(
        pick(
            wire.decode_and_validate(
                spark.read.parquet(f"{data_dir}/trip_messages.parquet")
            )
        )
    )
    assert not any(
        "from_json" in line for line in plan.splitlines() if "Filter " in line
    )


def test_key_profile_infers_types_from_json_syntax(spark):
    payloads = [
        b'{"a": "1", "b": NaN, "c": "NaN", "d": {"x": 1}, "e": "[1]", '
        b'"f": [], "g": null, "h": false, "trip_id": "true"}',
        b'{"a": true, "a": 1, "": -Infinity, "\\u00e9": "x"}',
        b'{"a": 2}',
        *MALFORMED_PAYLOADS,
    ]
    profile = {
        (r["key_name"], r["json_type"]): r
        for r in collect_rows(feed.profile_json_keys(make_messages_df(spark, payloads)))
    }
    assert {key: row["messages"] for key, row in profile.items()} == {
        **{(name, "string"): 1 for name in ("a", "c", "e", "trip_id", "é")},
        **{("a", "number"): 2, ("b", "number"): 1, ("", "number"): 1},
        **{
            ("d", "object"): 1,
            ("f", "array"): 1,
            ("g", "null"): 1,
            ("h", "boolean"): 1,
        },
    }
    assert [key for key, row in profile.items() if row["in_schema"]] == [
        ("trip_id", "string")
    ]
