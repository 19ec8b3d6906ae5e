"""Tests for trip validation, feature extraction and trip ID assignment."""

import math
import re

import pytest

from tests.builders import (
    INF,
    NAN,
    OVERPRICED_FIELDS,
    PICKUP_TIME,
    pickup_plus,
    make_trip,
    make_trips_df,
)
from tests.support import collect_column, collect_by_key, physical_plan, collect_rows
from tripsieve.operators import features, identifiers, validation
from tripsieve.plans.intake import queries
from tripsieve.schema import FEATURES, TRIP_SCHEMA
from tripsieve.sources.literals import create_small_dataframe

VALID_TRIPS = [
    make_trip(),
    make_trip(trip_id=None),
    make_trip(passenger_count=1, tip_amount=0.0, trip_distance=0.0),
    make_trip(passenger_count=9, trip_distance=math.nextafter(-0.005, 0)),
    make_trip(
        fare_amount=-5.0,
        total_amount=2.675,
        payment_type="",
        dropoff_datetime=pickup_plus(hours=-1),
        pickup_latitude=999.0,
    ),
]
INVALID_CASES = [
    ({"passenger_count": 10}, "out_of_range"),
    ({"passenger_count": 0}, "out_of_range"),
    ({"trip_distance": -1.0}, "out_of_range"),
    ({"trip_distance": -0.005, "tip_amount": -0.004}, "out_of_range"),
    ({"trip_distance": -INF, "tip_amount": NAN, "dropoff_latitude": INF}, "not_finite"),
    *(({name: None}, "missing") for name in TRIP_SCHEMA if name != "trip_id"),
]


@pytest.fixture
def mixed(spark):
    return make_trips_df(
        spark, VALID_TRIPS + [make_trip(**changes) for changes, _ in INVALID_CASES]
    )


def test_each_row_is_either_valid_or_invalid(mixed):
    assert collect_column(validation.filter_valid_trips(mixed), "row_id") == list(
        range(len(VALID_TRIPS))
    )
    assert collect_column(validation.filter_invalid_trips(mixed), "row_id") == list(
        range(len(VALID_TRIPS), len(VALID_TRIPS) + len(INVALID_CASES))
    )


def test_validation_is_idempotent(mixed):
    valid_df = validation.filter_valid_trips(mixed)
    assert collect_by_key(valid_df, "row_id")[4]["total_amount"] == 2.67
    assert collect_rows(validation.filter_valid_trips(valid_df)) == collect_rows(
        valid_df
    )


def test_reports_first_violated_rule_for_each_invalid_field(mixed):
    violations = (
        validation.find_rule_violations(mixed)
        .select("row_id", "field_name", "broken_rule", "faults")
        .collect()
    )
    assert sorted(map(tuple, violations)) == sorted(
        (row_id, name, rule, len(changes))
        for row_id, (changes, rule) in enumerate(INVALID_CASES, len(VALID_TRIPS))
        for name in changes
    )


def test_validation_filters_are_pushed_down(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    pushed_filters = physical_plan(queries.validate_trips(spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert "GreaterThan(trip_distance,-0.005)" in pushed_filters
    assert "LessThanOrEqual(passenger_count,9)" in pushed_filters


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [15, 3.5, 1200, 2, 3, 15 / 3.5, 0.75]),
        (
            OVERPRICED_FIELDS | {"dropoff_datetime": pickup_plus(minutes=8)},
            [450, 0.2, 480, 2, 3, 2250, 56.25],
        ),
        (
            {"trip_distance": 0.0, "dropoff_datetime": PICKUP_TIME},
            [15, 0, 0, 2, 3, 1500, 1500],
        ),
        (
            {"dropoff_datetime": pickup_plus(seconds=-90.5)},
            [15, 3.5, -90.5, 2, 3, 15 / 3.5, 1500],
        ),
    ],
)
def test_computes_trip_features(spark, changes, expected):
    features_df = features.trip_matrix(make_trips_df(spark, [make_trip(**changes)]))
    assert collect_rows(features_df) == [dict(zip(FEATURES, expected, strict=True))]


def test_only_vectors_of_seven_finite_values_are_usable(spark):
    valid_vector = [-1.0, 0.5, 2.0, 3.0, 4.0, 5.0, 6.0]
    vectors = [
        valid_vector,
        None,
        [],
        valid_vector[1:],
        [*valid_vector, 7.0],
        *(
            [invalid_value, *valid_vector[1:]]
            for invalid_value in (None, NAN, INF, -INF)
        ),
    ]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors), {"vector_id": "bigint", "features": "array<double>"}
    )
    assert (
        collect_column(
            vectors_df.withColumn("usable", features.is_usable_vector()),
            "usable",
            "vector_id",
        )
        == [True] + [False] * 8
    )
    assert collect_rows(features.vector_matrix(vectors_df)) == [
        dict(zip(FEATURES, valid_vector))
    ]


def test_generated_ids_do_not_collide_with_existing_ids(spark):
    input_ids = [
        None,
        None,
        "TXN-0000000000000001",
        "TXN-00000000000000000",
        "",
        "txn-a",
        "txn-a",
    ]
    trips_df = make_trips_df(
        spark, [make_trip(trip_id=trip_id) for trip_id in input_ids]
    )
    assert (
        collect_column(
            identifiers.with_trip_ids(trips_df, min_digits=8), "trip_id", "row_id"
        )[1]
        == "TXN-00000001"
    )
    ids = collect_column(identifiers.with_trip_ids(trips_df), "trip_id", "row_id")
    assert ids == ["TXN-000000000000000000", "TXN-000000000000000001", *input_ids[2:]]


def test_assigned_ids_are_well_formed_and_unique(spark, data_dir):
    rows = collect_rows(queries.assign_trip_ids(spark, data_dir))
    assigned_ids = [row["trip_id"] for row in rows if row["assigned"]]
    assert (
        len(set(assigned_ids) - {row["given_id"] for row in rows})
        == len(assigned_ids)
        > 100
    )
    assert all(re.fullmatch("TXN-[0-9A-F]{16}", trip_id) for trip_id in assigned_ids)
    assert all(
        row["given_id"] == (None if row["assigned"] else row["trip_id"]) for row in rows
    )
