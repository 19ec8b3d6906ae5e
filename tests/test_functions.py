import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import INF, NAN
from tests.support import collect_column, within_sampling_error
from tripsieve.functions import buckets, draws, numbers, times
from tripsieve.sources.literals import create_small_dataframe


def evaluate(spark, column_fn, data_type, *inputs):
    """Apply ``column_fn`` to input columns of ``data_type`` and return the results in input order."""
    column_names = [f"c{index}" for index in range(len(inputs))]
    rows = [[index, *values] for index, values in enumerate(zip(*inputs))]
    df = create_small_dataframe(
        spark, rows, {"place": "int"} | dict.fromkeys(column_names, data_type)
    )
    return collect_column(
        df.withColumn("result", column_fn(*map(col, column_names))), "result", "place"
    )


@pytest.mark.parametrize("places", [1, 2])
def test_rounding_matches_python_at_and_near_ties(spark, places):
    rng = random.Random(0)
    integers = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 17)
        for _ in range(800)
    ]
    ties = [(integer + 0.5) / 10**places for integer in integers]
    values = [
        value
        for tie in ties
        for value in (math.nextafter(tie, -INF), tie, math.nextafter(tie, INF))
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**exponent
        for exponent in range(-20, 308)
        for _ in range(20)
    ]
    values += [2.675, 2.665, 0.125, 0.375, -0.004, -0.005, 0.0, 1.7e308, 5e-324]
    rounded = evaluate(
        spark, lambda value: numbers.round_exact(value, places), "double", values
    )
    assert rounded == [round(value, places) for value in values]


def test_rounding_preserves_null_and_non_finite_values(spark):
    nan, *others = evaluate(
        spark,
        lambda value: numbers.round_exact(value, 2),
        "double",
        [NAN, None, INF, -INF],
    )
    assert math.isnan(nan)
    assert others == [None, INF, -INF]


def test_format_fixed_point_omits_separators_and_negative_zero(spark):
    values = [0.25, 0.35, 0.45, -0.04, -12.5, 1234567.0]
    formatted = evaluate(
        spark, lambda value: numbers.format_fixed_point(value, 1), "double", values
    )
    assert formatted == ["0.2", "0.3", "0.5", "0.0", "-12.5", "1234567.0"]


def test_format_fixed_point_is_exact_for_large_values(spark):
    rng = random.Random(4)
    values = [
        1000000000000000.125,
        1e23,
        -1.7976931348623157e308,
        2.0**63,
        0.999,
        -9.995,
        99999999999999.99,
    ]
    values += [
        rng.uniform(-10, 10) * 10.0**exponent
        for exponent in (*range(25), *range(25, 308, 9))
    ]
    formatted = evaluate(
        spark, lambda value: numbers.format_fixed_point(value, 2), "double", values
    )
    assert formatted == [f"{value:.2f}" for value in values]


def test_percent_rounds_to_one_decimal_and_handles_zero_total(spark):
    assert evaluate(
        spark, numbers.percent, "bigint", [2, 1, 0, 7], [41, 16, 0, 142]
    ) == [4.9, 6.2, 0.0, 4.9]


def test_iso_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    expected = {
        "2024-06-15T14:30:00": datetime(2024, 6, 15, 14, 30),
        "2024-06-15 14:30:00.9": datetime(2024, 6, 15, 14, 30, 0, 900000),
        "2024-06-15T14:30:00.123456789Z": datetime(2024, 6, 15, 14, 30, 0, 123456),
        "2024-06-15T02:00:00+05:30": datetime(2024, 6, 14, 20, 30),
        "2024-06-15T23:00:00.5-03:30": datetime(2024, 6, 16, 2, 30, 0, 500000),
        "2024-06-15T23:59:00+23:59": datetime(2024, 6, 15),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        *(
            "2025-02-29T00:00:00",
            "2024-13-01T00:00:00",
            "2024-06-15T24:00:00",
            "2024-06-15T14:30:60",
        ),
        *(
            "2024-06-15",
            "2024-06-15T14:30",
            "2024-6-15T14:30:00",
            "2024-06-15t14:30:00",
            "0000-01-01T00:00:00",
        ),
        *(
            " 2024-06-15T14:30:00",
            "2024-06-15T14:30:00\n",
            "2024-06-15T14:30:00.",
            "2024-06-15T14:30:00.1234567890",
        ),
        *(
            "2024-06-15T14:30:00+0530",
            "2024-06-15T14:30:00+05:60",
            "2024-06-15T14:30:00+24:00",
            "now",
            "",
            None,
        ),
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, times.parse_iso_time, "string", list(expected)),
            )
        )
        == expected
    )


def test_durations_are_signed_and_ignore_daylight_saving(spark):
    starts, ends = zip(
        (
            datetime(2024, 6, 15, 14, 30, 0, 900000),
            datetime(2024, 6, 15, 14, 50, 0, 100000),
        ),
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 30)),
        (datetime(2024, 6, 15, 14, 31, 59, 500000), datetime(2024, 6, 15, 14, 30)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(1970, 1, 1, 0, 0, 0, 250000),
        ),
    )
    assert evaluate(spark, times.seconds_between, "timestamp_ntz", starts, ends) == [
        1199.2,
        3600,
        -119.5,
        0.75,
    ]
    assert evaluate(
        spark, times.whole_seconds_between, "timestamp_ntz", starts, ends
    ) == [1200, 3600, -119, 1]
    assert evaluate(
        spark, times.whole_minutes_between, "timestamp_ntz", starts, ends
    ) == [19, 60, -1, 0]


def test_instants_round_trip_across_session_time_zone_dst_transitions(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 30),
        datetime(1900, 1, 1, 0, 0, 0, 999999),
    ]
    instants = [timestamp.replace(tzinfo=UTC) for timestamp in timestamps]
    assert evaluate(spark, times.from_instant, "timestamp", instants) == timestamps
    micros_since_year_one = [
        (timestamp - datetime.min) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert (
        evaluate(spark, times.microsecond_no, "timestamp_ntz", timestamps)
        == micros_since_year_one
    )


def test_periods_align_to_clock_boundaries(spark):
    timestamps = [
        datetime(2025, 6, 12, 0, 0, 29, 999999),
        datetime(2025, 6, 12, 0, 0, 30),
        datetime(1960, 1, 1, 0, 0, 59),
    ]
    starts = evaluate(
        spark,
        lambda ts: times.period_start(times.period_no(ts, 30), 30),
        "timestamp_ntz",
        timestamps,
    )
    assert starts == [
        datetime(2025, 6, 12),
        datetime(2025, 6, 12, 0, 0, 30),
        datetime(1960, 1, 1, 0, 0, 30),
    ]


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    first, second = (
        draws.uniform_to_int(draws.uniform(42, salt, "id"), 1, 3) for salt in ("a", "b")
    )
    counts = (
        spark.range(90_000)
        .groupBy(first.alias("a"), second.alias("b"))
        .count()
        .collect()
    )
    assert {(row.a, row.b) for row in counts} == {
        (a, b) for a in (1, 2, 3) for b in (1, 2, 3)
    }
    assert all(within_sampling_error(row["count"], 90_000, 1 / 9) for row in counts)


def test_coarse_buckets_preserve_order_across_full_double_range(spark):
    values = sorted(
        [
            -INF,
            0.0,
            INF,
            *(
                sign * 1.7**exponent
                for sign in (-1, 1)
                for exponent in range(-1300, 1300)
            ),
        ]
    )
    bucket_ids = evaluate(spark, buckets.coarse_bucket, "double", values)
    assert bucket_ids == sorted(bucket_ids)
    assert (bucket_ids[0], bucket_ids[-1]) == (
        -buckets.NUM_BUCKETS,
        buckets.NUM_BUCKETS,
    )
