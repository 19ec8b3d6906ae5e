"""Edge-case tests for the reports. Typical results are compared with reference SQL elsewhere."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import (
    INF,
    NAN,
    make_alert,
    pickup_plus,
    make_lake_df,
    make_matrix_df,
    make_message,
    make_messages_df,
    make_scored_trip,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    query_duckdb,
    collect_by_key,
    collect_rows,
    run_reference_query,
    within_sampling_error,
)
from tripsieve.operators import detection
from tripsieve.plans import inputs
from tripsieve.plans.monitoring import queries as monitoring
from tripsieve.reports import contents, feed, places, trimming, vendors
from tripsieve.schema import FEATURES


def test_offset_audit_merges_ranges_across_blocks(spark):
    rng = random.Random(0)
    offsets = sorted(
        {
            base + delta
            for base in (0, 2**16, 2**17, 2**40, 2**62)
            for delta in rng.sample(range(-6, 6), 9)
        }
    )
    seconds = [rng.randrange(10**6) / 8 for _ in offsets]
    messages = [
        make_message(offset, b"abc", pickup_plus(seconds=second))
        for offset, second in zip(offsets, seconds)
    ]
    messages += [
        make_message(5, None, partition=1),
        make_message(1, b"", pickup_plus(seconds=3), 2),
        make_message(2, b"", pickup_plus(seconds=1), 2),
    ]
    audit = collect_by_key(
        feed.audit_offsets(make_messages_df(spark, messages)), "partition_no"
    )
    assert audit[0] == {
        "partition_no": 0,
        "messages": 45,
        "first_offset": offsets[0],
        "last_offset": offsets[-1],
        "gaps": sum(b - a > 1 for a, b in pairwise(offsets)),
        "missing_offsets": sum(b - a - 1 for a, b in pairwise(offsets)),
        "longest_silence_seconds": max(b - a for a, b in pairwise(seconds)),
        "value_bytes": 135,
        "load_ratio": 45 / 16,
    }
    assert [
        (audit[n]["longest_silence_seconds"], audit[n]["value_bytes"]) for n in (1, 2)
    ] == [(None, 0), (-2.0, 0)]


def test_spike_requires_more_than_twice_the_trailing_seven_day_rate(spark):
    def make_daily_trips(day_offset, num_trips, num_anomalies):
        return [
            make_scored_trip(
                pickup_datetime=pickup_plus(days=day_offset),
                vendor_id=None,
                is_anomaly=n < num_anomalies,
            )
            for n in range(num_trips)
        ]

    spikes_df = vendors.detect_rate_spikes(
        make_lake_df(
            spark,
            make_daily_trips(0, 30, 3)
            + make_daily_trips(7, 15, 3)
            + make_daily_trips(14, 7, 3)
            + make_daily_trips(22, 3, 3),
        )
    )
    assert collect_column(spikes_df, "is_spike", "pickup_day") == [
        False,
        False,
        True,
        False,
    ]
    assert collect_column(spikes_df, "prior_rate", "pickup_day") == [
        None,
        0.1,
        0.2,
        None,
    ]


def test_incidents_span_long_chains_without_wrapping_at_grid_boundary(spark):
    def make_cell_alert(hour, x, y, **overrides):
        return make_alert(
            pickup_datetime=pickup_plus(hours=hour),
            pickup_longitude=x / 1000,
            pickup_latitude=y / 1000,
            **overrides,
        )

    chained_alerts = [
        make_cell_alert(hour, -73999.5 + hour % 2, 40700.5 + abs(hour % 20 - 10))
        for hour in range(1500)
    ]
    boundary_alerts = [
        make_cell_alert(0, -73950.5, 40850),
        make_cell_alert(0, -73949.5, 40680),
        make_cell_alert(2, -73949.5, 40680),
    ]
    out_of_bounds_alerts = [
        make_cell_alert(1, -73949.5, 40679.5),
        make_cell_alert(1, NAN, 40680),
    ]
    extra_alert = make_cell_alert(0, -73998.5, 40710.5, anomaly_score=-0.9)
    incidents_df = places.group_into_incidents(
        make_lake_df(
            spark,
            [*chained_alerts, *boundary_alerts, *out_of_bounds_alerts, extra_alert],
        )
    )
    hour_starts = [pickup_plus(hours=hours, minutes=-30) for hours in range(1500)]
    assert sorted(tuple(row.values()) for row in collect_rows(incidents_df)) == [
        (hour_starts[0], -74000, 40710, hour_starts[1499], 1501, 1500, -0.9),
        (hour_starts[0], -73951, 40850, hour_starts[0], 1, 1, -0.7),
        (hour_starts[0], -73950, 40680, hour_starts[0], 1, 1, -0.7),
        (hour_starts[2], -73950, 40680, hour_starts[2], 1, 1, -0.7),
    ]


def test_route_fare_outliers_exclude_fares_exactly_at_threshold(spark):
    fares = [4.99, 5.0, 9.0, 11.0, 20.0, 20.01]
    low_volume_route_trips = [
        make_scored_trip(fare_amount=fare, dropoff_latitude=40.8)
        for fare in (1.0, 10.0, 10.0, 99.0)
    ]
    outliers_df = places.find_route_fare_outliers(
        make_lake_df(
            spark,
            [make_scored_trip(fare_amount=fare) for fare in fares]
            + low_volume_route_trips,
        )
    )
    assert (
        collect_column(outliers_df, "fare_amount"),
        collect_column(outliers_df, "route_median"),
    ) == ([4.99, 20.01], [10.0, 10.0])


def reference_trim(values):
    rounds = 0
    while rounds < 30 and values.min() < values.max():
        is_inlier = abs(values - values.mean()) <= 3 * values.std()
        if is_inlier.all():
            break
        values, rounds = values[is_inlier], rounds + 1
    return rounds, values


def test_histogram_trimming_matches_reference_implementation(spark):
    rng, n = np.random.default_rng(0), 60_000
    columns = [
        rng.standard_cauchy(n),
        rng.lognormal(0, 6, n),
        1e9 + rng.standard_t(2, n),
        1e-12 * rng.exponential(1, n),
        np.full(n, 0.1),
        rng.geometric(0.6, n).astype(float),
        np.where(np.arange(n) < 3, -1e100, 7.3),
    ]
    limits = collect_by_key(
        trimming.compute_trimmed_limits(
            make_matrix_df(spark, np.column_stack(columns))
        ),
        "feature_name",
    )
    for name, values in zip(FEATURES, columns):
        rounds, inliers = reference_trim(values)
        row = limits[name]
        assert (row["rounds"], row["kept"], row["removed"]) == (
            rounds,
            len(inliers),
            n - len(inliers),
        )
        assert (row["min_value"], row["max_value"]) == (inliers.min(), inliers.max())
        assert (row["mean_value"], row["stddev_value"]) == pytest.approx(
            (inliers.mean(), inliers.std())
        )
    assert limits[FEATURES[1]]["rounds"] == 30


def test_feature_with_infinite_value_is_not_trimmed(spark):
    limits_df = trimming.compute_trimmed_limits(
        make_matrix_df(spark, [[n] * 7 for n in (*range(50), INF)])
    )
    assert set(collect_column(limits_df, "kept")) == {51}


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    trips_df = spark.range(400_000).selectExpr(
        "string(id div 2) AS trip_id",
        "timestampadd(DAY, int(log10(id + 1)), TIMESTAMP_NTZ '2025-05-01') AS midnight",
        "timestampadd(MICROSECOND, id, midnight) AS pickup_datetime",
        "id % 20 = 19 AS is_anomaly",
    )
    exact_counts_df = trips_df.rollup(contents.pickup_day()).agg(
        *detection.trip_count_aggregates()
    )
    estimates = collect_by_key(contents.estimate_distinct_trips(trips_df), "pickup_day")
    for day, row in collect_by_key(exact_counts_df, "pickup_day").items():
        assert estimates[day]["lake_rows"] == row["trips"]
        assert estimates[day]["distinct_trips"] == pytest.approx(row["trips"], rel=0.03)
        assert estimates[day]["distinct_anomalies"] == pytest.approx(
            row["anomalies"], rel=0.03
        )
    variants = (trips_df.coalesce(1), trips_df.union(trips_df).repartition(3))
    assert_same_rows(
        *(
            collect_rows(contents.estimate_distinct_trips(df).drop("lake_rows"))
            for df in variants
        )
    )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    vendor_by_row_id = {
        row["row_id"]: row["vendor_id"]
        for row in run_reference_query(data_dir, "validate_trips")
    }
    groups = defaultdict(list)
    for row in run_reference_query(data_dir, "trip_features"):
        for name in FEATURES:
            groups[vendor_by_row_id[row["row_id"]], name].append(row[name])
    estimates = collect_rows(monitoring.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[row["vendor_id"], row["feature_name"]])
        assert row["trips"] == len(values)
        for name, probability in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            assert (values < row[name]).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.002) * len(
                values
            ) - 1


def test_daily_sample_is_unbiased_and_ignores_duplicates(spark, data_dir):
    sql = "SELECT trip_id, pickup_datetime, bool_or(is_anomaly) AS flagged FROM scored_trips GROUP BY ALL"
    stratum_by_trip = {
        (row["trip_id"], row["pickup_datetime"]): (
            row["pickup_datetime"].date(),
            row["flagged"],
        )
        for row in query_duckdb(data_dir, sql).to_pylist()
    }
    stratum_sizes = Counter(stratum_by_trip.values())
    lake_df = inputs.scored_trips(spark, data_dir)
    sample = collect_rows(contents.daily_sample(lake_df))
    sample_ranks = sorted(
        (row["pickup_day"], row["is_anomaly"], row["draw_no"]) for row in sample
    )
    assert sample_ranks == sorted(
        (*stratum, n)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 20))
    )
    assert len({(row["trip_id"], row["pickup_datetime"]) for row in sample}) == len(
        sample
    )
    assert all(
        row["stratum_trips"]
        == stratum_sizes[stratum_by_trip[row["trip_id"], row["pickup_datetime"]]]
        for row in sample
    )
    assert sum(row["weight"] for row in sample) == pytest.approx(len(stratum_by_trip))
    expected_morning_count = sum(
        min(20 / stratum_sizes[stratum], 1)
        for (_, pickup), stratum in stratum_by_trip.items()
        if pickup.hour < 12
    )
    assert within_sampling_error(
        sum(row["pickup_datetime"].hour < 12 for row in sample),
        len(sample),
        expected_morning_count / len(sample),
    )
    assert_same_rows(
        collect_rows(contents.daily_sample(lake_df.union(lake_df).repartition(5))),
        sample,
    )
