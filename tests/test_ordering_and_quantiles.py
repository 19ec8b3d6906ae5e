"""Compare the distributed operators with in-memory reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import INF, NAN
from tests.support import collect_column, collect_by_key, collect_rows
from tripsieve.operators import components, joins, ordering, quantiles
from tripsieve.sources import scratch
from tripsieve.sources.literals import create_small_dataframe

GROUPED_VALUES_SCHEMA = {"name": "string", "value": "double"}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "wide": rng.normal(0, 1e4, 1001),
        "narrow": 5 + rng.random(1000) * 1e-13,
        "tied": rng.integers(0, 3, 1000).astype(float),
        "nested": np.concatenate(
            [1e6 + rng.random(100) * 10.0**-power for power in range(8)]
        ),
        "huge": np.array([-1.7e308, -1e300, 1e300, 1e301, 1.7e308]),
        "one": np.array([-0.5]),
        None: np.array([1.0, 2.0]),
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    return create_small_dataframe(
        spark,
        [*rows, ("wide", None), ("wide", NAN), ("void", None)],
        GROUPED_VALUES_SCHEMA,
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_quantiles_are_exact(values, groups, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 2)
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEYS", 2)
    probabilities = {"least": 0.0, "low": 0.05, "middle": 0.5, "greatest": 1.0}
    actual = collect_by_key(
        quantiles.quantiles(values, "value", probabilities, ["name"]), "name"
    )
    assert actual.keys() == groups.keys()
    for name, group_values in groups.items():
        assert actual[name]["n"] == len(group_values)
        expected = np.quantile(group_values, list(probabilities.values()))
        assert [actual[name][column] for column in probabilities] == pytest.approx(
            expected, rel=1e-15, abs=0
        )


def test_medians_and_nearest_ranks(values, groups):
    medians = collect_by_key(quantiles.medians(values, "value", ["name"]), "name")
    percentiles = collect_by_key(
        quantiles.values_at_ranks(
            values, "value", {"p99": quantiles.nearest_rank(99)}, ["name"]
        ),
        "name",
    )
    for name, group_values in groups.items():
        assert medians[name]["median"] == np.median(group_values)
        assert (
            percentiles[name]["p99"]
            == np.sort(group_values)[-(-99 * len(group_values) // 100) - 1]
        )


def test_refinement_terminates_with_infinite_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 1)
    sorted_values = [
        -INF,
        -1.7976931348623157e308,
        1e200,
        1.7976931348623157e308,
        INF,
        INF,
    ]
    ranks = {f"r{rank}": lambda n, rank=rank: lit(rank) for rank in range(6)}
    result_df = quantiles.values_at_ranks(
        create_small_dataframe(
            spark, [("a", v) for v in sorted_values], GROUPED_VALUES_SCHEMA
        ),
        "value",
        ranks,
    )
    assert list(result_df.first()) == [6, *sorted_values]


def test_quantiles_return_no_rows_for_empty_input(spark):
    assert (
        quantiles.quantiles(
            create_small_dataframe(spark, [], GROUPED_VALUES_SCHEMA),
            "value",
            {"q": 0.5},
        ).collect()
        == []
    )


@pytest.fixture(params=[2, 250_000], ids=["many buckets", "few buckets"])
def any_bucket_limit(request, monkeypatch):
    monkeypatch.setattr(ordering, "BROADCAST_BUCKETS", request.param)


def test_index_by_key_handles_sparse_and_extreme_keys(spark, any_bucket_limit):
    rng = random.Random(0)
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            2**63 - 2,
            *range(500),
            *(rng.getrandbits(62) for _ in range(500)),
        }
    )
    df = create_small_dataframe(
        spark, [[key] for key in rng.sample(keys, len(keys))], {"key": "bigint"}
    )
    assert collect_column(
        ordering.with_index_by_key(df, "key", "place"), "place", "key"
    ) == list(range(len(keys)))
    assert ordering.with_index_by_key(df.limit(0), "key", "place").collect() == []


def test_running_totals_continue_across_buckets_but_not_groups(spark, any_bucket_limit):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 2, 0) AS side", "id div 7 AS bucket"
    )
    totals_df = ordering.with_running_totals(
        df, {"total": col("id")}, order=["id"], bucket=col("bucket"), by=["side"]
    )
    totals = collect_column(totals_df, "total", "id")
    assert (totals[0::2], totals[1::2]) == (
        list(accumulate(range(0, 300, 2))),
        list(accumulate(range(1, 300, 2))),
    )


def test_shuffled_index_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    permutation = collect_column(
        ordering.with_shuffled_index(df, "id", "place"), "place", "id"
    )
    assert sorted(permutation) == list(range(2000))
    assert abs(np.corrcoef(permutation, range(2000))[0, 1]) < 5 / 2000**0.5
    assert (
        collect_column(
            ordering.with_shuffled_index(df.repartition(3), "id", "place"),
            "place",
            "id",
        )
        == permutation
    )
    assert (
        collect_column(
            ordering.with_shuffled_index(df, "id", "place", seed=43), "place", "id"
        )
        != permutation
    )


@pytest.mark.parametrize("limit", [0, 1, 40, 900, 5000])
@pytest.mark.parametrize("top_rows", [10, 10_000])
def test_take_first_rows_breaks_ties_by_key(spark, monkeypatch, limit, top_rows):
    monkeypatch.setattr(ordering, "TOP_ROWS", top_rows)
    df = spark.range(1000).selectExpr(
        "id", "IF(id % 3 = 0, 20, id * 37 % 101) / 7 AS lead"
    )
    expected = [
        row["id"]
        for row in sorted(collect_rows(df), key=lambda row: (row["lead"], row["id"]))
    ][: limit or None]
    actual = collect_by_key(
        ordering.take_first_rows(df, limit, "lead", "id", "place"), "place"
    )
    assert {rank: row["id"] for rank, row in actual.items()} == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("slab_layers", [2, 32])
def test_connected_components_match_bfs_on_random_layered_graph(
    spark, monkeypatch, slab_layers
):
    monkeypatch.setattr(components, "SLAB_LAYERS", slab_layers)
    rng, width, num_layers = random.Random(3), 12, 70
    edges = [(node, node + width) for node in range(0, (num_layers - 1) * width, width)]
    for low in rng.choices(range(num_layers * width), k=600):
        edges.append((low, rng.randrange(low + 1, (low // width + 2) * width)))
    neighbours = defaultdict(set)
    for low, high in edges:
        neighbours[low].add(high)
        neighbours[high].add(low)
    expected = {}
    for root in sorted(neighbours):
        frontier = {root} - expected.keys()
        while frontier:
            expected |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - expected.keys()
            )
    schema = dict.fromkeys(("low", "high", "layer"), "bigint")
    edges_df = create_small_dataframe(
        spark, [(low, high, low // width) for low, high in edges], schema
    )
    actual = collect_by_key(
        components.connected_components(edges_df, num_layers), "node"
    )
    assert {node: row["root"] for node, row in actual.items()} == expected
    assert len(set(expected.values())) > 10
