import random

import pytest
from pyspark import SparkContext

from tripsieve.operators.components import connected_components
from tripsieve.sources.literals import create_small_dataframe

LAYERS, WIDTH = 70, 6


@pytest.mark.parametrize("cores", [1, 1000])
def test_connected_components_are_independent_of_parallelism(spark, monkeypatch, cores):
    rng = random.Random(1)
    low_nodes = rng.choices(range(LAYERS * WIDTH), k=330)
    edges = [(low, low + rng.randint(1, WIDTH), low // WIDTH) for low in low_nodes]
    edges += [(layer * WIDTH, (layer + 1) * WIDTH, layer) for layer in range(LAYERS)]
    component_by_node = {node: {node} for low, high, _ in edges for node in (low, high)}
    for low, high, _ in edges:
        merged = component_by_node[low] | component_by_node[high]
        component_by_node |= dict.fromkeys(merged, merged)

    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    edges_df = create_small_dataframe(
        spark, edges, dict.fromkeys(("low", "high", "layer"), "bigint")
    )
    actual = connected_components(edges_df, LAYERS).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )
