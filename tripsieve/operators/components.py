"""Connected components of a layered graph, such as adjacent cells in consecutive hours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor

from tripsieve.sources.scratch import stored

SLAB_LAYERS = 32


def connected_components(edges: DataFrame, num_layers: int) -> DataFrame:
    """Map every ``node`` with an edge to its ``root``, the smallest node ID in its component.

    An edge connects node ``low`` in ``layer`` (0 to ``num_layers - 1``) to node ``high`` in the same
    or next layer. Nodes in later layers must have larger IDs, and layer size must be bounded.

    Consecutive layers are partitioned into slabs, which are solved in parallel. Nodes shared by two
    slabs link their components, forming another layered graph with one layer per slab. The recursion
    depth is therefore logarithmic in the number of layers, regardless of component diameter. The
    first pass does most of the work, so its slabs are sized to give every core at least one.
    """
    layers_per_core = num_layers // edges.sparkSession.sparkContext.defaultParallelism
    return _find_components_by_slab(
        edges, num_layers, max(1, min(layers_per_core, SLAB_LAYERS))
    )


def _find_components_by_slab(
    edges: DataFrame, num_layers: int, layers_per_slab: int
) -> DataFrame:
    num_slabs = -(-num_layers // layers_per_slab)
    local_components = (
        edges.select("low", "high", floor(col("layer") / layers_per_slab).alias("slab"))
        .groupBy("slab")
        .applyInArrow(_find_slab_components, "node bigint, root bigint, slab bigint")
    )
    if num_slabs <= 1:
        return local_components.drop("slab")
    nodes = stored(
        local_components.groupBy("node").agg(
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.min("slab").alias("layer"),
        )
    )
    cross_slab_edges = nodes.filter("low < high").drop("node").distinct()
    merged_components = _find_components_by_slab(
        cross_slab_edges, num_slabs, SLAB_LAYERS
    ).withColumnRenamed("node", "low")
    return nodes.join(merged_components, "low", "left").select(
        "node", coalesce("root", "low").alias("root")
    )


def _find_slab_components(edges: pa.Table) -> pa.Table:
    """Run vectorised union-find: link larger roots to smaller ones and compress paths until convergence."""
    nodes, endpoints = np.unique(
        [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table(
        {
            "node": nodes,
            "root": nodes[parent],
            "slab": pa.repeat(edges["slab"][0], len(nodes)),
        }
    )
