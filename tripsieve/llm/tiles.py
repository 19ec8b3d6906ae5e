"""Compare all items that share a key and cluster the similar ones, without materialising a row per pair.

Each item is assigned to the bucket (the ``ward`` column) of its most frequent key, and probes every
higher-numbered bucket that contains one of its keys. Any two items with a common key are therefore
compared exactly once, however many keys they share, and an item's values are shuffled once per bucket
rather than once per pair.

Buckets are processed in tiles of bounded size, each of which emits a match count and one edge per item.
In an oversized bucket, the items close to a pivot form a core. They are known to be in the same
component, so a large group of nearly identical items costs one comparison per item.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tripsieve.llm.components import connected_components, with_component
from tripsieve.llm.workspace import Workspace
from tripsieve.operators.joins import Lookup

# Maps the values of a tile's hosts (build side) and probes to a match mask, with probes as rows and hosts as columns.
Comparison = Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]
# Takes an item's values and a pivot's values, and returns whether the item belongs to the pivot's core.
CoreTest = Callable[[Column, Column], Column]

# Approximate limits on the number of values and items on each side of a tile.
TILE_VALUES = 1 << 18
TILE_ITEMS = 512

_TILE_KEYS = ["ward", "tile"]


def find_similarity_components(
    work: Workspace,
    postings: DataFrame,
    items: DataFrame,
    compare: Comparison,
    in_core: CoreTest,
) -> DataFrame:
    """Return each matched ``item`` with its match count (``links``) and component representative (``leader``).

    ``postings`` is a materialised ``(key, item)`` table. ``items`` has the columns ``item``, ``values``
    (an array), ``copies`` (the item's weight in match counts) and ``first``, whose minimum in a component
    becomes the representative. Counts are exact if all members of a core are pairwise similar.
    """
    members = _split_bucket_cores(work, _assign_buckets(work, postings, items), in_core)
    tiles = _assign_tiles(work, members, _find_probe_buckets(work, postings, members))
    tile_edges = tiles.mapInArrow(
        lambda batches: _compare_tiles(batches, compare),
        "item long, links long, root long",
    )
    core_members = members.filter("pivot IS NOT NULL")
    core_sizes = work.lookup(
        core_members.groupBy("pivot").agg(F.sum("copies").alias("size"))
    )
    core_edges = core_members.join(core_sizes, "pivot").selectExpr(
        "item", "size - copies", "pivot"
    )
    edges = work.store(tile_edges).union(core_edges)

    labels = connected_components(work, edges.selectExpr("item AS a", "root AS b"))
    match_counts = (
        edges.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(members.select("item", "first"), "item")
    )
    components = work.store(with_component(match_counts, "item", labels))
    representatives = work.lookup(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return components.join(representatives, "component").select(
        "item", "links", "leader"
    )


def with_representatives(
    work: Workspace,
    rows: DataFrame,
    items: DataFrame,
    components: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Add each row's representative (``leader``) and match count (``n_links``), or nulls if it has no matches.

    Rows are joined to ``items`` on ``keys``. Other copies of the same item also count as matches.
    """
    matched_items = items.select(*{*keys, "item"}, "copies", "first").join(
        components, "item", "left"
    )
    matched_items = matched_items.filter("copies > 1 OR links IS NOT NULL").selectExpr(
        *keys,
        "coalesce(leader, first) AS leader",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return Lookup(work.gathered(matched_items), keys).attach(rows, "left")


def _assign_buckets(
    work: Workspace, postings: DataFrame, items: DataFrame
) -> DataFrame:
    """Assign each item that shares a key an even bucket id (``ward``) that increases with the key's frequency."""
    key_counts = work.lookup(postings.groupBy("key").count().filter("count > 1"))
    key_rank = shiftleft(floor(4 * log2("count")), 53) + shiftrightunsigned(
        xxhash64("key"), 11
    )
    buckets = (
        postings.join(key_counts, "key")
        .groupBy("item")
        .agg((2 * F.max(key_rank)).alias("ward"))
    )
    weight = greatest(size("values"), lit(TILE_VALUES // TILE_ITEMS)).alias("weight")
    return work.store(
        items.join(buckets, "item").select(
            "ward", "item", "values", "copies", "first", weight
        )
    )


def _split_bucket_cores(
    work: Workspace, members: DataFrame, in_core: CoreTest
) -> DataFrame:
    """Move the core of each oversized bucket to the preceding odd bucket id and set its ``pivot``."""
    bucket_sizes = members.groupBy("ward").agg(
        F.sum("weight").alias("weight"), F.min("item").alias("item")
    )
    pivot_ids, stats = work.measure_lookup(
        bucket_sizes.filter(col("weight") > TILE_VALUES).select("item")
    )
    if not stats["rows"]:
        return members.withColumn("pivot", lit(None).cast("long"))
    pivots = work.lookup(
        members.join(pivot_ids, "item").selectExpr(
            "ward", "item AS pivot", "values AS centre"
        )
    )
    is_core = (col("item") == col("pivot")) | in_core(col("values"), col("centre"))
    with_pivots = members.join(pivots, "ward", "left")
    with_pivots = with_pivots.withColumn(
        "pivot", when(col("pivot").isNotNull() & is_core, col("pivot"))
    )
    return work.store(
        with_pivots.withColumn("ward", expr("ward - int(pivot IS NOT NULL)")).drop(
            "centre"
        )
    )


def _find_probe_buckets(
    work: Workspace, postings: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair each ``item`` with every higher-numbered bucket that contains one of its keys."""
    bucketed_postings = work.store(
        postings.join(members.select("item", "ward"), "item")
    )
    key_buckets = work.lookup(
        bucketed_postings.select("key", col("ward").alias("host")).distinct()
    )
    return (
        bucketed_postings.join(key_buckets, "key")
        .filter("host > ward")
        .select("item", col("host").alias("ward"))
        .distinct()
    )


def _assign_tiles(
    work: Workspace, members: DataFrame, probe_buckets: DataFrame
) -> DataFrame:
    """Split each bucket into a grid of member rows and probe columns, and replicate each item to its tiles."""
    assignments = members.withColumn("is_guest", lit(False)).unionByName(
        members.drop("ward")
        .join(probe_buckets, "item")
        .withColumn("is_guest", lit(True))
    )
    assignments = work.store(
        assignments.withColumn("probes", expr("is_guest OR pivot IS NULL")).drop(
            "first", "pivot"
        )
    )
    grid_sizes = assignments.groupBy("ward").agg(
        expr(
            f"ceil(sum(weight) FILTER (WHERE NOT is_guest) / {TILE_VALUES}) AS height"
        ),
        expr(f"ceil(sum(weight) FILTER (WHERE probes) / {TILE_VALUES}) AS width"),
    )
    with_coordinates = assignments.join(
        work.lookup(grid_sizes.dropna()), "ward"
    ).selectExpr(
        "*",
        "IF(is_guest, NULL, pmod(xxhash64(item), height)) AS y",
        "IF(probes, pmod(xxhash64(item), width), NULL) AS x",
    )
    host_tiles_sql = "IF(is_guest, array(), sequence(y * width, y * width + width - 1))"
    probe_tiles_sql = (
        "IF(probes, sequence(x, x + (height - 1) * width, width), array())"
    )
    replicated = with_coordinates.withColumn(
        "tile", expr(f"explode(array_union({host_tiles_sql}, {probe_tiles_sql}))")
    ).selectExpr(
        *_TILE_KEYS,
        "item",
        "values",
        "copies",
        "is_guest",
        "y <=> tile DIV width AS hosts",
        "x <=> tile % width AS probes",
    )
    return replicated.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in _iter_complete_tiles(batches):
        column_names = ("item", "copies", "is_guest", "hosts", "probes")
        items, copies, is_external, is_host, is_probe = (
            batch[name].to_numpy(zero_copy_only=False) for name in column_names
        )
        flat_values = batch["values"].values.to_numpy()
        values = [
            flat_values[start:end]
            for start, end in pairwise(batch["values"].offsets.to_pylist())
        ]
        match_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        pairs = []
        for start, end in pairwise(bounds):
            hosts, probes = start + np.flatnonzero(
                is_host[start:end]
            ), start + np.flatnonzero(is_probe[start:end])
            # Pairs from the same bucket appear in both orders, so keep only one.
            is_candidate = is_external[probes, None] | (
                items[probes, None] > items[hosts]
            )
            if is_candidate.any():
                rows, columns = np.nonzero(
                    is_candidate
                    & compare([values[i] for i in hosts], [values[i] for i in probes])
                )
                pairs.append(np.stack([probes[rows], hosts[columns]]).astype(np.int32))
        if pairs:
            edges = np.concatenate(pairs, axis=1)
            np.add.at(match_counts, edges.ravel(), copies[edges[::-1].ravel()])
            roots = _find_component_roots(roots, edges)
        yield pa.record_batch(
            {"item": items, "links": match_counts, "root": items[roots]}
        ).filter(match_counts > 0)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield each batch with the bounds of its complete tiles, carrying the last tile over to the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets, tiles = (batch[name].to_numpy() for name in _TILE_KEYS)
        bounds = [
            0,
            *(
                np.flatnonzero((np.diff(buckets) != 0) | (np.diff(tiles) != 0)) + 1
            ).tolist(),
        ]
        pending = [batch[bounds[-1] :]]
        yield batch, bounds
    yield from ((batch, [0, len(batch)]) for batch in pending)


def _find_component_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, given edges between ``edges[0]`` and ``edges[1]``."""
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0).astype(roots.dtype))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
