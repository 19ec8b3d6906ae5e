"""Compute the connected components of an edge list using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tripsieve.llm.workspace import Workspace

LINKS_PER_TASK = 250_000


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """Return a lookup from each ``node`` of the edges ``(a, b)`` to its ``component``, the smallest reachable node.

    That root node is itself omitted. In each iteration, every node takes its smallest neighbour as
    its parent, the edge to the parent is redirected to the grandparent, and all other edges are
    redirected to the parents of their endpoints, until only stars remain (based on Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The number of iterations
    is logarithmic in the length of the longest path, and adjacency lists are never materialised.
    """
    links, stats = work.measure(_canonicalise_edges(links))
    work = work.narrowed(stats["rows"] // LINKS_PER_TASK + 1)
    while True:
        symmetric_edges = links.toDF("node", "other").union(links.select("b", "a"))
        neighbours = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("parent"), F.max("other").alias("largest")
        )
        unconverged_count = expr("count_if(largest != parent)")
        parents, stats = work.measure_lookup(
            neighbours.filter("parent < node"), unsettled=unconverged_count
        )
        parents = parents.drop("largest")
        if not stats["unsettled"]:
            return parents.toDF("node", "component")
        updated_edges = links.join(parents.toDF("a", "above_a"), "a").join(
            parents.toDF("b", "above_b"), "b", "left"
        )
        updated_edges = updated_edges.selectExpr(
            "IF(above_a = b, a, above_a) AS a", "coalesce(above_b, b) AS b"
        )
        links = work.store(_canonicalise_edges(updated_edges))


def with_component(
    df: DataFrame, node: str, labels: DataFrame, name: str = "component"
) -> DataFrame:
    """Add the component id for the ``node`` column, using ``labels`` from ``connected_components``."""
    labelled_df = df.join(labels.toDF(node, "_label"), node, "left")
    return labelled_df.withColumn(name, coalesce("_label", node)).drop("_label")


def _canonicalise_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )
