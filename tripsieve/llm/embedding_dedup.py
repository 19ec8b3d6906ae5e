"""Find near-duplicate embeddings: generate candidates by lattice hashing, then verify by exact cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    sqrt,
    zip_with,
)

from tripsieve.llm.collisions import Postings, find_colliding_postings
from tripsieve.llm.lattice import LatticeHash
from tripsieve.llm.tiles import find_similarity_components, with_representatives
from tripsieve.llm.workspace import workspace
from tripsieve.sources import scratch

_CONTENT_KEY = ["digest", "witness"]
# Number of vectors hashed at a time.
_CHUNK_SIZE = 1024


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 7,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with double-precision cosine similarity >= ``threshold``, and keep one per connected component.

    Each vector is indexed in every hash table, in its own cell and ``probes`` neighbouring cells. The
    tables are tuned to the number of vectors so that a pair exactly at the threshold is found with
    probability ``recall``. More similar pairs have higher recall, and pairs below the threshold are never linked.

    For each row, returns its id, ``n_links`` (number of other rows directly linked), ``component_id`` (the
    smallest reachable id, nulls last) and ``kept`` (whether its id equals ``component_id``).
    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor are
    vectors of different dimensions. Otherwise, identical vectors, including duplicate rows, are always linked.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    with workspace(vectors.sparkSession) as work:
        scaled_df = work.store(_rescale_vectors(vectors, id_col, vector_col))
        unique_vectors = scaled_df.filter("values IS NOT NULL").groupBy(*_CONTENT_KEY)
        unique_vectors = unique_vectors.agg(
            first("values").alias("values"),
            count("*").alias("copies"),
            F.min("id").alias("first"),
        )
        unique_vectors, stats = work.measure(
            unique_vectors.withColumn("item", monotonically_increasing_id())
        )

        hasher = LatticeHash.tuned(threshold, stats["rows"], recall, probes, seed)
        expected_postings = stats["rows"] * hasher.tables * (probes + 1)
        postings = work.store(
            find_colliding_postings(
                unique_vectors.select("item", "values"),
                partial(_generate_postings, hasher),
                expected_postings,
            )
        )
        components = find_similarity_components(
            work,
            postings,
            unique_vectors,
            partial(_meets_cosine_threshold, threshold),
            partial(_within_pivot_radius, threshold),
        )

        component_id = coalesce("leader", "id")
        result_df = with_representatives(
            work, scaled_df, unique_vectors, components, _CONTENT_KEY
        ).select(
            col("id").alias(id_col),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return scratch.stored(work.gathered(result_df))


def _rescale_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Scale vectors by a power of two, which prevents overflow and preserves cosines. Invalid vectors become null."""
    df = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("raw"),
    )
    df = df.withColumn(
        "largest",
        expr("array_max(transform(raw, x -> coalesce(abs(x), double('NaN'))))"),
    )
    scale_expr = "IF(largest > 0 AND largest < double('inf'), pow(2, least(floor(log2(largest)), 1023)), NULL)"
    df = df.withColumn("unit", expr(scale_expr))
    df = df.selectExpr(
        "id", "IF(unit IS NULL, NULL, transform(raw, x -> x / unit)) AS values"
    )
    return df.selectExpr(
        "*", "xxhash64(values) AS digest", "xxhash64(1, values) AS witness"
    )


def _generate_postings(
    hasher: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Postings]:
    for chunk in (
        batch[start : start + _CHUNK_SIZE]
        for batch in batches
        for start in range(0, len(batch), _CHUNK_SIZE)
    ):
        item_ids = chunk["item"].to_numpy()
        for indices, matrix in _matrices_by_dimension(
            chunk["values"].to_numpy(zero_copy_only=False)
        ).values():
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for table_index in range(hasher.tables):
                keys = hasher.keys(unit_vectors, table_index)
                yield {
                    "key": keys.ravel(),
                    "item": np.repeat(item_ids[indices], keys.shape[1]),
                }


def _meets_cosine_threshold(
    threshold: float, hosts: list[np.ndarray], probes: list[np.ndarray]
) -> np.ndarray:
    is_similar = np.zeros((len(probes), len(hosts)), bool)
    hosts_by_dim = _matrices_by_dimension(hosts)
    probes_by_dim = _matrices_by_dimension(probes)
    for dim in hosts_by_dim.keys() & probes_by_dim.keys():
        (probe_indices, probe_matrix), (host_indices, host_matrix) = (
            probes_by_dim[dim],
            hosts_by_dim[dim],
        )
        norms = np.outer(
            np.linalg.norm(probe_matrix, axis=1), np.linalg.norm(host_matrix, axis=1)
        )
        is_similar[probe_indices[:, None], host_indices] = (
            probe_matrix @ host_matrix.T / norms >= threshold
        )
    return is_similar


def _matrices_by_dimension(
    vectors: list[np.ndarray],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning each group's indices and stacked matrix."""
    dims = np.array([len(vector) for vector in vectors])
    indices_by_dim = {dim: np.flatnonzero(dims == dim) for dim in set(dims.tolist())}
    return {
        dim: (indices, np.stack([vectors[i] for i in indices]))
        for dim, indices in indices_by_dim.items()
    }


def _within_pivot_radius(threshold: float, vector: Column, pivot: Column) -> Column:
    """Check that ``vector`` is safely within half the threshold angle of ``pivot``. Any two such vectors are linked."""

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    half_angle_cosine = ((1 + threshold) / 2) ** 0.5 + 1e-9
    return dot(vector, pivot) >= half_angle_cosine * sqrt(
        dot(vector, vector) * dot(pivot, pivot)
    )
