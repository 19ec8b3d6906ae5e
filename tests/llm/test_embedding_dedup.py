import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_rows, collect_column, collect_rows
from tripsieve.llm import embedding_dedup, lattice, queries, statements
from tripsieve.sources.literals import create_small_dataframe


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    return df.repartition(3).selectExpr(
        "*", "1 AS `values`", "2 AS item", "3 AS id", "4 AS kept"
    )


def l2_normalise(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(rng, matrix, cosine):
    """Generate a random vector with exactly the given cosine similarity to each unit vector in ``matrix``."""
    noise = rng.normal(size=matrix.shape)
    orthogonal = l2_normalise(
        noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosine * matrix + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(1).normal(scale=3, size=(500, 8))
    nearest = lattice.nearest_points(points)
    assert len(lattice.ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    neighbour_sq_distances = np.square((points - nearest)[:, None] - lattice.ROOTS).sum(
        axis=2
    )
    assert (
        np.square(points - nearest).sum(axis=1) <= neighbour_sq_distances.min(axis=1)
    ).all()


def test_key_length_grows_with_input_size_and_multiprobe_needs_fewer_tables():
    small_lsh, large_lsh = (
        lattice.LatticeHash.tuned(0.9, num_vectors, 0.99, 7, 0)
        for num_vectors in (10**4, 10**9)
    )
    assert small_lsh.blocks < large_lsh.blocks and small_lsh.tables < large_lsh.tables
    assert small_lsh.tables < lattice.LatticeHash.tuned(0.9, 10**4, 0.99, 0, 0).tables


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.normal(size=(1000, 64)))
    matrix = np.concatenate(
        [
            base,
            vectors_at_cosine(rng, base[:500], 0.9001),
            vectors_at_cosine(rng, base[500:], 0.8999),
        ]
    )
    result_df = embedding_dedup.find_near_duplicates(
        make_vectors_df(spark, enumerate(matrix.tolist()))
    )
    actual = np.array(collect_column(result_df, "n_links", "vec_id"))
    expected = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() == 970


@pytest.mark.usefixtures("large_input_plans")
def test_dense_cluster_with_outliers_matches_reference_sql(spark, folder):
    rng = np.random.default_rng(3)
    centre = np.repeat(l2_normalise(rng.normal(size=(1, 32))), 120, axis=0)
    cluster = vectors_at_cosine(
        rng, centre, rng.choice([0.8, 0.97, 0.99, 0.999, 1.0], size=(120, 1))
    )
    vectors_df = make_vectors_df(
        spark, enumerate([*cluster.tolist(), *rng.normal(size=(100, 32)).tolist()])
    )
    vectors_df.write.parquet(f"{folder}/embeddings.parquet")
    actual = collect_rows(
        embedding_dedup.find_near_duplicates(vectors_df, recall=0.9999)
    )
    assert_same_rows(actual, run_reference_sql(folder, statements.SIMILAR_EMBEDDINGS))


def test_invalid_vectors_never_match_and_same_direction_vectors_always_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3.0, 4.0, 0.0]),
    ]
    rows += [(None, [3e-310, 4e-310]), (23, [-3.0, -4.0])]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    expected_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    actual = embedding_dedup.find_near_duplicates(
        make_vectors_df(spark, rows)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.find_near_duplicates(make_vectors_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, statements.SIMILAR_EMBEDDINGS)
    assert_same_rows(
        collect_rows(queries.similar_embeddings(spark, data_dir)), expected
    )
