"""Fit forests on a feature matrix of any size.

Trees are built in batches of 25, identified by ``grove_no``. One scan samples a random pool of rows
for each batch, slightly larger than its trees need, and each pool is one Spark group. Shuffle size
therefore depends on the settings and not on the table size. Pools are sampled by hashing a unique
key column, so the same seed and rows give the same forest regardless of partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, sequence

from tripsieve.forest import scoring
from tripsieve.forest.growth import build_trees
from tripsieve.forest.model import DEFAULTS, Forest, ForestSettings, ModelError
from tripsieve.functions import draws
from tripsieve.operators.quantiles import quantile
from tripsieve.schema import FEATURES, NODE_SCHEMA, to_ddl

TREES_PER_POOL = 25


def fit(
    features_df: DataFrame,
    key_col: str,
    settings: ForestSettings = DEFAULTS,
    feature_names: Sequence[str] = FEATURES,
    population: int | None = None,
) -> Forest:
    """Fit a forest and calibrate its threshold on the scores of all rows.

    Pass the row count as ``population``, if known, to save a scan. The same applies to the other fit functions.
    """
    population = features_df.count() if population is None else population
    forest = fit_forest(features_df, key_col, settings, feature_names, population)
    return calibrate_threshold(
        forest,
        features_df.select(scoring.score(forest).alias("anomaly_score")),
        population,
        is_stored=False,
    )


def fit_forest(
    features_df: DataFrame,
    key_col: str,
    settings: ForestSettings = DEFAULTS,
    feature_names: Sequence[str] = FEATURES,
    population: int | None = None,
) -> Forest:
    """Fit an uncalibrated forest, which can score rows but has no threshold yet."""
    return fit_forests(features_df, key_col, [settings], feature_names, population)[0]


def fit_forests(
    features_df: DataFrame,
    key_col: str,
    variants: Sequence[ForestSettings],
    feature_names: Sequence[str] = FEATURES,
    population: int | None = None,
) -> list[Forest]:
    """Fit one uncalibrated forest per variant in a single job. Model ids start at 1."""
    population = features_df.count() if population is None else population
    if population < 2:
        raise ModelError(
            f"A forest needs at least two training rows, but there are {population}"
        )
    training_df = features_df.withColumn("population", lit(population))
    settings_by_id = dict(enumerate(variants, start=1))
    node_dfs = (
        build_forest_nodes(training_df, key_col, settings, feature_names).withColumn(
            "model_id", lit(model_id)
        )
        for model_id, settings in settings_by_id.items()
    )
    # Safe to collect: the settings cap the number of nodes regardless of the table size.
    nodes = reduce(DataFrame.union, node_dfs).toArrow()
    return [
        Forest.grown(
            nodes.filter(pc.field("model_id") == model_id),
            feature_names,
            settings,
            model_id,
        )
        for model_id, settings in settings_by_id.items()
    ]


def calibrate_threshold(
    forest: Forest, scores_df: DataFrame, population: int, *, is_stored: bool = True
) -> Forest:
    """Set the threshold to the exact contamination quantile of an ``anomaly_score`` column."""
    threshold = quantile(
        scores_df,
        "anomaly_score",
        forest.contamination,
        population,
        is_stored=is_stored,
    )
    return replace(forest, threshold=threshold)


def build_forest_nodes(
    features_df: DataFrame,
    key_col: str,
    settings: ForestSettings,
    feature_names: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the nodes of one forest per ``group_cols`` group. A ``population`` column must hold each group's row count."""

    def build_tree_batch(pool: pa.Table) -> pa.Table:
        first_tree_no, sample_indices, rng = _sample_from_pool(pool, key_col, settings)
        points = np.column_stack(scoring.as_numpy(pool.select(feature_names).columns))
        nodes = build_trees(points[sample_indices], first_tree_no, rng)
        for name in group_cols:
            nodes = nodes.append_column(name, pa.repeat(pool[name][0], len(nodes)))
        return nodes

    output_schema = {**NODE_SCHEMA, **dict(features_df.select(*group_cols).dtypes)}
    return _build_sample_pools(
        features_df.select(*group_cols, key_col, "population", *feature_names),
        key_col,
        settings,
        group_cols,
    ).applyInArrow(build_tree_batch, to_ddl(output_schema))


def tree_samples(
    df: DataFrame, key_col: str, settings: ForestSettings = DEFAULTS
) -> DataFrame:
    """Return the rows that ``fit_forest`` samples for each tree: ``tree_no``, ``draw_no`` and the key column."""

    def list_samples(pool: pa.Table) -> pa.Table:
        first_tree_no, sample_indices, _ = _sample_from_pool(pool, key_col, settings)
        tree_no, draw_no = np.indices(sample_indices.shape).reshape(2, -1)
        return pa.table(
            {
                "tree_no": tree_no + first_tree_no,
                "draw_no": draw_no,
                key_col: pool[key_col].take(sample_indices.ravel()),
            }
        )

    keys_df = df.select(key_col)
    output_schema = {"tree_no": "bigint", "draw_no": "bigint", **dict(keys_df.dtypes)}
    return _build_sample_pools(
        keys_df.withColumn("population", lit(df.count())), key_col, settings
    ).applyInArrow(list_samples, to_ddl(output_schema))


def _build_sample_pools(
    df: DataFrame,
    key_col: str,
    settings: ForestSettings,
    group_cols: Sequence[str] = (),
) -> GroupedData:
    required_rows = TREES_PER_POOL * settings.sample_size
    # Oversample so that the probability of an undersized pool is below 1e-20.
    expected_rows = required_rows + 10 * math.sqrt(required_rows) + 100
    pool_ids = sequence(lit(0), lit((settings.n_trees - 1) // TREES_PER_POOL))
    return (
        df.withColumn("grove_no", explode(pool_ids))
        .withColumn("ticket", draws.uniform(settings.seed, "pool", "grove_no", key_col))
        .filter(col("ticket") * col("population") < expected_rows)
        .groupBy(*group_cols, "grove_no")
    )


def _sample_from_pool(
    pool: pa.Table, key_col: str, settings: ForestSettings
) -> tuple[int, np.ndarray, np.random.Generator]:
    """Sample each tree's rows from its pool, with the same distribution as sampling from the full table.

    Each tree samples row indices from the full population. The distinct indices are then mapped to
    the rows with the lowest random sort keys (``ticket``), which are a uniform sample in random
    order, so two trees share rows no more often than independent samples would.
    """
    pool_id = pool["grove_no"][0].as_py()
    population = pool["population"][0].as_py()
    rng = np.random.default_rng([settings.seed % 2**32, pool_id])
    tree_ids = range(
        pool_id * TREES_PER_POOL, min((pool_id + 1) * TREES_PER_POOL, settings.n_trees)
    )
    row_indices = np.stack(
        [
            rng.choice(population, min(settings.sample_size, population), replace=False)
            for _ in tree_ids
        ]
    )
    sort_order = pc.sort_indices(
        pool, [("ticket", "ascending"), (key_col, "ascending")]
    ).to_numpy()
    return (
        tree_ids.start,
        sort_order[
            np.unique(row_indices, return_inverse=True)[1].reshape(row_indices.shape)
        ],
        rng,
    )
