"""Score a batch or streaming DataFrame. The forest is broadcast, so scoring needs no shuffle.

``features`` maps each of the forest's feature names to an expression and defaults to the columns
with those names. Only these double columns are sent to the Python workers, as Arrow batches.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    inline_outer,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType

from tripsieve.forest.leaves import LeafIndex, to_score
from tripsieve.forest.model import Forest

Features = Mapping[str, Column] | None


def score(forest: Forest, features: Features = None) -> Column:
    """Return each row's anomaly score in [-1, 0); lower is more anomalous."""
    broadcast_forest = _BroadcastForest(forest)

    def forest_score(*arrays: pa.Array) -> pa.Array:
        return pa.array(broadcast_forest.scores(as_numpy(arrays)))

    return _nondeterministic_udf(forest_score, DoubleType())(
        *_feature_columns(forest, features)
    )


def classify(df: DataFrame, forest: Forest, features: Features = None) -> DataFrame:
    """Add ``anomaly_score``, and ``is_anomaly`` for scores strictly below the forest's threshold."""
    return flag_anomalies(
        df.withColumn("anomaly_score", score(forest.require_fitted(), features)),
        forest.threshold,
    )


def flag_anomalies(scored_df: DataFrame, threshold: Column | float) -> DataFrame:
    """Add ``is_anomaly``, which is true where ``anomaly_score`` is below ``threshold``."""
    return scored_df.withColumn("is_anomaly", col("anomaly_score") < threshold)


def score_with_each(
    features_df: DataFrame, forests: Sequence[Forest], *passthrough_cols: Column | str
) -> DataFrame:
    """Score every row with every forest in one scan, returning ``passthrough_cols``, ``model_id`` and ``anomaly_score``."""
    scores = [
        struct(
            lit(forest.model_id).cast("bigint").alias("model_id"),
            score(forest).alias("anomaly_score"),
        )
        for forest in forests
    ]
    return features_df.withColumn("_scores", array(*scores)).select(
        *passthrough_cols, inline_outer("_scores")
    )


def classify_with_each(
    features_df: DataFrame, forests: Sequence[Forest], *passthrough_cols: Column | str
) -> DataFrame:
    """Apply ``score_with_each`` and add ``is_anomaly`` using each forest's own threshold."""
    thresholds = {
        forest.model_id: forest.require_fitted().threshold for forest in forests
    }
    return flag_anomalies(
        score_with_each(features_df, forests, *passthrough_cols),
        lookup_by_model_id(thresholds),
    )


def lookup_by_model_id(values: Mapping[int, float]) -> Column:
    """Look up the value for the row's ``model_id``; null if the id is not in ``values``."""
    lookup_map = create_map(*(lit(item) for pair in values.items() for item in pair))
    return lookup_map.cast("map<bigint, double>")[col("model_id")]


def score_with_selected_forest(
    forests: Sequence[Forest], forest_idx: Column, features: Features = None
) -> Column:
    """Score each row once, with the forest at ``forest_idx``. All forests must use the same features."""
    if len({tuple(forest.feature_names) for forest in forests}) != 1:
        raise ValueError(
            "Give at least one forest, and only forests over the same features"
        )
    broadcast_forests = [_BroadcastForest(forest) for forest in forests]

    def chosen_forest_score(*arrays: pa.Array) -> pa.Array:
        forest_indices, *columns = as_numpy(arrays)
        scores = np.empty(len(forest_indices))
        for idx in np.unique(forest_indices):
            row_mask = forest_indices == idx
            scores[row_mask] = broadcast_forests[idx].scores(
                [column[row_mask] for column in columns]
            )
        return pa.array(scores)

    return _nondeterministic_udf(chosen_forest_score, DoubleType())(
        forest_idx, *_feature_columns(forests[0], features)
    )


def partial_scores(
    forest: Forest, tree_counts: Sequence[int], features: Features = None
) -> Column:
    """Return an array of scores from the first n trees, for each n in ``tree_counts``, computed in one pass."""
    broadcast_forest = _BroadcastForest(forest)
    sample_size = forest.sample_size

    def forest_partial_scores(*arrays: pa.Array) -> pa.Array:
        index = broadcast_forest.index
        counts = np.minimum(tree_counts, index.trees)
        leaf_mask = (
            np.unique(index.leaves.tree_no, return_inverse=True)[1][:, None] < counts
        )
        sums = index.sums(
            as_numpy(arrays), leaf_mask * index.leaves.path_length[:, None]
        )
        return _to_list_array(to_score(sums / counts[:, None], sample_size))

    return _nondeterministic_udf(forest_partial_scores, ArrayType(DoubleType()))(
        *_feature_columns(forest, features)
    )


def feature_contributions(forest: Forest, features: Features = None) -> Column:
    """Return each feature's contribution to isolating the row, as an array in the forest's feature order.

    Each split on the row's path adds log(parent size / child size) to the split feature's
    contribution, with sizes counted in training rows. Contributions are averaged over the trees.
    """
    broadcast_forest = _BroadcastForest(forest)

    def forest_contributions(*arrays: pa.Array) -> pa.Array:
        return _to_list_array(
            broadcast_forest.index.sums(
                as_numpy(arrays), broadcast_forest.index.leaves.credit
            )
            / broadcast_forest.index.trees
        )

    return _nondeterministic_udf(forest_contributions, ArrayType(DoubleType()))(
        *_feature_columns(forest, features)
    )


def count_leaf_visits(
    df: DataFrame, forest: Forest, features: Features = None
) -> DataFrame:
    """Count all rows (``visits``) and anomalies (``flagged_visits``) per leaf, keyed by ``tree_no`` and ``node_no``.

    Each task pre-aggregates its partition, so only one row per task and leaf is shuffled.
    """
    broadcast_forest = _BroadcastForest(forest.require_fitted())
    threshold = forest.threshold

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = broadcast_forest.index.leaves
        counts = np.zeros((2, len(leaves.tree_no)), np.int64)
        for batch in batches:
            columns = as_numpy(batch.columns)
            is_anomaly = broadcast_forest.scores(columns) < threshold
            counts += [
                broadcast_forest.index.visits(columns),
                broadcast_forest.index.visits(
                    [column[is_anomaly] for column in columns]
                ),
            ]
        names = ["tree_no", "node_no", "visits", "flagged_visits"]
        yield pa.record_batch(
            [leaves.tree_no, leaves.node_no, *counts], names=names
        ).filter(counts[0] > 0)

    return (
        df.select(*_feature_columns(forest, features))
        .toDF(*forest.feature_names)
        .mapInArrow(
            count_visits,
            "tree_no bigint, node_no bigint, visits bigint, flagged_visits bigint",
        )
        .groupBy("tree_no", "node_no")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("flagged_visits").alias("flagged_visits"),
        )
    )


def as_numpy(columns: Iterable[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays; numeric nulls become NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


class _BroadcastForest:
    """A broadcast forest whose lookup tables are built lazily in each task."""

    def __init__(self, forest: Forest) -> None:
        self._nodes = SparkSession.active().sparkContext.broadcast(forest.nodes)
        self._width = len(forest.feature_names)
        self._sample_size = forest.sample_size
        self._index: LeafIndex | None = None

    @property
    def index(self) -> LeafIndex:
        if self._index is None:
            self._index = LeafIndex(self._nodes.value, self._width)
        return self._index

    def scores(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return self.index.scores(columns, self._sample_size)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert an array of shape (values, rows) to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )


def _feature_columns(forest: Forest, features: Features) -> list[Column | str]:
    return [
        name if features is None else features[name] for name in forest.feature_names
    ]


def _nondeterministic_udf(function, return_type):
    # The function is deterministic, but without this flag Spark would inline it into filters and evaluate it twice.
    return arrow_udf(function, return_type).asNondeterministic()
