"""Train and score one isolation forest per group, for any number of groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripsieve.forest import scoring, training
from tripsieve.forest.leaves import LeafIndex
from tripsieve.forest.model import DEFAULTS, Forest, ForestSettings
from tripsieve.operators.joins import Lookup
from tripsieve.schema import FEATURES, NODE_SCHEMA, to_ddl
from tripsieve.sources.scratch import stored

# Broadcast limits for forest count and total node count. Above either, forests and rows are cogrouped in a shuffle.
MAX_BROADCAST_FORESTS = 32
BROADCAST_NODES = 100_000

# Target rows per scoring shard. Sharding spreads a skewed group across many tasks.
SHARD_ROWS = 50_000

# Matches exactly one node per forest: the root of its first tree.
_FIRST_ROOT = "tree_no = 0 AND node_no = 1"


@dataclass(frozen=True)
class GroupForests:
    """Per-group forests, stored as materialized ``nodes`` keyed by the non-null column ``by``."""

    by: str
    nodes: DataFrame
    feature_names: Sequence[str]

    def score(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Score each row with the forest for its ``by`` value, dropping rows with no matching forest.

        Returns ``by``, ``keep`` and ``anomaly_score``. The ``keep`` columns must uniquely identify rows in a group.
        """
        rows = rows.select(self.by, *keep, *self.feature_names)
        n_forests, n_nodes = self.nodes.agg(
            count_if(expr(_FIRST_ROOT)), count("*")
        ).first()
        if 0 < n_forests <= MAX_BROADCAST_FORESTS and n_nodes <= BROADCAST_NODES:
            return self._score_in_place(rows, keep)
        return self._score_in_shards(rows, keep)

    def _score_in_place(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        nodes = self.nodes.toArrow()
        groups = pc.unique(nodes[self.by])
        forests = [
            Forest.grown(nodes.filter(pc.field(self.by) == group), self.feature_names)
            for group in groups
        ]
        forest_index_df = rows.sparkSession.createDataFrame(
            pa.table({self.by: groups, "_position": range(len(groups))})
        )
        score = scoring.score_with_selected_forest(forests, col("_position"))
        return rows.join(broadcast(forest_index_df), self.by).select(
            self.by, *keep, score.alias("anomaly_score")
        )

    def _score_in_shards(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        by, feature_names = self.by, self.feature_names

        def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
            columns = scoring.as_numpy(shard.select(feature_names).columns)
            scores = LeafIndex(nodes, len(columns)).scores(
                columns, pc.max(nodes["node_size"]).as_py()
            )
            return shard.select([by, *keep]).append_column(
                "anomaly_score", pa.array(scores)
            )

        shard_counts_df = rows.groupBy(by).agg(
            ceil(count("*") / SHARD_ROWS).alias("_shards")
        )
        shard_lookup = Lookup(
            shard_counts_df.join(self.nodes.filter(_FIRST_ROOT), by, "left_semi"), [by]
        )
        sharded_df = (
            shard_lookup.attach(rows)
            .withColumn("_shard", pmod(xxhash64(*keep), "_shards"))
            .drop("_shards")
        )
        # Repartition before the explode, so that replicating a skewed group's forest is spread across many tasks.
        replicated_nodes_df = (
            self.nodes.join(shard_lookup.table, by)
            .repartition("tree_no", "node_no")
            .select(
                by,
                *NODE_SCHEMA,
                explode(sequence(lit(0), col("_shards") - 1)).alias("_shard"),
            )
        )
        output_schema = {
            **dict(rows.select(by, *keep).dtypes),
            "anomaly_score": "double",
        }
        return (
            sharded_df.groupBy(by, "_shard")
            .cogroup(replicated_nodes_df.groupBy(by, "_shard"))
            .applyInArrow(score_shard, to_ddl(output_schema))
        )


def fit_by_group(
    features_df: DataFrame,
    key: str,
    by: str,
    group_counts: Lookup,
    settings: ForestSettings = DEFAULTS,
    feature_names: Sequence[str] = FEATURES,
) -> GroupForests:
    """Fit a forest for each group in ``group_counts``, using only that group's rows."""
    nodes_df = training.build_forest_nodes(
        group_counts.attach(features_df), key, settings, feature_names, [by]
    )
    return GroupForests(by, stored(nodes_df), feature_names)


def count_rows_by_group(features_df: DataFrame, by: str) -> DataFrame:
    """Return each group's row count in a ``population`` column."""
    return features_df.groupBy(by).agg(count("*").alias("population"))
