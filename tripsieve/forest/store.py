"""Model persistence. A model folder holds two Parquet tables, so any SQL engine can inspect it."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import combinations_with_replacement

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull

from tripsieve.forest.model import MAX_NODES, Forest, ModelError
from tripsieve.schema import MODEL_SCHEMA, NODE_SCHEMA, to_ddl
from tripsieve.sources import folders
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import stored

MODELS_TABLE = "forest_models.parquet"
NODES_TABLE = "forest_nodes.parquet"

# Maximum number of nodes loaded, and therefore broadcast, at once: about 600 forests of the default size.
MAX_LOADED_NODES = 4 * MAX_NODES

# During an overwrite, this marker file points to the staging subfolder with a complete copy of the new model.
_PLACEHOLDER_MARKER = "_stand_in"


class ModelStore:
    """Versioned model storage in one folder; a higher ``model_id`` is newer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def save(self, forest: Forest) -> None:
        """Overwrite all versions with ``forest``. If any step fails, either the old or the new model remains loadable."""
        spark = self._spark
        marker_path = f"{self._folder}/{_PLACEHOLDER_MARKER}"
        staging_name = f"_saving-{uuid.uuid4().hex}"
        if not folders.exists(spark, f"{self._tables()}/{MODELS_TABLE}"):
            self._write(forest, self._folder, "overwrite")
            return
        self._write(forest, f"{self._folder}/{staging_name}", "error")
        folders.write_text(spark, marker_path, staging_name)
        self._write(forest, self._folder, "overwrite")
        folders.write_text(spark, marker_path, "")
        fs, staging_path = folders.resolve_hadoop_path(
            spark, f"{self._folder}/{staging_name}"
        )
        fs.delete(staging_path, True)

    def release(self, forest: Forest) -> int:
        """Append ``forest`` as the next version and return its id. Readers see it only once it is complete."""
        (model_id,) = self._nodes().agg(zeroifnull(F.max("model_id")) + 1).first()
        self._write(replace(forest, model_id=model_id), self._tables(), "append")
        return model_id

    def newest(self) -> Forest:
        """Load the model with the highest id."""
        return self.load(
            self._require_some(self._models().orderBy(desc("model_id")).take(1))
        )[0]

    def all(self) -> list[Forest]:
        """Load every model, oldest first. They must fit in one batch; otherwise use ``for_all``."""
        return self.load(self.versions())

    def versions(self) -> list[Row]:
        """Return each model's metadata, oldest first, without loading its trees."""
        return self._require_some(
            sorted(self._models().collect(), key=lambda version: version.model_id)
        )

    def groups(
        self, versions: Sequence[Row] | None = None, at_once: int = 1
    ) -> list[list[Row]]:
        """Split ``versions`` (default: all) into ordered batches, sized so ``at_once`` batches can be loaded together."""
        versions = self.versions() if versions is None else versions
        node_counts = (
            dict(self._nodes().groupBy("model_id").count().collect())
            if len(versions) > 1
            else {}
        )
        batches, remaining_capacity = [], -1
        for version in versions:
            node_count = node_counts.get(version.model_id, 0)
            if node_count > remaining_capacity:
                batches.append([])
                remaining_capacity = MAX_LOADED_NODES // at_once
            batches[-1].append(version)
            remaining_capacity -= node_count
        return batches

    def for_all(self, report_fn: Callable[[list[Forest]], DataFrame]) -> DataFrame:
        """Apply ``report_fn`` to each batch of models, oldest first, and union the results."""
        return union_sequentially(
            [lambda batch=batch: report_fn(self.load(batch)) for batch in self.groups()]
        )

    def for_all_pairs(
        self, report_fn: Callable[[list[Forest], list[Forest]], DataFrame]
    ) -> DataFrame:
        """Apply ``report_fn`` to each batch paired with itself and with every newer batch, and union the results."""
        pairs = combinations_with_replacement(self.groups(at_once=2), 2)
        return union_sequentially(
            [lambda pair=pair: report_fn(*map(self.load, pair)) for pair in pairs]
        )

    def load(self, versions: Sequence[Row]) -> list[Forest]:
        """Load the forests for one batch of versions, as returned by ``groups``."""
        nodes_df = self._nodes().filter(
            col("model_id").isin([version.model_id for version in versions])
        )
        limit = (
            max(MAX_LOADED_NODES, MAX_NODES) if len(versions) == 1 else MAX_LOADED_NODES
        )
        nodes = nodes_df.limit(limit + 1).toArrow()
        if len(nodes) > limit:
            raise ModelError(
                f"These models have more than {limit} nodes; load them in groups"
            )
        return [
            Forest(
                nodes.filter(pc.field("model_id") == version.model_id).select(
                    list(NODE_SCHEMA)
                ),
                **version.asDict(),
            ).require_fitted()
            for version in versions
        ]

    def _write(self, forest: Forest, folder: str, mode: str) -> None:
        nodes_df = self._spark.createDataFrame(
            forest.require_fitted().nodes, to_ddl(NODE_SCHEMA)
        )
        nodes_df = nodes_df.select(
            lit(forest.model_id).cast("bigint").alias("model_id"), "*"
        )
        metadata_df = create_small_dataframe(
            self._spark,
            [[getattr(forest, name) for name in MODEL_SCHEMA]],
            MODEL_SCHEMA,
        )
        # Write the metadata last, because it makes the model visible to readers.
        nodes_df.coalesce(1).write.parquet(f"{folder}/{NODES_TABLE}", mode=mode)
        metadata_df.write.parquet(f"{folder}/{MODELS_TABLE}", mode=mode)

    def _tables(self) -> str:
        staging_name = folders.read_text(
            self._spark, f"{self._folder}/{_PLACEHOLDER_MARKER}"
        )
        return f"{self._folder}/{staging_name}" if staging_name else self._folder

    def _models(self) -> DataFrame:
        return folders.read_parquet(
            self._spark, f"{self._tables()}/{MODELS_TABLE}", MODEL_SCHEMA
        )

    def _nodes(self) -> DataFrame:
        return folders.read_parquet(
            self._spark,
            f"{self._tables()}/{NODES_TABLE}",
            {"model_id": "bigint", **NODE_SCHEMA},
        )

    def _require_some(self, versions: list[Row]) -> list[Row]:
        if not versions:
            raise ModelError(f"There is no model in {self._folder}; train one first")
        return versions


def union_sequentially(builders: Sequence[Callable[[], DataFrame]]) -> DataFrame:
    """Union the builders' results, materializing each one before the next builder loads its models."""
    return (
        builders[0]()
        if len(builders) == 1
        else reduce(DataFrame.union, (stored(build()) for build in builders))
    )
