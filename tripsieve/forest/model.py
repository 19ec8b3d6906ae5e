"""Training hyperparameters and the fitted forest model."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc

from tripsieve.functions.draws import DEFAULT_SEED
from tripsieve.schema import NODE_SCHEMA

# Forests are broadcast, so their size is capped. It is bounded by the settings rather than the
# data volume, and settings that allow more nodes than this (32 MB) are rejected.
MAX_NODES = 1_000_000


class ModelError(RuntimeError):
    """Raised when a model is missing, incomplete or too large, or cannot be fitted."""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows that the threshold will flag."""

    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.sample_size < 2:
            raise ValueError("A forest needs at least one tree and two rows per tree")
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"Contamination must be above 0 and at most 0.5, not {self.contamination}"
            )
        if self.n_trees * (2 * self.sample_size - 1) > MAX_NODES:
            raise ValueError(
                f"These settings allow more than {MAX_NODES} nodes; use fewer or smaller trees"
            )


DEFAULTS = ForestSettings()


@dataclass(frozen=True, eq=False)
class Forest:
    """A forest's nodes (``schema.NODE_SCHEMA``) and metadata (``schema.MODEL_SCHEMA``).

    ``threshold`` is None until the forest has been calibrated.
    """

    nodes: pa.Table = field(repr=False)
    feature_names: Sequence[str]
    n_trees: int
    sample_size: int
    contamination: float
    random_state: int
    threshold: float | None = None
    model_id: int = 1
    trained_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @classmethod
    def grown(
        cls,
        nodes: pa.Table,
        feature_names: Sequence[str],
        settings: ForestSettings = DEFAULTS,
        model_id: int = 1,
    ) -> "Forest":
        """Create a forest from newly trained nodes. On small datasets, the sample size may be lower than configured."""
        return cls(
            nodes=nodes.select(list(NODE_SCHEMA)),
            feature_names=tuple(feature_names),
            n_trees=pc.count_distinct(nodes["tree_no"]).as_py(),
            sample_size=pc.max(nodes["node_size"]).as_py(),
            contamination=settings.contamination,
            random_state=settings.seed,
            model_id=model_id,
        )

    @property
    def leaves(self) -> pa.Table:
        return self.nodes.filter(
            pc.field("feature_no").is_null() | pc.field("split_value").is_null()
        )

    def require_fitted(self) -> "Forest":
        """Return the forest, or raise ``ModelError`` unless it has all its trees and a threshold."""
        root_count = self.nodes.filter(pc.field("node_no") == 1).num_rows
        if root_count != self.n_trees:
            raise ModelError(
                f"Model {self.model_id} is not fitted: it has {root_count} of its {self.n_trees} trees"
            )
        if self.threshold is None:
            raise ModelError(
                f"Model {self.model_id} is not fitted: it has no threshold"
            )
        return self
