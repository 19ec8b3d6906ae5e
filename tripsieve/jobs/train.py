"""Model training job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripsieve.forest import training
from tripsieve.forest.model import DEFAULTS, Forest, ForestSettings
from tripsieve.forest.store import ModelStore
from tripsieve.operators import sampling, validation
from tripsieve.sources import exports
from tripsieve.sources.scratch import materialize_with_count
from tripsieve.streaming.runs import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings. The model overwrites ``model_path`` or, with ``keep_earlier``, is added as a new version.

    If ``sample_path`` is set, a small JSON sample for testing the detector is exported there.
    """

    model_path: str
    sample_path: str | None = None
    forest: ForestSettings = DEFAULTS
    n_normal: int = 5000
    n_anomalous: int = 250
    keep_earlier: bool = False


def train(trips: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Train a detector on raw trips, save it and return the labelled training matrix.

    The labels are for evaluation only and are dropped before fitting.
    """
    valid_df = validation.filter_valid_trips(trips)
    seed = settings.forest.seed
    sample_df, sample_size = materialize_with_count(
        sampling.sample_rows(valid_df, settings.n_normal + settings.n_anomalous, seed)
    )
    training_df = sampling.build_training_matrix(
        sample_df, sample_size, settings.n_normal, settings.n_anomalous, seed
    )

    def write_sample() -> None:
        if settings.sample_path:
            exports.write_array_files(
                sampling.build_demo_trips(sample_df, seed=seed), settings.sample_path
            )

    def fit_model() -> Forest:
        return training.fit(
            training_df.drop("label"), "row_id", settings.forest, population=sample_size
        )

    _, forest = run_concurrently(trips.sparkSession, [write_sample, fit_model])
    store = ModelStore(trips.sparkSession, settings.model_path)
    if settings.keep_earlier:
        store.release(forest)
    else:
        store.save(forest)
    log.info(
        "Saved %d trees with threshold %.6f to %s",
        forest.n_trees,
        forest.threshold,
        settings.model_path,
    )
    return training_df
