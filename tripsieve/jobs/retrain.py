"""Train a candidate model on the lake and release it only if it outperforms the current model."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tripsieve.forest import scoring, training
from tripsieve.forest.model import DEFAULTS, ForestSettings
from tripsieve.forest.store import ModelStore
from tripsieve.modelling import evaluation
from tripsieve.operators import features, upkeep
from tripsieve.schema import TRIP_KEY, Schema
from tripsieve.sources import folders
from tripsieve.sources.literals import create_small_dataframe
from tripsieve.sources.scratch import stored, stored_briefly

log = logging.getLogger(__name__)

DECISION_SCHEMA: Schema = {
    "model_id": "bigint",
    "threshold": "double",
    "roc_auc": "double",
    "in_force": "boolean",
}


def retrain(
    store: ModelStore,
    lake: DataFrame,
    labelled_df: DataFrame,
    trial_path: str,
    settings: ForestSettings = DEFAULTS,
) -> DataFrame:
    """Release a candidate to ``store`` if its ROC AUC on ``labelled_df`` is strictly above the latest model's.

    The candidate is trained on the lake's deduplicated trips, ignoring their existing predictions. It is
    saved to the new directory ``trial_path`` and reloaded for evaluation, and the ``decision`` table is
    written next to it. Returns both models' predictions on the labelled rows, joined with that table.
    """
    spark, current = lake.sparkSession, store.newest()
    folders.validate_directory_contents(spark, trial_path, (), "a new trial")
    trip_key = xxhash64(*TRIP_KEY).alias("trip_key")
    with stored_briefly(
        features.trip_matrix(upkeep.compact(lake), trip_key)
    ) as training_df:
        forest = training.fit(training_df, "trip_key", settings)
    trial_store = ModelStore(spark, f"{trial_path}/candidate")
    trial_store.save(replace(forest, model_id=current.model_id + 1))
    candidate = trial_store.newest()

    predictions = stored(
        scoring.classify_with_each(labelled_df, [current, candidate], "row_id", "label")
    )
    metrics = evaluation.compute_ranking_metrics(
        predictions, [current.model_id, candidate.model_id]
    )
    current_auc, candidate_auc = (row.roc_auc for row in sorted(metrics.collect()))
    should_release = (
        None not in (current_auc, candidate_auc) and candidate_auc > current_auc
    )
    if should_release:
        store.release(candidate)
    rows = [
        (current.model_id, current.threshold, current_auc, not should_release),
        (candidate.model_id, candidate.threshold, candidate_auc, should_release),
    ]
    decision_df = create_small_dataframe(spark, rows, DECISION_SCHEMA)
    decision_df.coalesce(1).write.parquet(f"{trial_path}/decision")
    log.info(
        "ROC AUC %s against %s so far: the candidate is %s",
        candidate_auc,
        current_auc,
        "released" if should_release else "set aside",
    )
    return predictions.join(broadcast(decision_df), "model_id")
