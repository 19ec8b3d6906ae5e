from dataclasses import replace

import pytest

from tests.builders import make_lake_df, make_matrix_df, make_scored_trip
from tests.support import collect_by_key, collect_rows, run_reference_query
from tripsieve.forest.store import ModelStore
from tripsieve.jobs.retrain import retrain
from tripsieve.plans.models.queries import retrain_and_release

USUAL = [15, 3.5, 1200, 2, 3, 4.3, 0.75]
HUGE_TIP = [15, 3.5, 1200, 2, 900, 4.3, 0.75]


@pytest.mark.parametrize(
    ("labels", "newest"),
    [(["normal", "odd"], 8), (["odd", "normal"], 7), (["odd", "odd"], 7)],
)
def test_candidate_is_released_only_if_auc_improves(
    spark, folder, forest, labels, newest
):
    store = ModelStore(spark, f"{folder}/model")
    store.save(replace(forest, model_id=7))
    tips = [3.0] * 30 + [2.0, 4.0, 900.0]
    lake_df = make_lake_df(
        spark,
        [make_scored_trip(trip_id=str(n), tip_amount=tip) for n, tip in enumerate(tips)]
        * 2,
    )
    labelled_df = make_matrix_df(spark, [USUAL, HUGE_TIP]).selectExpr(
        "*", f"array{tuple(labels)}[row_id] AS label"
    )
    predictions = collect_rows(retrain(store, lake_df, labelled_df, f"{folder}/trial"))
    assert {row["model_id"] for row in predictions if row["in_force"]} == {
        newest
    } and len(predictions) == 4
    assert [version.model_id for version in store.all()] == sorted({7, newest})
    assert ModelStore(spark, f"{folder}/trial/candidate").newest().sample_size == len(
        tips
    )
    assert (
        collect_by_key(spark.read.parquet(f"{folder}/trial/decision"), "in_force")[
            True
        ]["model_id"]
        == newest
    )


def test_retrain_query_evaluates_both_models_on_labelled_trips(spark, data_dir):
    current_metrics = max(
        run_reference_query(data_dir, "detector_ranking_quality"),
        key=lambda row: row["model_id"],
    )
    predictions_df = retrain_and_release(spark, data_dir)
    current, candidate = sorted(
        predictions_df.groupBy("model_id", "roc_auc", "in_force").count().collect()
    )
    assert (current.model_id, candidate.model_id) == (
        current_metrics["model_id"],
        current_metrics["model_id"] + 1,
    )
    assert (
        current["count"]
        == candidate["count"]
        == current_metrics["positives"] + current_metrics["negatives"]
    )
    assert (
        current.roc_auc == pytest.approx(current_metrics["roc_auc"])
        and candidate.roc_auc >= 0.85
    )
    assert (
        candidate.in_force == (candidate.roc_auc > current.roc_auc) != current.in_force
    )
    assert predictions_df.filter("is_anomaly != (anomaly_score < threshold)").isEmpty()
