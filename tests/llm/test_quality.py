import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    make_documents_df,
    has_other_columns,
    edge_case_rows,
    random_text,
)
from tests.support import collect_column, collect_by_key, collect_rows
from tripsieve.llm import positive_unlabelled, quality, queries


def make_mixture_counts(prior):
    """Build example counts for three positive and two negative mixture components, each with a distinct feature."""
    positives = np.array([500, 300, 200, 0, 0])
    unlabelled = 10 * (prior * positives + (1 - prior) * np.array([0, 0, 0, 600, 400]))
    return positive_unlabelled.ExampleCounts(
        np.arange(5)[:, None], 5, positives, unlabelled
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    assert positive_unlabelled.estimate_prior(
        make_mixture_counts(prior)
    ) == pytest.approx(prior)
    weights, bias = positive_unlabelled.minimise_risk(make_mixture_counts(prior), prior)
    assert (weights + bias > 0).tolist() == [True, True, True, False, False]


def test_text_statistics_match_known_values():
    stats = quality.compute_text_statistics(pa.array(["", "Ab 12 | a b c a b c."]))
    assert {name: values.tolist() for name, values in stats.items()} == {
        "words": [0, 9],
        "bytes_per_word": [0, 12 / 9],
        "capital_share": [0, 1 / 8],
        "digit_share": [0, 2 / 12],
        "symbol_share": [0, 1 / 12],
        "stops_per_word": [0, 1 / 9],
        "letterless_word_share": [0, 2 / 9],
        "repeated_trigram_share": [0, 0],
    }


def test_drops_unlabelled_low_quality_documents(spark):
    # The low-quality rows are synthetic, deliberately corrupted text.
    high_quality = [(i, f"{random_text(i, 60).capitalize()}.") for i in range(150)]
    low_quality = [
        (
            200 + i,
            random_text(i, 60).upper().replace(" ", "### ") if i % 2 else "buy " * 60,
        )
        for i in range(50)
    ]
    result = collect_rows(
        quality.drop_low_quality(
            make_documents_df(spark, high_quality + low_quality),
            spark.range(40).toDF("doc_id"),
        )
    )
    assert sorted(row["doc_id"] for row in result) == list(range(150)) and all(
        map(has_other_columns, result)
    )


def test_scores_all_edge_case_rows(spark):
    trusted_ids = spark.sql("SELECT explode(array(1005, 1005, NULL, 99999)) AS doc_id")
    scores = collect_rows(
        quality.score_quality(make_documents_df(spark, edge_case_rows()), trusted_ids)
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert (
        len({row["score"] for row in scores if row["doc_id"] in (1001, 1002, 1003)})
        == 1
    )


def test_empty_inputs_return_neutral_scores_or_no_rows(spark):
    empty_ids = spark.range(0).toDF("doc_id")
    assert set(
        collect_column(
            quality.score_quality(
                make_documents_df(spark, edge_case_rows()), empty_ids
            ),
            "score",
        )
    ) == {0.5}
    assert (
        quality.score_quality(
            make_documents_df(spark, []), spark.range(5).toDF("doc_id")
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, folder
):
    scores = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    labels = queries.table(spark, data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        (row["quality"], scores[row["doc_id"]])
        for row in collect_rows(labels.filter(queries.is_held_out()))
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for true_label, row in held_out
                    if true_label == label
                ]
            )
            >= 0.95
        )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{folder}/labels.parquet"
    )
    queries.table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert collect_by_key(queries.quality_scores(spark, folder), "doc_id") == scores
