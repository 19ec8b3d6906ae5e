"""Categorise anomalies by clustering or supervised classification, since a forest only detects them."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
)

from tripsieve.functions.draws import DEFAULT_SEED
from tripsieve.functions.numbers import signed_log
from tripsieve.schema import FEATURES
from tripsieve.sources.scratch import cached, stored

# Training data uses small partitions until the target partition count is reached, then larger ones.
_SMALL_PARTITION = 50_000
_ENOUGH_PARTITIONS = 256
_LARGE_PARTITION = 1_000_000


def cluster(
    matrix: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster rows with k-means on their log-scaled features; cluster 0 is the largest.

    Identical points are deduplicated into one weighted point, so duplicates add no training cost.
    """
    points = stored(matrix.select("row_id", _log_scaled_features().alias("point")))
    weighted = points.groupBy("point").agg(count("*").cast("double").alias("weight"))
    vector = array_to_vector(col("point"))
    assignments = points.withColumn("prediction", lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="weight",
        initSteps=num_clusters,
        maxIter=100,
        solver="row",
    )
    if row_count := points.count():
        with cached(
            _repartition_deterministically(weighted, "point", row_count).select(
                vector.alias("features"), "weight"
            )
        ) as train_df:
            model = kmeans.fit(train_df)
        assignments = model.transform(points.withColumn("features", vector))

    coordinates = [col("point")[index] for index in range(len(FEATURES))]
    cluster_stats = assignments.groupBy("prediction").agg(
        count("*").alias("cluster_size"),
        F.min("row_id").alias("first_row"),
        array(*map(avg, coordinates)).alias("centre"),
    )
    # There is only one row per cluster, so the unpartitioned window and the broadcast are cheap.
    rank_window = Window.orderBy(desc("cluster_size"), "first_row")
    ranked_clusters = cluster_stats.withColumn(
        "cluster_no", row_number().over(rank_window) - 1
    )
    distance = sqrt(
        sum(
            (value - col("centre")[index]) ** 2
            for index, value in enumerate(coordinates)
        )
    )
    return assignments.join(broadcast(ranked_clusters), "prediction").select(
        "row_id", "cluster_no", "cluster_size", distance.alias("centre_distance")
    )


def predict_labels(
    matrix: DataFrame, is_training: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``predicted_label`` using a decision tree trained on the ``label`` of the ``is_training`` rows.

    The prediction is null if there are no training rows.
    """
    vector = array_to_vector(_log_scaled_features()).alias("features")
    examples = stored(matrix.filter(is_training).select("row_id", "label", *FEATURES))
    row_count = examples.count()
    if not row_count:
        return matrix.withColumn("predicted_label", lit(None).cast("string"))
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        DecisionTreeClassifier(
            labelCol="label_no",
            impurity="entropy",
            maxDepth=8,
            maxBins=128,
            minInstancesPerNode=3,
            seed=seed,
        ),
    ]
    with cached(
        _repartition_deterministically(examples, "row_id", row_count).select(
            "label", vector
        )
    ) as train_df:
        indexer, model = Pipeline(stages=stages).fit(train_df).stages
    predicted_label = lit(indexer.labels)[col("prediction").cast("int")]
    return model.transform(matrix.select("*", vector)).select(
        *matrix.columns, predicted_label.alias("predicted_label")
    )


def _log_scaled_features() -> Column:
    return array(*(signed_log(col(name)) for name in FEATURES))


def _repartition_deterministically(
    df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Hash-partition and sort by ``key`` for reproducible fits, since MLlib seeds its sampling per partition."""
    num_partitions = max(
        min(row_count / _SMALL_PARTITION, _ENOUGH_PARTITIONS),
        row_count / _LARGE_PARTITION,
    )
    return df.repartition(math.ceil(num_partitions), key).sortWithinPartitions(key)
