"""The isolation forest as a ``pyspark.ml`` estimator over an ``array<double>`` column."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tripsieve.forest import scoring, training
from tripsieve.forest.model import DEFAULTS, Forest, ForestSettings
from tripsieve.operators import features
from tripsieve.schema import FEATURES


class IsolationForestModel(Model, HasFeaturesCol):
    """Fitted model that adds ``anomaly_score`` and ``is_anomaly`` columns.

    Both are null unless the row's feature vector has one finite value per feature.
    To persist the model, pass its ``forest`` to a ``ModelStore``.
    """

    def __init__(self, forest: Forest, featuresCol: str = "features") -> None:
        super().__init__()
        self.forest = forest.require_fitted()
        self._set(featuresCol=featuresCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_names = self.forest.feature_names
        features_col = self.getFeaturesCol()
        score = scoring.score(
            self.forest, features.features_from_vector(feature_names, features_col)
        )
        scored_df = dataset.withColumn(
            "anomaly_score",
            when(features.is_usable_vector(feature_names, features_col), score),
        )
        return scoring.flag_anomalies(scored_df, self.forest.threshold)


class IsolationForest(Estimator[IsolationForestModel], HasFeaturesCol, HasSeed):
    """Estimator that fits on rows whose vector has one finite value per feature. Params are keyword arguments."""

    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a column that is unique per row",
        TypeConverters.toString,
    )
    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "the name of each list position",
        TypeConverters.toListString,
    )
    numTrees = Param(
        Params._dummy(), "numTrees", "the number of trees", TypeConverters.toInt
    )
    sampleSize = Param(
        Params._dummy(),
        "sampleSize",
        "the training rows per tree",
        TypeConverters.toInt,
    )
    contamination = Param(
        Params._dummy(),
        "contamination",
        "the share of rows to flag",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(
            keyCol="row_id",
            featureNames=list(FEATURES),
            numTrees=DEFAULTS.n_trees,
            sampleSize=DEFAULTS.sample_size,
            contamination=DEFAULTS.contamination,
            seed=DEFAULTS.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        get_param = self.getOrDefault
        settings = ForestSettings(
            get_param("numTrees"),
            get_param("sampleSize"),
            get_param("contamination"),
            self.getSeed(),
        )
        key_col = get_param("keyCol")
        feature_names = get_param("featureNames")
        features_col = self.getFeaturesCol()
        features_df = features.vector_matrix(
            dataset, key_col, names=feature_names, column=features_col
        )
        return IsolationForestModel(
            training.fit(features_df, key_col, settings, feature_names), features_col
        )
