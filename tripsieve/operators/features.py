"""Extract the seven model features from trips or raw feature vectors.

A *matrix* is a DataFrame with one double column per feature, plus any identifier columns.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode, size

from tripsieve.functions.numbers import clamped_divide, is_finite
from tripsieve.functions.times import seconds_between, whole_seconds_between
from tripsieve.schema import FEATURES


@cache
def of_trip() -> Mapping[str, Column]:
    """Map each feature name to an expression over the trip columns. Features are not scaled.

    The two rates clamp their divisor to at least 0.01, so a trip with zero distance or duration
    gets a very high rate instead of a division-by-zero error.
    """
    fare = col("fare_amount")
    distance = col("trip_distance")
    seconds = seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    return MappingProxyType(
        {
            "fare_amount": fare,
            "trip_distance": distance,
            "duration_seconds": seconds,
            "passenger_count": col("passenger_count").cast("double"),
            "tip_amount": col("tip_amount"),
            "fare_per_mile": clamped_divide(fare, distance),
            "fare_per_minute": clamped_divide(fare, seconds / 60),
        }
    )


def duration_whole_seconds() -> Column:
    """Return the whole-second duration stored with a scored trip. The model uses the exact duration instead."""
    return whole_seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def trip_matrix(trips: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Build a feature matrix from valid trips, retaining ``keep_cols``."""
    return trips.select(
        *keep_cols, *(value.alias(name) for name, value in of_trip().items())
    )


def features_from_vector(
    names: Sequence[str] = FEATURES, column: str = "features"
) -> Mapping[str, Column]:
    """Map each feature name to its element of an array column, or null if the array is too short."""
    return {name: get(column, index) for index, name in enumerate(names)}


def is_usable_vector(
    names: Sequence[str] = FEATURES, column: str = "features"
) -> Column:
    """Check that the array contains exactly one finite value per feature. The result is never null."""
    finite_checks = (
        is_finite(value) for value in features_from_vector(names, column).values()
    )
    return reduce(and_, finite_checks, size(column) == len(names)).eqNullSafe(True)


def vector_matrix(
    df: DataFrame,
    *keep_cols: str,
    names: Sequence[str] = FEATURES,
    column: str = "features"
) -> DataFrame:
    """Build a feature matrix from the rows with a valid feature vector, retaining ``keep_cols``."""
    feature_cols = (
        value.alias(name) for name, value in features_from_vector(names, column).items()
    )
    return df.filter(is_usable_vector(names, column)).select(*keep_cols, *feature_cols)


def unpivot_features(matrix: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot a matrix into rows of ``keep_cols``, ``feature_no`` and ``feature_value``."""
    return matrix.select(
        *keep_cols, posexplode(array(*FEATURES)).alias("feature_no", "feature_value")
    )


def with_names(df: DataFrame) -> DataFrame:
    """Replace ``feature_no`` with ``feature_name``. Apply this last, since grouping by integers is faster."""
    name = lit(list(FEATURES))[col("feature_no")]
    return df.withColumn("feature_no", name).withColumnRenamed(
        "feature_no", "feature_name"
    )
