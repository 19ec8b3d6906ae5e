"""Select subsets of valid trips: the earliest for a trial load, and seeded samples for training."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tripsieve.functions import draws
from tripsieve.functions.draws import DEFAULT_SEED
from tripsieve.operators import features, injection, ordering
from tripsieve.sources.scratch import materialize_with_count


def get_earliest_trips(trips: DataFrame, limit: int, key: str = "row_id") -> DataFrame:
    """Return the first ``limit`` trips by pickup time, then ``key``, with a zero-based index in ``place``."""
    return ordering.take_first_rows(trips, limit, "pickup_datetime", key, "place")


def sample_rows(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, key: str = "row_id"
) -> DataFrame:
    """Sample ``size`` rows (or all, if there are fewer) uniformly without replacement, indexed by ``draw_no``."""
    if size < 1:
        raise ValueError(f"A sample needs at least one row, not {size}")
    randomized = df.withColumn("_ticket", draws.uniform(seed, "sample", key))
    return ordering.take_first_rows(randomized, size, "_ticket", key, "draw_no").drop(
        "_ticket"
    )


def training_set(
    trips: DataFrame,
    n_normal: int = 5000,
    n_anomalous: int = 250,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Build a labelled feature matrix of unmodified and injected trips, randomly indexed by ``draw_no``."""
    sample, size = materialize_with_count(
        sample_rows(trips, n_normal + n_anomalous, seed, key)
    )
    return build_training_matrix(sample, size, n_normal, n_anomalous, seed, key)


def build_training_matrix(
    sample: DataFrame,
    size: int,
    n_normal: int,
    n_anomalous: int,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Build a training set from a materialized ``sample_rows`` result with ``size`` rows.

    The class ratio is preserved if the sample is smaller than requested.
    """
    anomaly_indices = random.Random(seed).sample(
        range(size), size * n_anomalous // (n_normal + n_anomalous)
    )
    should_inject = (
        expr(f"draw_no IN ({', '.join(map(str, anomaly_indices))})")
        if anomaly_indices
        else lit(False)
    )
    return features.trip_matrix(
        injection.inject(sample, should_inject, seed=seed, key=key),
        "draw_no",
        key,
        "label",
    )


def build_demo_trips(
    sample: DataFrame, size: int = 50, seed: int = DEFAULT_SEED, key: str = "row_id"
) -> DataFrame:
    """Take the first ``size`` trips of a ``sample_rows`` result and inject an anomaly into every tenth."""
    draw_no = col("draw_no")
    return injection.inject(
        sample.filter(draw_no < size), draw_no % 10 == 0, seed=seed, key=key
    )
