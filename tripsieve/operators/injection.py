"""Inject labelled anomalies into real trips to train or test a detector.

Every random value is a hash of the seed and the row's unique key, so results do not depend on row
order or partitioning. The injection functions take valid trips and add ``injected`` and ``label``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    rint,
    struct,
    timestamp_add,
    when,
)

from tripsieve.functions import draws
from tripsieve.functions.draws import DEFAULT_SEED
from tripsieve.operators import ordering

NORMAL = "normal"


@dataclass(frozen=True)
class Pattern:
    """An anomaly type, defined by the inclusive ranges its values are sampled from."""

    label: str
    miles: tuple[float, float]
    fare: tuple[float, float]
    minutes: tuple[int, int] | None = None
    max_tip_share: float = 0.25


# Anomaly patterns used to train a detector.
TRAINING_PATTERNS = (
    Pattern("high_fare_low_dist", miles=(0.1, 0.5), fare=(200, 500), minutes=(5, 15)),
    Pattern("low_fare_high_dist", miles=(40, 80), fare=(1, 5), minutes=(10, 20)),
    Pattern("long_duration", miles=(1, 3), fare=(10, 25), minutes=(180, 360)),
)

# Anomaly pattern injected into test feeds. It leaves the trip's timestamps unchanged.
FARE_SPIKE = Pattern(
    "fare_spike", miles=(0.1, 0.4), fare=(200, 600), max_tip_share=0.30
)
SPIKE_RATE = 0.05


def inject(
    trips: DataFrame,
    condition: Column,
    patterns: Sequence[Pattern] = TRAINING_PATTERNS,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Overwrite each trip matching ``condition`` with one of ``patterns``, chosen uniformly at random.

    Dependent fields stay consistent: the dropoff is derived from the new duration, the tip is a
    fraction of the new fare, and the total is fare plus tip.
    """
    uniforms = {
        name: draws.uniform(seed, name, key)
        for name in ("pattern", "miles", "fare", "minutes", "tip")
    }

    def build_anomaly_struct(pattern: Pattern) -> Column:
        dropoff = col("dropoff_datetime")
        if pattern.minutes:
            minutes = draws.uniform_to_int(uniforms["minutes"], *pattern.minutes)
            dropoff = timestamp_add("MINUTE", minutes, "pickup_datetime")
        return struct(
            lit(pattern.label).alias("label"),
            dropoff.alias("dropoff"),
            _round_to_two_decimals(
                draws.between(uniforms["miles"], *pattern.miles)
            ).alias("miles"),
            _round_to_two_decimals(
                draws.between(uniforms["fare"], *pattern.fare)
            ).alias("fare"),
            (uniforms["tip"] * pattern.max_tip_share).alias("tip_share"),
        )

    pattern_index = draws.uniform_to_int(
        uniforms["pattern"], 0, len(patterns) - 1
    ).cast("int")
    fare = col("_new.fare")
    tip = _round_to_two_decimals(fare * col("_new.tip_share"))
    return (
        trips.withColumn(
            "_new",
            when(condition, array(*map(build_anomaly_struct, patterns))[pattern_index]),
        )
        .withColumns(
            {
                "injected": isnotnull("_new"),
                "label": coalesce("_new.label", lit(NORMAL)),
                "dropoff_datetime": coalesce("_new.dropoff", "dropoff_datetime"),
                "trip_distance": coalesce("_new.miles", "trip_distance"),
                "fare_amount": coalesce(fare, "fare_amount"),
                "tip_amount": coalesce(tip, "tip_amount"),
                "total_amount": coalesce(
                    _round_to_two_decimals(fare + tip), "total_amount"
                ),
            }
        )
        .drop("_new")
    )


def inject_every_nth(
    trips: DataFrame, step: int = 10, seed: int = DEFAULT_SEED, key: str = "row_id"
) -> DataFrame:
    """Inject a training pattern into every ``step``-th trip in ``key`` order, starting with the first."""
    indexed = ordering.with_index_by_key(trips, key, "_place")
    return inject(
        indexed, col("_place") % step == 0, TRAINING_PATTERNS, seed, key
    ).drop("_place")


def inject_fare_spikes(
    trips: DataFrame,
    rate: float = SPIKE_RATE,
    seed: int = DEFAULT_SEED,
    key: str = "row_id",
) -> DataFrame:
    """Inject a fare spike into each trip independently with probability ``rate``."""
    return inject(
        trips, draws.uniform(seed, "spike", key) < rate, [FARE_SPIKE], seed, key
    )


def is_obvious_anomaly() -> Column:
    """Match fares of 200 dollars or more for at most half a mile, which any working detector must flag."""
    return (col("fare_amount") >= 200) & (col("trip_distance") <= 0.5)


def _round_to_two_decimals(amount: Column) -> Column:
    return rint(amount * 100) / 100
