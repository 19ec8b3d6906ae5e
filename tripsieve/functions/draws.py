"""Deterministic, hash-based random values.

``rand(seed)`` depends on partitioning, so a retried task or a different cluster could produce
different values. These values are instead hashes of a seed, a salt and the row's key.
Values generated with different salts are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *key_cols), 11) / 2.0**53


def between(uniform_value: Column, low: Column | float, high: Column | float) -> Column:
    """Scale a uniform value in [0, 1) to the range from ``low`` to ``high``."""
    return uniform_value * (high - low) + low


def uniform_to_int(
    uniform_value: Column, low: Column | int, high: Column | int
) -> Column:
    """Map a uniform value in [0, 1) to an integer from ``low`` to ``high``, inclusive."""
    return floor(uniform_value * (high - low + 1)) + low
