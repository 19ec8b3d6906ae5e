"""Monotonic histogram bucketing for doubles whose range is not known in advance."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tripsieve.functions.numbers import is_finite

NUM_BUCKETS = 8192


def coarse_bucket(value: Column) -> Column:
    """Map any double to one of ``NUM_BUCKETS`` buckets on either side of zero, narrowest near zero.

    The result is never null, which makes it a cheap join key; null and NaN map to bucket 0.
    """
    return zeroifnull(
        (
            signum(value) * (NUM_BUCKETS - NUM_BUCKETS / (sqrt(F.abs(value)) + 1))
        ).try_cast("int")
    )


def equal_width_bucket(
    value: Column, low: Column, high: Column, num_buckets: int = NUM_BUCKETS
) -> Column:
    """Bucket the range ``low`` to ``high`` evenly. The endpoints get different buckets, so repeated splitting terminates."""
    max_double = lit(sys.float_info.max)
    start = greatest(low, -max_double)
    end = least(high, max_double)
    bucket = rint(zeroifnull(try_divide(value - start, end - start)) * num_buckets)
    return when(is_finite(value), bucket).otherwise(value)
