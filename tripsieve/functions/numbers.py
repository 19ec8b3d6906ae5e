"""Rounding, ratios and number formatting."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    concat,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lpad,
    ltrim,
    reverse,
    rint,
    sequence,
    signum,
    transform,
    when,
)

_EXACT_INTEGER_LIMIT = 2.0**53


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def round_exact(value: Column, decimals: int) -> Column:
    """Round a double half to even based on its exact binary value, matching Python's ``round``.

    2.675 is stored as 2.67499..., so it rounds to 2.67, whereas Spark's ``round`` and ``bround`` use
    the decimal representation and return 2.68. Scaling by a power of ten is ambiguous only when the
    product ends in exactly .5, in which case the sign of its rounding error breaks the tie.
    Null, NaN and infinities are returned unchanged.
    """
    scale = 10**decimals
    scaled = value * scale
    # Adding one term per set bit of the scale, most significant first, cancels the product
    # without any rounding (Sterbenz's lemma) and leaves exactly its error.
    error = sum(
        (
            value * 2**bit
            for bit in reversed(range(scale.bit_length()))
            if scale >> bit & 1
        ),
        -scaled,
    )
    tie_correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.5
    ).otherwise(0.0)
    return when(
        F.abs(scaled) < _EXACT_INTEGER_LIMIT, rint(scaled + tie_correction) / scale
    ).otherwise(value)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number's exact binary value to ``decimals`` places (at least one), without separators or a signed zero.

    Java's formatter uses at most 17 significant digits, so the integer and fractional parts are formatted as integers.
    """
    magnitude = F.abs(value)
    fraction_digits = rint(round_exact(magnitude % 1, decimals) * 10**decimals).cast(
        "bigint"
    )
    carry = (fraction_digits == 10**decimals).cast("bigint")
    integer_part = when(
        magnitude < 2.0**63, (magnitude.cast("bigint") + carry).cast("string")
    ).otherwise(_exact_decimal_digits(magnitude))
    sign = when(round_exact(value, decimals) < 0, "-").otherwise("")
    text = concat(
        sign,
        integer_part,
        lit("."),
        lpad((fraction_digits % 10**decimals).cast("string"), decimals, "0"),
    )
    return when(is_finite(value), text).otherwise(value.cast("string"))


def _exact_decimal_digits(magnitude: Column) -> Column:
    """Return the decimal digits of a very large double by repeatedly doubling its mantissa in base-10**9 limbs."""
    base = 10**9
    exponent = (F.floor(log2(magnitude)) - 55).cast("int")
    mantissa = (magnitude / F.pow(lit(2.0), exponent)).cast("bigint")
    little_endian_limbs = concat(
        array(mantissa % base, call_function("div", mantissa, lit(base))), lit([0] * 33)
    )

    def double_limbs(limbs: Column, _: Column) -> Column:
        carries = array_prepend(
            transform(limbs, lambda limb: (2 * limb >= base).cast("bigint")), 0
        )
        return transform(limbs, lambda limb, idx: 2 * limb % base + carries[idx])

    limbs = aggregate(sequence(lit(1), exponent), little_endian_limbs, double_limbs)
    padded = transform(reverse(limbs), lambda limb: lpad(limb.cast("string"), 9, "0"))
    return ltrim(array_join(padded, ""), lit("0"))


def clamped_divide(numerator: Column, divisor: Column, floor: float = 0.01) -> Column:
    """Divide by the larger of ``divisor`` and ``floor``, so zero and negative divisors are safe."""
    return numerator / greatest(divisor, lit(floor))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to one decimal place; 0 when both are 0."""
    return round_exact(clamped_divide(part * 100.0, whole, floor=1), 1)


def signed_log(value: Column) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses long tails. Infinite magnitudes are clamped to the largest double."""
    return signum(value) * log1p(least(F.abs(value), lit(sys.float_info.max)))
