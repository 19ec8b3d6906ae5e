"""Parsing and arithmetic for UTC ``timestamp_ntz`` values. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

# Timestamp format for JSON output: ISO 8601 with microsecond precision and no time zone.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_DECIMAL_TYPE = "decimal(20,6)"


def parse_iso_time(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp into UTC; any other format, or an invalid date or time, returns null.

    Spark's cast also accepts partial forms such as ``2025`` and drops an offset without applying
    it, so the format is validated first and the offset is subtracted afterwards.
    """
    local_time = regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    hours = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    offset = make_dt_interval(lit(0), hours, minutes)
    return (
        when(sign == "+", local_time - offset)
        .when(sign == "-", local_time + offset)
        .otherwise(local_time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast(_SECONDS_DECIMAL_TYPE).cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` after truncating each to whole seconds."""
    return _seconds_since_year_one(end) - _seconds_since_year_one(start)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in minutes, truncated toward zero."""
    return ((end - start).cast("bigint") / 60).cast("bigint")


def period_no(time: Column, period_seconds: int) -> Column:
    """Return the index of the clock-aligned period (tumbling window) containing ``time``; consecutive periods differ by 1."""
    return floor(_seconds_since_year_one(time) / period_seconds)


def microsecond_no(time: Column) -> Column:
    """Return the number of microseconds since the start of year 1."""
    return ((time - expr(_YEAR_ONE)).cast(_SECONDS_DECIMAL_TYPE) * 1_000_000).cast(
        "bigint"
    )


def period_start(period_idx: Column, period_seconds: int) -> Column:
    """Return the start timestamp for a period index from ``period_no``."""
    return timestamp_add("SECOND", period_idx * period_seconds, expr(_YEAR_ONE))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(time.cast("date"), "month")


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def _seconds_since_year_one(time: Column) -> Column:
    # Counting from year 1 keeps the interval positive, so the cast's truncation is a floor.
    return (time - expr(_YEAR_ONE)).cast("bigint")
