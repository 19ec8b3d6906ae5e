"""Generate IDs for trips that are missing one."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    isnull,
    length,
    lit,
    lpad,
    octet_length,
    when,
)

ID_PREFIX = "TXN-"


def with_trip_ids(
    trips: DataFrame, key: str = "row_id", min_digits: int = 16
) -> DataFrame:
    """Fill each null ``trip_id`` with ``TXN-`` followed by the row's unique integer key in hexadecimal.

    Unlike random IDs, key-based IDs cannot collide with each other. They are zero-padded to a width
    that no existing ID of the same format uses, so they cannot collide with existing IDs either.
    """
    return with_ids_of_width(trips, find_unused_id_width(trips, key, min_digits), key)


def find_unused_id_width(
    trips: DataFrame, key: str = "row_id", min_digits: int = 16
) -> int:
    """Return the smallest unused ID width, at least ``min_digits``, that fits every new ID. Scans two columns."""
    required_width = F.max(when(isnull("trip_id"), length(_key_to_hex(key))))
    used_widths, required_width = trips.agg(
        collect_set(existing_id_width(min_digits)), required_width
    ).first()
    return next(
        width
        for width in count(max(min_digits, required_width or 0))
        if width not in used_widths
    )


def with_ids_of_width(trips: DataFrame, width: int, key: str = "row_id") -> DataFrame:
    new_id = concat(lit(ID_PREFIX), lpad(_key_to_hex(key), width, "0"))
    return trips.withColumn("trip_id", coalesce("trip_id", new_id))


def existing_id_width(min_digits: int) -> Column:
    """Return the digit count of a ``trip_id`` in the generated format with at least ``min_digits``, else null."""
    trip_id = col("trip_id")
    width = octet_length(trip_id) - len(ID_PREFIX)
    return when(
        (width >= min_digits) & trip_id.rlike(rf"\A{ID_PREFIX}[0-9A-F]+\z"), width
    )


def _key_to_hex(key: str) -> Column:
    return F.hex(col(key).cast("bigint"))
