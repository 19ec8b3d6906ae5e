"""Validation rules for trip records.

Every field must be present, every number finite, the passenger count between 1 and 9, and distance
and tip non-negative. Distance, fare and total are validated as rounded to two decimal places.
Nothing else is checked: unusual fares, times and locations are left to the anomaly detector.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from tripsieve.functions.numbers import is_finite, round_exact
from tripsieve.schema import TRIP_SCHEMA

ROUNDED_FIELDS = ("trip_distance", "fare_amount", "total_amount")

_RANGE_CHECKS = {
    "passenger_count": "passenger_count BETWEEN 1 AND 9",
    # Matches exactly the values that round to 0.00 or more. In this form the predicate holds both
    # before and after rounding, and is pushed down to the Parquet scan.
    "trip_distance": "trip_distance > -0.005D",
    "tip_amount": "tip_amount >= 0",
}


def round_amounts(trips: DataFrame) -> DataFrame:
    """Round distance, fare and total to two decimal places. The tip is not rounded."""
    return trips.withColumns(_rounded_amounts())


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return the valid rows of a trips table with amounts rounded. ``trip_id`` is optional for table rows."""
    return round_amounts(trips.filter(is_valid(id_required=False)))


def filter_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_trips`` rejects, unchanged, with their rejection ``reasons``."""
    return trips.filter(~is_valid(id_required=False)).withColumn(
        "reasons", reasons(id_required=False)
    )


def find_rule_violations(trips: DataFrame) -> DataFrame:
    """Return one row per invalid field, adding ``field_name``, ``broken_rule`` and the trip's ``faults`` count."""
    field_results = [
        struct(lit(name).alias("field_name"), violation.alias("broken_rule"))
        for name, violation in _first_violation_by_field(id_required=False).items()
    ]
    violations = F.filter(
        array(*field_results), lambda result: result["broken_rule"].isNotNull()
    )
    return trips.filter(~is_valid(id_required=False)).select(
        "*", inline(violations), size(violations).alias("faults")
    )


@cache
def is_valid(*, id_required: bool) -> Column:
    """Return a non-null boolean column that is true when the row passes every rule."""
    return reduce(
        and_,
        (
            check
            for rules in _build_validation_rules(id_required).values()
            for check in rules.values()
        ),
    )


@cache
def reasons(*, id_required: bool) -> Column:
    """Return the row's violations as sorted, comma-separated ``field:rule`` entries."""
    violations = _first_violation_by_field(id_required)
    return concat_ws(
        ",", *(concat(lit(f"{name}:"), violations[name]) for name in sorted(violations))
    )


@cache
def _rounded_amounts() -> dict[str, Column]:
    return {name: round_exact(col(name), 2) for name in ROUNDED_FIELDS}


@cache
def _build_validation_rules(id_required: bool) -> dict[str, dict[str, Column]]:
    """Build the conditions that each field must satisfy, keyed by violation name."""
    rules = {
        name: {"missing": col(name).isNotNull()}
        for name in TRIP_SCHEMA
        if id_required or name != "trip_id"
    }
    for name, field_rules in rules.items():
        if TRIP_SCHEMA[name] == "double":
            field_rules["not_finite"] = is_finite(col(name))
        if name in _RANGE_CHECKS:
            field_rules["out_of_range"] = expr(_RANGE_CHECKS[name])
    return rules


@cache
def _first_violation_by_field(id_required: bool) -> dict[str, Column]:
    return {
        name: coalesce(*(when(~check, violation) for violation, check in rules.items()))
        for name, rules in _build_validation_rules(id_required).items()
    }
