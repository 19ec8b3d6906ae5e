"""Repair rejected messages that have an unambiguous fix. No values are guessed or imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline_outer,
    lit,
    lower,
    map_entries,
    regexp_extract,
    size,
    struct,
    try_element_at,
    when,
)

from tripsieve.functions import json_text
from tripsieve.operators import validation, wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, TRIP_SCHEMA, WIRE_TRIP_SCHEMA

_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def repair_rejected_trips(rejects: DataFrame) -> DataFrame:
    """Return rejects that are valid after lenient parsing, with their partition, offset and original ``reasons``.

    Lenient parsing accepts quoted numbers, and keys in the wrong case as long as the message has
    only one case-insensitive match.
    """
    object_shape = json_text.JsonShape()
    parsed = object_shape.parse(
        json_text.tag_values(json_text.decode_utf8(col("msg_value")))
    )
    entries = map_entries(object_shape.sound_value(col("_parsed")))
    # As in wire.decode, the generators block predicate pushdown so the final filter does not repeat the parsing.
    fields = inline_outer(
        array(
            struct(
                *(_parse_field_leniently(name).alias(name) for name in WIRE_TRIP_SCHEMA)
            )
        )
    )
    reparsed = (
        rejects.withColumn("_parsed", parsed)
        .withColumn("_entries", entries)
        .select(*PARTITION_OFFSET_SCHEMA, "reasons", fields)
    )
    is_valid = explode(array(validation.is_valid(id_required=True)))
    return (
        wire.coerce_types(reparsed)
        .withColumn("_valid", is_valid)
        .filter("_valid")
        .select(*PARTITION_OFFSET_SCHEMA, "reasons", *TRIP_SCHEMA)
    )


def _parse_field_leniently(name: str) -> Column:
    key = json_text.STRING_TAG + name
    exact_matches = F.filter("_entries", lambda entry: entry["key"] == key)
    caseless_matches = F.filter("_entries", lambda entry: lower(entry["key"]) == key)
    entry = coalesce(
        try_element_at(exact_matches, lit(-1)),
        when(size(caseless_matches) == 1, caseless_matches[0]),
    )
    text = json_text.as_text(entry["value"])
    return (
        text
        if WIRE_TRIP_SCHEMA[name] == "string"
        else regexp_extract(text, _JSON_NUMBER, 0).try_cast("double")
    )
