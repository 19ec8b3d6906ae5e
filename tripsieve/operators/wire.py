"""JSON serialization for trips: decoding, type coercion, validation and encoding. Runs entirely in the JVM."""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    octet_length,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from tripsieve.functions import json_text
from tripsieve.functions.times import ISO_FORMAT, parse_iso_time
from tripsieve.operators import validation
from tripsieve.schema import (
    PARTITION_OFFSET_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    WIRE_TRIP_SCHEMA,
    Schema,
    to_ddl,
)

_TAGGED_TRIP_SCHEMA: Schema = {
    json_text.STRING_TAG + name: "string" for name in WIRE_TRIP_SCHEMA
}


def decode(messages: DataFrame) -> DataFrame:
    """Add the loosely typed trip fields and a ``malformed`` flag for values that are not a single JSON object.

    Unknown keys are dropped and missing ones are null. A numeric field that contains anything but a
    JSON number is null, without affecting the other fields.
    """
    # The generator blocks predicate pushdown. Without it, each downstream filter would be rewritten
    # in terms of the raw value and parse it again.
    return (
        _read_json(
            messages, json_text.decode_utf8(col("msg_value")), "_trip", in_array=False
        )
        .withColumn("_trip", explode(array("_trip")))
        .selectExpr("*", "_trip IS NULL AS malformed", "_trip.*")
        .drop("_trip")
    )


def decode_arrays(df: DataFrame, text: Column) -> DataFrame:
    """Decode a JSON array of objects like ``decode``, returning one row per object with its index in ``item_no``.

    Any other text is ``malformed``. Malformed text and empty arrays each produce one row with a null index.
    """
    objects = when(forall("_trips", isnotnull), col("_trips"))
    return (
        _read_json(df, text, "_trips", in_array=True)
        .withColumn("malformed", objects.isNull())
        .select("*", posexplode_outer(objects).alias("item_no", "_trip"))
        .select("*", "_trip.*")
        .drop("_trips", "_trip")
    )


def coerce_types(decoded: DataFrame) -> DataFrame:
    """Parse the timestamps, truncate the passenger count to an integer and round the amounts."""
    return validation.round_amounts(decoded.withColumns(_coercion_exprs()))


def decode_and_validate(messages: DataFrame) -> DataFrame:
    """Decode and coerce every message, and add its rejection ``reasons`` (null for valid messages).

    A message that only exceeds the nesting limit of Spark's parser is ``nested_too_deeply``, not ``malformed``.
    """
    value = col("msg_value")
    is_too_deep = (
        octet_length(value) > 2 * json_text.MAX_DEPTH
    ) & json_text.exceeds_max_depth(value.cast("string"))
    reasons = when(
        col("malformed"), when(is_too_deep, "nested_too_deeply").otherwise("malformed")
    ).when(~validation.is_valid(id_required=True), validation.reasons(id_required=True))
    # As in decode, the generator blocks predicate pushdown so filtering on reasons does not repeat upstream work.
    return coerce_types(decode(messages)).withColumn("reasons", explode(array(reasons)))


def accepted(checked: DataFrame, *extra: str) -> DataFrame:
    """Return the valid messages with their partition, offset, broker time, trip fields and ``extra`` columns."""
    return checked.filter("reasons IS NULL").selectExpr(
        *PARTITION_OFFSET_SCHEMA, "broker_time", *TRIP_SCHEMA, *extra
    )


def refused(checked: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw bytes and rejection reasons."""
    return checked.filter("reasons IS NOT NULL").selectExpr(*REJECTED_MESSAGE_SCHEMA)


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse raw messages into typed trips, dropping invalid messages."""
    return accepted(decode_and_validate(messages))


def encode(df: DataFrame, fields: Iterable[str] = TRIP_SCHEMA) -> DataFrame:
    """Serialize rows to messages keyed by trip ID, with ``fields`` as a UTF-8 JSON object."""
    value = to_json(struct(*fields), {"timestampNTZFormat": ISO_FORMAT})
    return df.select(
        col("trip_id").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def deserialize(messages: DataFrame, schema: Schema = TRIP_SCHEMA) -> DataFrame:
    """Reverse ``encode`` for messages known to be well-formed, returning the key as a string and the fields."""
    fields = from_json(col("msg_value").cast("string"), to_ddl(schema))
    return messages.select(col("msg_key").cast("string"), inline(array(fields)))


def _read_json(
    df: DataFrame, text: Column, output_col: str, *, in_array: bool
) -> DataFrame:
    typed_expr, result_expr = _json_parse_exprs(in_array)
    parsed = df.withColumn("_text", text).withColumn("_typed", typed_expr)
    return parsed.withColumn(output_col, result_expr).drop("_text", "_typed")


@cache
def _json_parse_exprs(in_array: bool) -> tuple[Column, Column]:
    """Build the expressions for the initial typed parse and the final result.

    Clean input is parsed once, directly into its types. Input is reparsed to recover each value's
    original form only if the parser reports an error or may have reformatted a number.
    """
    text, typed = col("_text"), col("_typed")
    plain = json_text.JsonShape(WIRE_TRIP_SCHEMA, in_array)
    tagged = json_text.JsonShape(_TAGGED_TRIP_SCHEMA, in_array)

    def may_be_reformatted(trip: Column) -> Column:
        string_fields = (
            trip[name] for name, dtype in WIRE_TRIP_SCHEMA.items() if dtype == "string"
        )
        return reduce(or_, map(json_text.may_be_reprinted, string_fields))

    def decode_tagged_trips(parsed: Column) -> Column:
        value = tagged.sound_value(parsed)
        return transform(value if in_array else array(value), _strip_type_tags)

    unchecked = get(typed["values"], 1)
    needs_reparse = typed["fault"].isNotNull() | (
        exists(unchecked, may_be_reformatted)
        if in_array
        else may_be_reformatted(unchecked)
    )
    # Passing a value through a one-element array evaluates it once, however often it is referenced.
    trips = transform(
        array(tagged.parse(json_text.tag_values(text))), decode_tagged_trips
    )[0]
    result_expr = when(needs_reparse, trips if in_array else trips[0]).otherwise(
        plain.sound_value(typed)
    )
    return plain.parse(text, bare_nan=False), result_expr


def _strip_type_tags(trip: Column) -> Column:
    parsers = {"double": json_text.as_number, "string": json_text.as_text}
    fields = (
        parsers[dtype](trip[json_text.STRING_TAG + name]).alias(name)
        for name, dtype in WIRE_TRIP_SCHEMA.items()
    )
    return when(trip.isNotNull(), struct(*fields))


@cache
def _coercion_exprs() -> dict[str, Column]:
    return {
        "pickup_datetime": parse_iso_time(col("pickup_datetime")),
        "dropoff_datetime": parse_iso_time(col("dropoff_datetime")),
        "passenger_count": col("passenger_count").try_cast("int"),
    }
