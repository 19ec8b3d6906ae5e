"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores text after the first value, cannot distinguish ``"2"`` from ``2``
in a string column, and re-serializes numbers that it returns as strings. Wrapping the text in an
envelope solves the first problem, and a type tag on every string and number solves the other two.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    translate,
    try_validate_utf8,
    when,
)

from tripsieve.schema import Schema, to_ddl

STRING_TAG = "s"
NUMBER_TAG = "n"

# Maximum nesting depth that Spark's parser accepts inside the envelope.
MAX_DEPTH = 998

# Matches the rest of a string after its opening quote. The closing quote is optional, so that
# truncated input is still scanned only once.
_STRING_BODY = r'(?s:[^"\\]++|\\.)*+"?'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# The parser rejects keys of 50,000 characters. Keys over this limit are truncated to half of it.
_LONG_KEY_LENGTH = 48_000

# Unknown to producers, so a payload cannot close the envelope and forge another.
_SENTINEL = uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class JsonShape:
    """The expected schema: a struct of ``fields``, or a string map if there are none; with ``in_array``, an array of these."""

    fields: Schema | None = None
    in_array: bool = False

    def parse(self, text: Column, *, bare_nan: bool = True) -> Column:
        """Parse JSON text between two sentinels, for ``sound_value``. ``bare_nan`` allows unquoted NaN and infinities.

        The result's ``fault`` field is set if the text is malformed or any value does not match its type.
        """
        data_type = (
            f"struct<{to_ddl(self.fields)}>" if self.fields else "map<string, string>"
        )
        sentinel_json = f'{{"{self._seal_key}":"{_SENTINEL}"}}'
        if self.in_array:
            data_type = f"array<{data_type}>"
            sentinel_json = f"[{sentinel_json}]"
        envelope = concat(
            lit(f'{{"values":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
        )
        options = {
            "columnNameOfCorruptRecord": "fault",
            "allowSingleQuotes": False,
            "allowNonNumericNumbers": bare_nan,
        }
        return from_json(envelope, f"values array<{data_type}>, fault string", options)

    def sound_value(self, parsed: Column) -> Column:
        """Return the parsed value; null unless the text was exactly one value matching this schema."""
        values = parsed["values"]
        first, last = (
            get(get(values, idx), 0) if self.in_array else get(values, idx)
            for idx in (0, 2)
        )
        is_envelope_valid = (
            (size(values) == 3)
            & (first[self._seal_key] == _SENTINEL)
            & (last[self._seal_key] == _SENTINEL)
        )
        return when(parsed["fault"].isNull() & is_envelope_valid, get(values, 1))

    @property
    def _seal_key(self) -> str:
        return next(
            (
                name
                for name, data_type in (self.fields or {}).items()
                if data_type == "string"
            ),
            "seal",
        )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def tag_values(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_TAG``, and quote every number with a ``NUMBER_TAG`` prefix."""
    # Each match resumes where the previous one ended and consumes whole strings, so none starts inside a string.
    not_a_long_key = (
        rf'[^"]++|"{_CHARACTER}{{0,{_LONG_KEY_LENGTH}}}+"|"{_CHARACTER}*+"(?!\s*+:)'
    )
    long_key_pattern = rf'\G((?:{not_a_long_key})*+"{_CHARACTER}{{{_LONG_KEY_LENGTH // 2}}}+){_CHARACTER}++"'
    text = when(
        octet_length(text) > _LONG_KEY_LENGTH,
        regexp_replace(text, long_key_pattern, '$1"'),
    ).otherwise(text)
    text = regexp_replace(text, f'"({_STRING_BODY})', f'"{STRING_TAG}$1')
    number_pattern = rf'\G((?:[^"\d-]++|"{_STRING_BODY}|-(?!\d))*+)({_NUMBER})(?!\s*+:)'
    return regexp_replace(text, number_pattern, f'$1"{NUMBER_TAG}$2"')


def may_be_reprinted(value: Column) -> Column:
    """Check whether a string parsed from untagged JSON may be a re-serialized number, object or array."""
    return value.rlike(r'\A(?:[\[{"]|0\z|-?\d++\.\d)').eqNullSafe(True)


def exceeds_max_depth(text: Column) -> Column:
    """Check whether the text's brackets are balanced but nested roughly ``MAX_DEPTH`` or more levels deep."""
    brackets = translate(
        regexp_replace(text, rf'"{_STRING_BODY}|[^"\[\]{{}}]++', ""), "{}", "[]"
    )
    is_balanced = 2 * length(replace(brackets, lit("]"))) == length(brackets)
    return is_balanced & replace(brackets, lit("[]")).contains("[" * MAX_DEPTH)


def untag(tagged: Column) -> Column:
    """Strip the type tag from a tagged string or number."""
    return substr(tagged, lit(len(STRING_TAG) + 1))


def json_type(tagged: Column) -> Column:
    """Return the JSON type name of a value that was parsed as a string from tagged JSON."""
    first_char = substring(tagged, 1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_number(tagged: Column) -> Column:
    """Convert a value from tagged JSON to a double; null unless it was written as a number."""
    return (
        when(tagged.startswith(NUMBER_TAG), untag(tagged))
        .otherwise(_strip_quotes(tagged))
        .try_cast("double")
    )


def as_text(tagged: Column) -> Column:
    """Return a tagged string's content, or any other value's untagged JSON, preserving the original number formatting."""
    nested_tag_pattern = f'"{NUMBER_TAG}([^"]*+)"|("){STRING_TAG}({_STRING_BODY})'
    is_tagged = tagged.startswith(STRING_TAG) | tagged.startswith(NUMBER_TAG)
    return when(is_tagged, untag(tagged)).otherwise(
        regexp_replace(_strip_quotes(tagged), nested_tag_pattern, "$1$2$3")
    )


def _strip_quotes(tagged: Column) -> Column:
    # The parser adds quotes around an unquoted NaN or infinity when returning it as a string.
    return btrim(tagged, lit('"'))
