"""Strict parsing and lossless serialization of JSON objects.

Spark's parser normalizes numbers (1.50 becomes 1.5) and accepts "+INF" as a number. To avoid this,
strings and numbers are rewritten as tagged strings before parsing: "a" becomes "|a" and 1.50
becomes "1.50|". The parser validates the structure at any depth, while the tags preserve each
value's original text and type.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

# Field types. ANY_TEXT accepts any value and returns non-string values as JSON text.
ANY_TEXT = "string"
STRING = "only string"
INTEGER = "bigint"
NUMBER = "double"

_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRING_CONTENT_PATTERN = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER_PATTERN = r"-?+(?:(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|Infinity)|NaN"
# An unterminated string consumes the rest of the input, leaving the enclosing object unclosed.
_SCALAR_PATTERN = rf'"({_STRING_CONTENT_PATTERN})"?|(?=[-\dIN])(?<=[\s:,\[])({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_TAGGED_SCALAR_PATTERN = rf'(")\|({_STRING_CONTENT_PATTERN}")|"([^|]++)\|"'


def _tag_scalars(text: Column) -> Column:
    return regexp_replace(text, _SCALAR_PATTERN, '"$2|$1"')


def _untag_scalars(text: Column) -> Column:
    return regexp_replace(text, _TAGGED_SCALAR_PATTERN, "$1$2$3")


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def _parse_field(value: Column, dtype: str) -> Column:
    """Parse a tagged value as `dtype`, returning null on a type mismatch."""
    string_value = when(value.startswith("|"), substr(value, lit(2)))
    literal_text = substring_index(value, "|", 1)
    if dtype == STRING:
        return string_value
    if dtype == ANY_TEXT:
        return string_value.when(_is_nested(value), _untag_scalars(value)).otherwise(
            literal_text
        )
    quoted_number = when(value.isin("|NaN", "|Infinity", "|-Infinity"), string_value)
    return quoted_number.otherwise(literal_text).try_cast(dtype)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def parse_object(text: Column, dtypes: Mapping[str, str]) -> Column:
    """Parse the declared fields of a JSON object into a struct. Any other input returns null.

    `from_json` ignores trailing content after the first value. To detect it, the input is parsed as
    the first element of an array that must have exactly two. The second is a sentinel containing
    the input's hash, which the input cannot forge.
    """
    checksum = F.hash(text)
    wrapped = concat(
        lit("["),
        _tag_scalars(text),
        lit(',{"seal":'),
        checksum.cast("string"),
        lit("}]"),
    )
    schema = (
        f"array<struct<{', '.join(f'`|{name}` string' for name in dtypes)}, seal int>>"
    )

    def extract_fields(parsed: Column) -> Column:
        fields = [
            _parse_field(parsed[0][f"|{name}"], dtype).alias(name)
            for name, dtype in dtypes.items()
        ]
        has_sentinel = (size(parsed) == 2) & (get(parsed, 1)["seal"] == checksum)
        return when(has_sentinel & get(parsed, 0).isNotNull(), struct(*fields))

    return _bind_once(from_json(wrapped, schema, _STRICT_READ_OPTIONS), extract_fields)


def encode_object(*fields: Column | str) -> Column:
    """Serialize fields as a JSON object with explicit nulls and microsecond UTC timestamps."""
    return to_json(struct(*fields), _LOSSLESS_WRITE_OPTIONS)


def drop_fields(text: Column, names: Sequence[str]) -> Column:
    """Drop top-level fields that are in `names` or null. `text` must be a valid JSON object."""

    def should_keep(key: Column, value: Column) -> Column:
        return ~key.isin(*(f"|{name}" for name in names)) & value.isNotNull()

    def quote_string(string: Column) -> Column:
        return btrim(to_json(array(string)), lit("[]"))

    def serialize_field(field: Column) -> Column:
        value = field["value"]
        raw_json = when(_is_nested(value) | value.isin("true", "false"), value)
        return concat(
            quote_string(field["key"]),
            lit(":"),
            raw_json.otherwise(quote_string(value)),
        )

    fields = map_filter(
        from_json(_tag_scalars(text), "map<string,string>", _STRICT_READ_OPTIONS),
        should_keep,
    )
    body = array_join(transform(map_entries(fields), serialize_field), ",")
    return _untag_scalars(concat(lit("{"), body, lit("}")))
