"""Parse and serialize topic payloads: strict JSON objects that also allow unquoted NaN and Infinity as numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    rtrim,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _payload_checksum(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def parse_with_sentinel(payload: Column, schema: str) -> Column:
    """Parse `[payload, sentinel]` as an array of `schema`: a map of strings, or a struct with a `ts` string field.

    `from_json` stops after the first value and would ignore trailing text. Appending a sentinel forces it to read
    the whole payload. The sentinel contains the payload's hash, so the payload cannot forge it.
    """
    json_array = concat(
        lit("["), payload, lit(',{"ts":"'), _payload_checksum(payload), lit('"}]')
    )
    return from_json(json_array, f"array<{schema}>", _STRICT_JSON_OPTIONS)


def unwrap_parsed_object(parsed: Column, payload: Column) -> Column:
    """Extract the object from a `parse_with_sentinel` result; null unless the payload was exactly one complete object."""
    has_valid_sentinel = (size(parsed) == 2) & (
        get(parsed, 1)["ts"] == _payload_checksum(payload)
    )
    # Spark's parser also accepts INF and +Infinity as numbers, but the producers' JSON format does not.
    needs_token_check = payload.contains("INF") | payload.contains("+I")
    has_invalid_token = needs_token_check & regexp_replace(
        payload, _JSON_STRING_PATTERN, ""
    ).rlike(r"INF|\+I")
    return when(has_valid_sentinel & ~has_invalid_token, get(parsed, 0))


def parse_object(payload: Column, schema: str) -> Column:
    """Parse and unwrap in one expression. This parses repeatedly, so use it in conditions evaluated on few rows."""
    return unwrap_parsed_object(parse_with_sentinel(payload, schema), payload)


def has_keys(payload: Column, required_keys: Iterable[str]) -> Column:
    """Check whether the object contains all required keys. A key with a null value counts as present."""
    present_keys = map_keys(parse_object(payload, "map<string, string>"))
    return size(array_except(lit(list(required_keys)), present_keys)) == 0


def prefix_json_strings(payload: Column) -> Column:
    """Prefix every key and string value with an apostrophe, so JSON types can be recovered from values read as text."""
    return regexp_replace(payload, _JSON_STRING_PATTERN, '"\'$1"')


def json_type(prefixed_value: Column) -> Column:
    """Return the JSON type name of a value read as text from the output of `prefix_json_strings`."""
    first_char = substring(prefixed_value, 1, 1)
    return (
        when(prefixed_value.isNull(), "null")
        .when(first_char == "'", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )


def open_json_object(*columns: str) -> Column:
    """Serialize the columns as a JSON object without its closing brace. Null fields are included."""
    return rtrim(to_json(struct(*columns), {"ignoreNullFields": "false"}), lit("}"))


def close_json_object(json_prefix: Column, numeric_columns: Iterable[str]) -> Column:
    """Complete `open_json_object` output with numeric columns. Unlike `to_json`, leave NaN and Infinity unquoted."""
    fields = (
        concat(lit(f',"{name}":'), col(name).cast("string")) for name in numeric_columns
    )
    return concat(json_prefix, *fields, lit("}"))
