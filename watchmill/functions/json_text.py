"""Strict parsing of exported JSON lines with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from watchmill import schemas
from watchmill.functions.formats import matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers prevent regex stack overflows on long lines.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)([-+.0-9eE]++)'
# The JSON parser limits numbers to about 1,000 digits.
_LONG_DIGITS = "([0-9]{200})[0-9]++"
_REFORMATTED_NUMBER = r'(?<!"_score":)\s*+(?:-0|-?[0-9]++[.eE])'
_LOSSY_NUMBER = rf"[:,\[](?:{_REFORMATTED_NUMBER}|\s*+[-+.0-9eE]{{200}})"
_KEY_STRING_OR_DIGITS = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"|([0-9])[0-9]*+'
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_VALUE = rf"{_PLAIN_STRING}|0|-?[1-9][0-9]{{0,18}}+|null"


def _object_pattern(value_pattern: str) -> str:
    entry_pattern = rf"{_PLAIN_STRING}: ?(?:{value_pattern})"
    return rf"\{{{entry_pattern}(?:, ?{entry_pattern})*+\}}"


_PLAIN_RECORD = _object_pattern(f"{_PLAIN_VALUE}|{_object_pattern(_PLAIN_VALUE)}")


def is_plain_record(line: Column) -> Column:
    """Check for an object of unescaped strings, integers and nulls, at most two levels deep.

    This regex fast path covers nearly all lines and is several times faster than the JSON parser.
    """
    return matches(line, _PLAIN_RECORD)


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one complete JSON object."""
    return when(is_plain_record(line), True).otherwise(_parses_as_single_object(line))


def _parses_as_single_object(line: Column) -> Column:
    """Check whether the line parses as one JSON object with no trailing content.

    Spark ignores anything after the first value, so the line is wrapped in an array that must end
    with a sentinel. The sentinel is the line's own hash, which the line cannot forge.
    """
    sentinel = xxhash64(line).cast("string")
    truncated = regexp_replace(line, _LONG_DIGITS, "$1")
    wrapped = concat(lit("["), truncated, lit(',{"~end":"'), sentinel, lit('"}]'))

    def is_object_and_sentinel(items: Column) -> Column:
        first, second = get(items, 0), get(items, 1)
        return (size(items) == 2) & first.isNotNull() & (second["~end"] == sentinel)

    items = from_json(wrapped, "array<struct<`~end`: string>>", _STRICT_JSON_OPTIONS)
    return exists(array(items), is_object_and_sentinel).eqNullSafe(True)


def parse_plain_event(line: Column) -> Column:
    """Parse an event line that has no numbers Spark would reformat, such as a plain record."""
    return from_json(line, schemas.LANDING_EVENT, _STRICT_JSON_OPTIONS)


def parse_event(line: Column) -> Column:
    """Parse a JSON object line into a `schemas.LANDING_EVENT` struct.

    Spark reformats 1e3 as 1000.0 and 12345678.5 as 1.23456785E7, but duration validation depends on
    the original literal. In the few lines with such a number, all numbers are quoted and prefixed
    with a marker built from the line's hash. The markers and quotes are stripped after parsing.
    """
    marker = concat(lit("~"), xxhash64(line).cast("string"), lit("~"))
    marked_line = regexp_replace(
        line, _UP_TO_NEXT_NUMBER, concat(lit('$1"'), marker, lit('$2"'))
    )
    marked_number_pattern = concat(lit('"?'), marker, lit('([-+.0-9eE]++)"?'))

    def strip_markers(value: Column, data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return regexp_replace(value, marked_number_pattern, lit("$1"))
        return struct(
            *(strip_markers(value[f.name], f.dataType).alias(f.name) for f in data_type)
        )

    schema = StructType.fromDDL(schemas.LANDING_EVENT)
    lossless_events = transform(
        array(parse_plain_event(marked_line)), lambda row: strip_markers(row, schema)
    )
    has_lossy_number = line.rlike(_LOSSY_NUMBER)
    return when(has_lossy_number, lossless_events[0]).otherwise(parse_plain_event(line))


def parse_whole_seconds(text: Column) -> Column:
    """Parse a plain decimal, truncating toward zero; return null if invalid or beyond 64 bits."""
    is_decimal = matches(text, r"-?[0-9]+(?:\.[0-9]+)?")
    return when(is_decimal, substring_index(text, ".", 1).try_cast("bigint"))


def json_skeleton(line: Column) -> Column:
    """Empty the string values in valid JSON and truncate each digit sequence to one digit.

    Keys and value types are preserved, so millions of lines reduce to a few distinct skeletons.
    """
    return regexp_replace(line, _KEY_STRING_OR_DIGITS, "$1$2$2$3")


def json_entries(json_object: Column) -> Column:
    """Return an object's (key, value) string pairs, keeping the last value for duplicate keys."""
    entries = map_entries(
        from_json(json_object, "map<string, string>", _STRICT_JSON_OPTIONS)
    )

    def deduplicate_by_key(reversed_entries: Column) -> Column:
        return F.filter(
            reversed_entries,
            lambda entry, i: array_position(reversed_entries["key"], entry["key"])
            == i + 1,
        )

    # Passing the entries through a lambda parses the object once rather than once per key.
    return transform(array(reverse(entries)), deduplicate_by_key)[0]


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value extracted by `json_entries` from a `json_skeleton`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]\z"), "integer")
        .otherwise("number")
    )
