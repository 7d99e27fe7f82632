"""Helpers for JSON stored as strings, which preserves key order and unknown fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
)

from fleetsnap.functions.text import joined

STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. Unlike ``when``, this evaluates ``value`` only once."""
    return get(F.filter(array(value), predicate), 0)


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as the DDL type ``schema``, returning null unless it is exactly one complete value of that type.

    ``from_json`` stops after the first value and returns partial results for malformed input. Wrapping the text in an
    envelope makes trailing content a syntax error and exposes parse failures in the corrupt-record field.
    """
    envelope = from_json(
        joined('{"items":[', text, '],"read_to_end":true}'),
        f"items array<{schema}>, read_to_end boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelope = null_unless(
        envelope,
        lambda e: e["damaged"].isNull() & e["read_to_end"] & (size(e["items"]) == 1),
    )
    return get(valid_envelope["items"], 0)


def parse_json_with_list_field(text: Column, schema: str, field: str) -> Column:
    """Parse an object like ``parse_json_strict``, requiring ``field`` to be absent, null or an array of objects."""
    return null_unless(
        parse_json_strict(text, schema),
        lambda obj: obj[field].isNull() | forall(obj[field], isnotnull),
    )


def compact(valid_json: Column) -> Column:
    """Minify a JSON object or array by removing whitespace and unnecessary escapes, preserving key order."""
    return unescape_surrogates(get_json_object(valid_json, "$"))


def unescape_surrogates(json: Column) -> Column:
    """Unescape characters above U+FFFF, which Spark writes as surrogate pairs whenever it copies nested JSON."""
    # Encoding doubles each backslash. Undo that for surrogate escapes so that decoding unescapes only those.
    encoded = regexp_replace(quote(json), r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    return when(json.contains("\\uD"), get_json_object(encoded, "$")).otherwise(json)


def quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal. A null input becomes the JSON literal ``null``."""
    return btrim(to_json(array(text)), lit("[]"))


def unquote(literal: Column) -> Column:
    """Decode a JSON string literal."""
    return when(literal.contains("\\"), get_json_object(literal, "$")).otherwise(
        btrim(literal, lit('"'))
    )


def json_array(items: Column) -> Column:
    """Combine an array of serialised JSON values into one compact JSON array."""
    return joined("[", array_join(items, ",", "null"), "]")
