"""Library descriptors: JSON objects such as ``{"jar":"s3://b/a.jar"}`` or ``{"pypi":{"package":"a==1"}}``.

The first key is the library kind. ``canonical`` validates raw text; the other functions expect its output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    map_values,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from fleetsnap.functions.json_text import (
    STRING_LITERAL_PATTERN,
    compact,
    null_unless,
    parse_json_strict,
    quote,
    unescape_surrogates,
)
from fleetsnap.functions.text import joined

# A string value with one of these prefixes is a file URI, regardless of the library kind.
FILE_PREFIXES = ("dbfs", "abfss", "s3")
# Maps each library kind installed from a package repository to the field that identifies the package.
REPOSITORY_FIELDS = {"maven": "coordinates", "pypi": "package", "cran": "package"}

# Patterns for compact JSON limited to strings, string arrays and one level of nesting, where only quotes are escaped.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+(?:\\"[^"\\\x00-\x1f]*+)*+"'
_PLAIN_LIST_PATTERN = rf"\[{_PLAIN_STRING_PATTERN}(?:,{_PLAIN_STRING_PATTERN})*+\]"


def _build_object_pattern(value_pattern: str) -> str:
    member_pattern = (
        f"{_PLAIN_STRING_PATTERN}:(?:{_PLAIN_STRING_PATTERN}|{value_pattern})"
    )
    return rf"\{{{member_pattern}(?:,{member_pattern})*+\}}"


_CANONICAL_JSON_PATTERN = (
    rf"\A{_build_object_pattern(_build_object_pattern(_PLAIN_LIST_PATTERN))}\z"
)
_FIRST_KEY_PATTERN = rf"\A\{{{STRING_LITERAL_PATTERN}:"
_FLAT_OBJECT_PATTERN = rf'\{{(?:[^{{}}"]++|{STRING_LITERAL_PATTERN})*+\}}'


def canonical(text: Column) -> Column:
    """Normalise a descriptor to compact JSON, returning null unless ``text`` is a non-empty JSON object.

    Nearly all descriptors are already compact and contain only strings. A regex fast path matches those several times
    faster than the JSON parser, which is used as the fallback.
    """
    has_key = size(parse_json_strict(text, "map<string,string>")) > 0
    return when(text.rlike(_CANONICAL_JSON_PATTERN), text).when(
        text.contains("}") & has_key, compact(text)
    )


def _extract_nth_string(descriptor: Column, n: int) -> Column:
    """Extract the ``n``-th key or string value. If there are no escapes, splitting on quotes is sufficient."""
    between_quotes = substring_index(substring_index(descriptor, '"', 2 * n), '"', -1)
    literal = get(regexp_extract_all(descriptor, lit(STRING_LITERAL_PATTERN), 0), n - 1)
    return when(descriptor.contains("\\"), get_json_object(literal, "$")).otherwise(
        between_quotes
    )


def kind_of(descriptor: Column) -> Column:
    return _extract_nth_string(descriptor, 1)


def value_json(descriptor: Column) -> Column:
    """Return the value of the first key as compact JSON."""
    regex_value = regexp_extract(
        descriptor,
        f"{_FIRST_KEY_PATTERN}({STRING_LITERAL_PATTERN}|{_FLAT_OBJECT_PATTERN}|null)",
        1,
    )
    parsed_value = get(map_values(from_json(descriptor, "map<string,string>")), 0)
    return coalesce(nullif(regex_value, lit("")), unescape_surrogates(parsed_value))


def is_file(descriptor: Column) -> Column:
    """Return whether the descriptor references a stored file. The result is never null."""
    return coalesce(
        descriptor.rlike(f'{_FIRST_KEY_PATTERN}"(?:{"|".join(FILE_PREFIXES)})'),
        lit(False),
    )


def uri_of(descriptor: Column) -> Column:
    """Return the library's file URI, or null if it is not a file library."""
    return when(is_file(descriptor), _extract_nth_string(descriptor, 2))


def build_file_descriptor(kind: Column, uri: Column) -> Column:
    return joined("{", quote(kind), ":", quote(uri), "}")


def extract_requirement(descriptor: Column) -> Column:
    """Extract the Maven coordinates or package requirement of a repository library; null for other libraries."""
    parsed = try_parse_json(descriptor)
    requirement = coalesce(
        *(
            when(
                descriptor.startswith(f'{{"{kind}":{{'),
                try_variant_get(parsed, f"$.{kind}.{field}", "variant"),
            )
            for kind, field in REPOSITORY_FIELDS.items()
        )
    )
    return null_unless(requirement, lambda value: to_json(value).startswith('"')).cast(
        "string"
    )


def extract_package_name(kind: Column, requirement: Column) -> Column:
    """Strip the version from a requirement. PyPI names are lowercased, with ``_`` and ``.`` normalised to ``-``."""
    name = regexp_extract(requirement, r"\A[A-Za-z0-9._-]*", 0)
    return (
        when(kind == "maven", substring_index(requirement, ":", 2))
        .when(kind == "pypi", translate(lower(name), "_.", "--"))
        .otherwise(name)
    )
