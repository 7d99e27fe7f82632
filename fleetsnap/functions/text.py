"""String helpers that handle all Unicode whitespace, unlike ``trim``, which only removes ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

# Unicode whitespace and the four ASCII separator control characters.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind limits matching to one attempt per whitespace sequence, which keeps the search linear.
_TRAILING_WHITESPACE_PATTERN = rf"(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"


def strip(text: Column) -> Column:
    return regexp_replace(
        text, rf"\A{WHITESPACE_PATTERN}++|{_TRAILING_WHITESPACE_PATTERN}", ""
    )


def strip_end(text: Column) -> Column:
    return regexp_replace(text, _TRAILING_WHITESPACE_PATTERN, "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def before(text: Column, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or the whole string if it is not found."""
    return substring_index(text, delimiter, 1)


def after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    start = instr(text, delimiter)
    return when(start > 0, substr(text, start + len(delimiter)))


def joined(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Nulls propagate, so a missing part never yields a valid-looking path."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )
