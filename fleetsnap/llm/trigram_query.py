"""Compile a regular expression into a trigram query that every matching text satisfies (based on Cox, 2012).

Trigrams are taken from UTF-8 bytes with A-Z lower-cased. A query may have false positives, but never false negatives.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass

if sys.version_info >= (3, 11):
    from re import _parser as regex_syntax
else:
    import sre_parse as regex_syntax

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[TrigramQuery]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[TrigramQuery]


TrigramQuery = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# Result of analyzing a subpattern: the exact set of strings it can match if that is small, otherwise a query.
_MatchInfo = set[bytes] | TrigramQuery


def all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AnyOf) else {query} for query in queries)
    )
    if MATCH_ALL in parts or not parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _to_trigram_query(known: _MatchInfo) -> TrigramQuery:
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _encode_code_points(code_points: Iterable[int]) -> set[bytes]:
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_character_class(members: list) -> _MatchInfo:
    chars = set()
    for opcode, value in members:
        if opcode.name == "LITERAL":
            chars |= _encode_code_points([value])
        elif opcode.name == "RANGE" and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            chars |= _encode_code_points(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_concatenation(match_infos: Iterable[_MatchInfo]) -> _MatchInfo:
    """Take the cross product of adjacent string sets while it stays small; each finished set becomes an AND clause."""
    clauses, strings = [], {b""}
    for info in match_infos:
        if not isinstance(info, set):
            clauses += [_to_trigram_query(strings), info]
            strings = {b""}
        elif len(strings) * len(info) <= _MAX_EXACT_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in info}
        else:
            clauses.append(_to_trigram_query(strings))
            strings = info
    return all_of([*clauses, _to_trigram_query(strings)]) if clauses else strings


def _analyze_repetition(min_count: int, max_count: int, body: _MatchInfo) -> _MatchInfo:
    if (min_count, max_count) == (0, 1) and isinstance(body, set):
        return body | {b""}
    # Three repetitions already contain every trigram that further repetitions would.
    repeated = _analyze_concatenation([body] * min(min_count, 3))
    return repeated if min_count == max_count <= 3 else _to_trigram_query(repeated)


def _analyze_element(opcode: str, value) -> _MatchInfo:
    if opcode == "LITERAL":
        return _encode_code_points([value])
    if opcode == "IN":
        return _analyze_character_class(value)
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    if opcode == "BRANCH":
        branches = [_analyze_pattern(branch) for branch in value[1]]
        is_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches)
            if is_exact
            else any_of(map(_to_trigram_query, branches))
        )
    if opcode == "SUBPATTERN" and not value[1] & re.UNICODE:
        return _analyze_pattern(value[3])
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        return _analyze_repetition(value[0], value[1], _analyze_pattern(value[2]))
    return MATCH_ALL


def _analyze_pattern(elements: Iterable[tuple]) -> _MatchInfo:
    return _analyze_concatenation(
        _analyze_element(opcode.name, value) for opcode, value in elements
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query for ``pattern`` under ``re.ASCII``, or ``MATCH_ALL`` if no particular trigram is required."""
    return _to_trigram_query(_analyze_pattern(regex_syntax.parse(pattern, re.ASCII)))
