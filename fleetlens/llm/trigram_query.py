"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). Trigrams are
ASCII-only and lowercased, so queries are case-insensitive. Unsupported constructs are treated as
matching anything, which can only add false-positive candidates.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as opcodes
from re import _parser as regex_parser

_MAX_ALTERNATIVES = 32
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. Matches every text if there are none."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


# A plain string is a single trigram and matches the texts that contain it.
Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that is satisfied by every text the pattern matches.

    Returns ``MATCH_ALL`` if the pattern has no required trigram, or uses syntax that Python and
    Java interpret differently, such as nested character classes.
    """
    if re.search(r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\\v|\(\?[a-z]*[ux]", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


# Analysis result for a subpattern: the set of all strings it can match, or a query as a fallback.
_MatchInfo = set[str] | Query


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    required: list[Query] = []
    strings = {""}
    for match_info in (_analyze_item(*item) for item in items):
        if (
            isinstance(match_info, set)
            and len(strings) * len(match_info) <= _MAX_ALTERNATIVES
        ):
            strings = {
                prefix + suffix for prefix, suffix in product(strings, match_info)
            }
        elif isinstance(match_info, set):
            required.append(_as_query(strings))
            strings = match_info
        else:
            required += [_as_query(strings), match_info]
            strings = {""}
    return (
        _combine_queries(AllOf, [*required, _as_query(strings)])
        if required
        else strings
    )


def _analyze_item(opcode: object, argument: object) -> _MatchInfo:
    match opcode:
        case opcodes.LITERAL:
            return {chr(argument).lower()} if argument < 128 else MATCH_ALL
        case opcodes.RANGE if argument[1] - argument[0] < _MAX_CLASS_SIZE:
            codes = range(argument[0], argument[1] + 1)
            return _merge_alternatives(
                [_analyze_item(opcodes.LITERAL, code) for code in codes],
                _MAX_CLASS_SIZE,
            )
        case opcodes.IN:
            return _merge_alternatives(
                [_analyze_item(*member) for member in argument], _MAX_CLASS_SIZE
            )
        case opcodes.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]], _MAX_ALTERNATIVES
            )
        case opcodes.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {""}
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives(
                    [{""}, _analyze_sequence(body)], _MAX_ALTERNATIVES
                )
            required = _analyze_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo], max_strings: int) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        strings = set().union(*alternatives)
        if len(strings) <= max_strings:
            return strings
    return _combine_queries(AnyOf, map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    trigram_groups = (
        (string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )
    return _combine_queries(
        AnyOf, (_combine_queries(AllOf, trigrams) for trigrams in trigram_groups)
    )


def _combine_queries(
    query_type: type[AllOf] | type[AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset(
        p for q in queries for p in (q.parts if isinstance(q, query_type) else [q])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)
