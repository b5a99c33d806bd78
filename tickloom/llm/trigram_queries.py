"""Compile a regular expression to a Boolean trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes,
with A to Z lowercased, packed into an integer. Unsupported constructs are assumed to match anything, so a query has
no false negatives; at worst it is `MATCH_ALL`.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from re import _parser as syntax
from typing import TypeVar

Found = TypeVar("Found")

# String sets above this size are discarded to keep queries small.
_MAX_STRINGS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``parts``, or an OR if ``is_choice`` is set. Each part is a trigram or a subquery."""

    is_choice: bool
    parts: frozenset

    @property
    def trigrams(self) -> set[int]:
        return set().union(
            *(
                part.trigrams if isinstance(part, TrigramQuery) else {part}
                for part in self.parts
            )
        )

    def evaluate(
        self, get_postings: Callable[[int], Found], intersect: Callable, union: Callable
    ) -> Found:
        """Evaluate the query by combining posting lists. The query must contain at least one trigram."""
        operands = (
            (
                p.evaluate(get_postings, intersect, union)
                if isinstance(p, TrigramQuery)
                else get_postings(p)
            )
            for p in self.parts
        )
        return reduce(union if self.is_choice else intersect, operands)


MATCH_ALL = TrigramQuery(False, frozenset())


def all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        False,
        frozenset().union(
            *({query} if query.is_choice else query.parts for query in queries)
        ),
    )


def any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, factoring out the terms common to all alternatives."""
    alternatives = [all_of([query]).parts for query in queries]
    common = frozenset.intersection(*alternatives)
    if common in alternatives:
        return TrigramQuery(False, common)
    return TrigramQuery(
        False,
        common
        | {
            TrigramQuery(
                True,
                frozenset(
                    TrigramQuery(False, parts - common) for parts in alternatives
                ),
            )
        },
    )


def _query_containing_any(strings: Iterable[bytes]) -> TrigramQuery:
    def extract_trigrams(string: bytes) -> frozenset[int]:
        return frozenset(
            int.from_bytes(string[start : start + 3], "big")
            for start in range(len(string) - 2)
        )

    return any_of(TrigramQuery(False, extract_trigrams(string)) for string in strings)


def _limit_strings(strings: Iterable[bytes]) -> frozenset[bytes]:
    """Return the distinct strings or, if there are too many, just the empty string (a prefix and suffix of any match)."""
    return (
        distinct
        if len(distinct := frozenset(strings)) <= _MAX_STRINGS
        else frozenset([b""])
    )


@dataclass(frozen=True)
class _Facts:
    """Regex analysis result: every match has a prefix in ``heads``, has a suffix in ``tails`` and satisfies ``query``.

    ``exact`` lists all matches if there are only a few. Two-byte prefixes and suffixes are enough to derive the
    trigrams that span a concatenation boundary.
    """

    heads: frozenset[bytes] = frozenset([b""])
    tails: frozenset[bytes] = frozenset([b""])
    query: TrigramQuery = MATCH_ALL
    exact: frozenset[bytes] | None = None

    @classmethod
    def of(cls, strings: Iterable[bytes]) -> "_Facts":
        if len(exact := frozenset(strings)) > _MAX_STRINGS:
            return cls()
        return cls(
            _limit_strings(s[:2] for s in exact),
            _limit_strings(s[-2:] for s in exact),
            _query_containing_any(exact),
            exact,
        )

    def then(self, other: "_Facts") -> "_Facts":
        if (
            self.exact
            and other.exact
            and len(self.exact) * len(other.exact) <= _MAX_STRINGS
        ):
            return _Facts.of(
                left + right for left in self.exact for right in other.exact
            )
        boundary_query = _query_containing_any(
            _limit_strings(
                suffix + prefix for suffix in self.tails for prefix in other.heads
            )
        )
        return _Facts(
            (
                _limit_strings(
                    (left + prefix)[:2] for left in self.exact for prefix in other.heads
                )
                if self.exact
                else self.heads
            ),
            (
                _limit_strings(
                    (suffix + right)[-2:]
                    for suffix in self.tails
                    for right in other.exact
                )
                if other.exact
                else other.tails
            ),
            all_of([self.query, other.query, boundary_query]),
        )

    def otherwise(self, other: "_Facts") -> "_Facts":
        if self.exact and other.exact and len(self.exact | other.exact) <= _MAX_STRINGS:
            return _Facts.of(self.exact | other.exact)
        return _Facts(
            _limit_strings(self.heads | other.heads),
            _limit_strings(self.tails | other.tails),
            any_of([self.query, other.query]),
        )


def _analyze_character_class(members: list) -> _Facts:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRINGS:
            code_points += range(value[0], value[1] + 1)
        else:
            return _Facts()
    return _Facts.of(
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    )


def _concatenate_facts(parts: Iterable[_Facts]) -> _Facts:
    return reduce(_Facts.then, parts, _Facts.of([b""]))


def _analyze_pattern(items: Iterable[tuple]) -> _Facts:
    return _concatenate_facts(_analyze_item(*item) for item in items)


def _analyze_item(opcode: object, value: tuple) -> _Facts:
    if opcode is syntax.LITERAL:
        return _analyze_character_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyze_character_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _concatenate_facts([])
    if opcode is syntax.BRANCH:
        return reduce(_Facts.otherwise, map(_analyze_pattern, value[1]))
    # Skip groups that enable the Unicode flag, since they may case-fold non-ASCII letters.
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_pattern(value[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyze_pattern(value[2])
        if not min_repeats:
            return (
                body.otherwise(_concatenate_facts([])) if max_repeats == 1 else _Facts()
            )
        # The first and last three repetitions already contain every trigram that more repetitions would produce.
        repeated = _concatenate_facts([body] * min(min_repeats, 3))
        return (
            repeated
            if max_repeats == min(min_repeats, 3)
            else replace(repeated, exact=None)
        )
    return _Facts()


def regex_to_trigram_query(pattern: str) -> TrigramQuery:
    """Return the trigram query for a pattern used with ``re.ASCII``, or `MATCH_ALL` if no trigram is required."""
    return _analyze_pattern(syntax.parse(pattern, re.ASCII)).query
