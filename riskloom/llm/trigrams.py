"""Boolean trigram queries for regular expressions, and the inverted index that evaluates them (Cox, 2012).

A query is a necessary condition for a text to match the regex. Both queries and the index lowercase ASCII letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np

from riskloom.llm.arrays import run_start_mask
from riskloom.llm.texts import TextBatch

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 12
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of ``terms``, each a trigram or a subquery. A query with no terms matches every text."""

    needs_all: bool = True
    terms: frozenset[bytes | TrigramQuery] = frozenset()

    @classmethod
    def all_of(cls, queries: Iterable[TrigramQuery]) -> TrigramQuery:
        """Combine queries with AND."""
        return cls(
            True,
            frozenset().union(
                *(query.terms if query.needs_all else {query} for query in queries)
            ),
        )

    @classmethod
    def any_of(cls, queries: Iterable[TrigramQuery]) -> TrigramQuery:
        """Combine queries with OR."""
        queries = frozenset(queries)
        if len(queries) == 1:
            return next(iter(queries))
        return cls(False, queries) if all(query.terms for query in queries) else cls()

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


def regex_to_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a Python regular expression that is run with ``re.ASCII``."""
    return _build_sequence_query(regex_parser.parse(pattern, re.ASCII))


def _build_sequence_query(nodes: Sequence) -> TrigramQuery:
    """Expand runs of nodes into small sets of literal strings, and require the trigrams of one string per set."""
    queries, strings = [], {b""}
    for node in nodes:
        node_strings = _spellings([node])
        if (concatenated := _cross_concat(strings, node_strings)) is not None:
            strings = concatenated
            continue
        queries += [
            _build_any_string_query(strings),
            _build_node_query(*node) if node_strings is None else TrigramQuery(),
        ]
        strings = node_strings or {b""}
    return TrigramQuery.all_of([*queries, _build_any_string_query(strings)])


def _build_node_query(opcode: int, args: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return TrigramQuery.any_of(_build_sequence_query(branch) for branch in args[1])
    if _is_ascii_group(opcode, args) or opcode in _REPEAT_OPS and args[0] > 0:
        return _build_sequence_query(args[-1])
    return TrigramQuery()


def _spellings(nodes: Sequence) -> set[bytes] | None:
    """Return all strings a node sequence can match, or None if they are too many or cannot be enumerated."""
    strings = {b""}
    for opcode, args in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(args).encode().lower()}]
        elif opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXPANSIONS:
            alternatives = [
                {
                    chr(code_point).encode().lower()
                    for code_point in range(args[0], args[1] + 1)
                }
            ]
        elif opcode is syntax.IN:
            alternatives = [_spellings([member]) for member in args]
        elif opcode is syntax.BRANCH:
            alternatives = [_spellings(branch) for branch in args[1]]
        elif _is_ascii_group(opcode, args):
            alternatives = [_spellings(args[-1])]
        elif opcode in _REPEAT_OPS and args[1] <= _MAX_EXPANSIONS:
            alternatives = [
                _spellings(list(args[2]) * count)
                for count in range(args[0], args[1] + 1)
            ]
        else:
            alternatives = [{b""} if opcode in _ZERO_WIDTH_OPS else None]
        if (
            None in alternatives
            or (strings := _cross_concat(strings, set().union(*alternatives))) is None
        ):
            return None
    return strings


def _is_ascii_group(opcode: int, args: tuple) -> bool:
    """Return whether a node is a group that uses ASCII case rules, i.e. does not enable ``re.UNICODE``."""
    return opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE


def _cross_concat(
    prefixes: set[bytes], suffixes: set[bytes] | None
) -> set[bytes] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _build_any_string_query(strings: set[bytes]) -> TrigramQuery:
    return TrigramQuery.any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


class TrigramIndexer:
    """Builds posting lists for the trigrams referenced by a set of queries."""

    def __init__(self, queries: Iterable[TrigramQuery]):
        self._trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
        self._codes = np.array(
            [int.from_bytes(trigram) for trigram in self._trigrams], np.int64
        )
        self._is_wanted = np.zeros(2**24, bool)
        self._is_wanted[self._codes] = True

    def index(self, shard: TextBatch) -> TrigramIndex:
        """Build the inverted index for a shard of texts."""
        data = shard.lowered().data.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(self._is_wanted.take(codes))
        text_idx = np.searchsorted(shard.bounds, positions, "right") - 1
        entries = np.sort(
            (codes[positions].astype(np.int64) << 32 | text_idx)[
                positions + 3 <= shard.bounds[text_idx + 1]
            ]
        )
        entries = entries[run_start_mask(entries)]
        postings = np.split(
            entries & 0xFFFFFFFF, np.searchsorted(entries >> 32, self._codes)
        )[1:]
        return TrigramIndex(
            len(shard), dict(zip(self._trigrams, postings, strict=True))
        )


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index from each trigram to the sorted indices of the texts that contain it."""

    n_texts: int
    postings: dict[bytes, np.ndarray]

    def search(self, query: TrigramQuery) -> np.ndarray:
        """Return the indices of the texts that satisfy the query."""
        if not query.terms:
            return np.arange(self.n_texts)
        posting_lists = (
            self.postings[term] if isinstance(term, bytes) else self.search(term)
            for term in query.terms
        )
        shortest, *others = sorted(posting_lists, key=len)
        if query.needs_all:
            return (
                reduce(np.intersect1d, others, shortest) if len(shortest) else shortest
            )
        return reduce(np.union1d, others, shortest)
