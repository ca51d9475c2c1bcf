"""An inverted trigram index, and translation of regular expressions into index queries.

A text can match ``AKIA[A-Z]+|ghp_\\w+`` only if it contains ``aki`` and ``kia``, or ``ghp`` and
``hp_``. Such a query is derived from the regex syntax tree (Cox, 2012). Trigrams are three UTF-8
bytes with ASCII letters lowercased, so one index serves patterns of either case.
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from importlib import import_module
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aeromart.llm import batches, hashing

_regex_parser = import_module(
    "re._parser" if sys.version_info >= (3, 11) else "sre_parse"
)

# Larger sets of alternative strings are not selective enough to be worth tracking.
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_NUM_TRIGRAMS = 1 << 24


@dataclass(frozen=True)
class AllOf:
    """AND query: matches texts that satisfy all ``parts``, which are trigrams or subqueries."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches texts that satisfy at least one of the ``parts``."""

    parts: frozenset


Query = int | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def query_for(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed as a Python regex with ``re.ASCII``.
    """
    return _analyze_sequence(_regex_parser.parse(pattern, re.ASCII)).loosened().query


def query_for_any(patterns: Iterable[str]) -> Query:
    """Like :func:`query_for`, but for texts that match any of the patterns."""
    return _any_of(map(query_for, patterns))


def trigrams_in(query: Query) -> set[int]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.parts))
    )


def trigram_mask(trigrams: Iterable[int]) -> np.ndarray:
    """Return a boolean mask over all possible trigrams that is true for ``trigrams``."""
    mask = np.zeros(_NUM_TRIGRAMS, bool)
    mask[list(trigrams)] = True
    return mask


class Postings(NamedTuple):
    """Inverted index from sorted ``trigrams`` to sorted posting lists of text ids.

    The posting list of trigram i is ``texts[offsets[i] : offsets[i + 1]]``.
    """

    trigrams: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        mask: np.ndarray | None = None,
        numbers: np.ndarray | None = None,
    ) -> "Postings":
        """Index all trigrams of ``texts``, or only those selected by ``mask``.

        Text ids are array positions, unless given in ``numbers``, which may contain duplicates.
        """
        data, text_offsets = hashing.to_utf8_buffer(texts)
        fourgrams = np.ndarray(len(data), ">u4", data.lower() + bytes(3), strides=(1,))
        codes = fourgrams >> np.uint32(8)
        positions = (
            np.arange(len(codes)) if mask is None else np.flatnonzero(mask[codes])
        )
        text_ids = np.searchsorted(text_offsets, positions, "right") - 1
        in_bounds = positions + 3 <= text_offsets[text_ids + 1]
        text_ids = (
            text_ids[in_bounds] if numbers is None else numbers[text_ids[in_bounds]]
        )
        entries = np.sort(codes[positions[in_bounds]].astype(np.int64) << 32 | text_ids)
        entries = entries[hashing.run_offsets(entries)[:-1]]
        offsets = hashing.run_offsets(entries >> 32)
        return cls(entries[offsets[:-1]] >> 32, offsets, entries & 0xFFFFFFFF)

    @classmethod
    def from_lists(cls, trigrams: pa.Array, posting_lists: pa.ListArray) -> "Postings":
        """Load an index from its stored form: sorted trigrams, each with a posting list."""
        offsets = batches.sizes_to_offsets(batches.value_sizes(posting_lists))
        return cls(trigrams.to_numpy(), offsets, posting_lists.flatten().to_numpy())

    def matching(self, query: Query) -> np.ndarray:
        """Return the ids of the texts that satisfy ``query``, which must not be ``MATCH_ALL``.

        Posting lists are intersected shortest first.
        """
        if isinstance(query, int):
            start, end = np.searchsorted(self.trigrams, [query, query + 1])
            return self.texts[self.offsets[start] : self.offsets[end]]
        posting_lists = sorted(map(self.matching, query.parts), key=len)
        if isinstance(query, AnyOf):
            return np.unique(np.concatenate(posting_lists))
        return reduce(_intersect_postings, posting_lists)


def _intersect_postings(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    return (
        np.intersect1d(shorter, longer, assume_unique=True) if len(shorter) else shorter
    )


class _Shape(NamedTuple):
    """Constraints that hold for every match of a subexpression.

    Each match has a prefix in ``starts``, has a suffix in ``ends`` and satisfies ``query``. If the
    shape is ``exact``, those strings are the complete matches.
    """

    starts: frozenset[bytes]
    ends: frozenset[bytes]
    query: Query
    exact: bool

    def loosened(self) -> "_Shape":
        """Move the strings into the query, keeping two-byte affixes for later concatenation."""
        query = _all_of(
            [self.query, _query_for_strings(self.starts), _query_for_strings(self.ends)]
        )
        prefixes = {text[:2] for text in self.starts}
        suffixes = {text[-2:] for text in self.ends}
        return _Shape(_cap_strings(prefixes), _cap_strings(suffixes), query, False)


def _exact_shape(strings: Iterable[bytes]) -> _Shape:
    strings = frozenset(strings)
    return _Shape(strings, strings, MATCH_ALL, True)


def _cap_strings(strings: set[bytes]) -> frozenset[bytes]:
    return frozenset(strings if len(strings) <= _MAX_STRINGS else [b""])


_ZERO_WIDTH_SHAPE = _exact_shape([b""])
_WILDCARD_SHAPE = _ZERO_WIDTH_SHAPE._replace(exact=False)


def _analyze_sequence(nodes: Iterable[tuple]) -> _Shape:
    return reduce(
        _concat_shapes,
        (_analyze_node(opcode.name, value) for opcode, value in nodes),
        _ZERO_WIDTH_SHAPE,
    )


def _analyze_node(opcode: str, value) -> _Shape:
    match opcode, value:
        case "LITERAL", code:
            return _analyze_characters([code])
        case "IN", members:
            return _analyze_character_class(members)
        case "SUBPATTERN", (_, flags, _, nodes) if not flags & re.UNICODE:
            return _analyze_sequence(nodes)
        case "ATOMIC_GROUP", nodes:
            return _analyze_sequence(nodes)
        case "BRANCH", (_, branches):
            return _union_shapes([_analyze_sequence(nodes) for nodes in branches])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            return _repeat_shape(_analyze_sequence(nodes), min_count, max_count)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _ZERO_WIDTH_SHAPE
    return _WILDCARD_SHAPE


def _analyze_characters(codes: Iterable[int]) -> _Shape:
    return _exact_shape(
        chr(code).encode(errors="surrogatepass").lower() for code in codes
    )


def _analyze_character_class(members: list[tuple]) -> _Shape:
    if any(opcode.name not in ("LITERAL", "RANGE") for opcode, _ in members):
        return _WILDCARD_SHAPE
    ranges = [
        value if opcode.name == "RANGE" else (value, value) for opcode, value in members
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_CHAR_CLASS_SIZE:
        return _WILDCARD_SHAPE
    return _analyze_characters(
        code for first, last in ranges for code in range(first, last + 1)
    )


def _concat_shapes(left: _Shape, right: _Shape) -> _Shape:
    if len(left.ends) * len(right.starts) > _MAX_STRINGS:
        left, right = left.loosened(), right.loosened()
    cross_product = _cap_strings(
        {suffix + prefix for suffix in left.ends for prefix in right.starts}
    )
    if left.exact and right.exact:
        return _exact_shape(cross_product)
    query = _all_of([left.query, right.query, _query_for_strings(cross_product)])
    prefixes = cross_product if left.exact else left.starts
    suffixes = cross_product if right.exact else right.ends
    return _Shape(prefixes, suffixes, query, False).loosened()


def _union_shapes(shapes: list[_Shape]) -> _Shape:
    if all(shape.exact for shape in shapes):
        return _exact_shape(text for shape in shapes for text in shape.starts)
    prefixes, suffixes, queries, _ = zip(*[shape.loosened() for shape in shapes])
    return _Shape(
        _cap_strings(set().union(*prefixes)),
        _cap_strings(set().union(*suffixes)),
        _any_of(queries),
        False,
    )


def _repeat_shape(shape: _Shape, min_count: int, max_count: int) -> _Shape:
    if min_count == 0:
        return (
            _union_shapes([_ZERO_WIDTH_SHAPE, shape])
            if max_count == 1
            else _WILDCARD_SHAPE
        )
    # A match starts and ends with min_count repetitions, and three are enough to cover every trigram.
    repeated = reduce(_concat_shapes, [shape] * min(min_count, 3))
    return repeated if max_count == min_count <= 3 else repeated.loosened()


def _query_for_strings(strings: Iterable[bytes]) -> Query:
    """Build the query for texts that contain any of ``strings``."""
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3], "big") for i in range(len(text) - 2))
        for text in strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return _flatten_queries(AllOf, queries)


def _any_of(queries: Iterable[Query]) -> Query:
    queries = list(queries)
    return MATCH_ALL if MATCH_ALL in queries else _flatten_queries(AnyOf, queries)


def _flatten_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset().union(
        *[q.parts if isinstance(q, query_type) else [q] for q in queries]
    )
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)
