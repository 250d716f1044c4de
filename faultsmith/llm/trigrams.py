"""Build a trigram index over documents and compile regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are both lowercased,
so one index supports patterns in any case. All document processing uses Spark SQL functions.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXPANSIONS = 12

# A posting is a bitmap over a block of 64 consecutive document ids.
_BLOCK_BITS = 6
_SEGMENT_BYTES = 1 << 16
_REPEATS = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")
_ZERO_WIDTH = ("AT", "ASSERT", "ASSERT_NOT")

# Spark uses Java regexes, which parse nested or intersected character classes and these escapes differently from Python.
_JAVA_ONLY = r"\[[^\]]*(\[|&&)|\\[v0]"


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR over ``parts``, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given a map from trigrams to their bitmaps."""
        bitmaps = [
            (
                F.zeroifnull(F.try_element_at(postings, F.lit(part)))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        ]
        op_name, identity = ("bitwiseAND", -1) if self.needs_all else ("bitwiseOR", 0)
        return reduce(
            lambda left, right: getattr(left, op_name)(right),
            bitmaps,
            F.lit(identity).cast("long"),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that matches every text ``pattern`` matches, or ``MATCH_ALL`` if no trigram is required."""
    if re.search(_JAVA_ONLY, pattern):
        return MATCH_ALL
    try:
        return _sequence_query(regex_syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def distinct_trigrams(queries: Iterable[TrigramQuery]) -> list[str]:
    return sorted(set().union(*(query.trigrams() for query in queries)))


def doc_block_id(doc_id: Column) -> Column:
    """Return the index block that a document belongs to. A null id is treated as 0."""
    return F.shiftright(F.zeroifnull(doc_id.cast("long")), _BLOCK_BITS)


def bitmap_contains(bitmap: Column, doc_id: Column) -> Column:
    return F.zeroifnull(bitmap).bitwiseAND(_doc_bitmask(doc_id)) != 0


def build_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``) for all byte trigrams, or only for ``trigrams`` if given.

    The full index is worth storing for patterns that are not known yet; a single scan needs only its own trigrams.
    """
    # Cast to binary: slicing at a byte offset takes constant time, unlike slicing at a character offset.
    doc_id = F.col("doc_id")
    data = F.lower(F.coalesce("text", F.lit(""))).cast("binary")
    texts = documents.select(
        doc_block_id(doc_id).alias("block"),
        _doc_bitmask(doc_id).alias("bit"),
        data.alias("data"),
    )
    ngrams = _split_with_overlap(_split_with_overlap(texts, _SEGMENT_BYTES), 1).where(
        F.length("data") == 3
    )
    ngrams = ngrams.select(
        "block", "bit", F.col("data").cast("string").alias("trigram")
    )
    if trigrams is not None:
        ngrams = ngrams.where(F.col("trigram").isin(sorted(trigrams)))
    return ngrams.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bitmap"))


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Evaluate ``queries``, returning one row per candidate ``block`` with one bitmap per query in ``candidates``."""
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.where(F.col("trigram").isin(distinct_trigrams(queries)))
        .groupBy("block")
        .agg(postings)
    )
    candidates = F.array(*(query.bitmap(F.col("postings")) for query in queries)).cast(
        "array<long>"
    )
    return blocks.select("block", candidates.alias("candidates"))


def _doc_bitmask(doc_id: Column) -> Column:
    bit_index = F.pmod(F.zeroifnull(doc_id.cast("long")), 1 << _BLOCK_BITS).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _split_with_overlap(texts: DataFrame, step: int) -> DataFrame:
    """Split ``data`` every ``step`` bytes into segments that overlap by two bytes, so that no trigram is lost."""
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1)), F.lit(step))
    )
    segments = texts.select("*", starts.alias("start"))
    return segments.select(
        "block", "bit", F.substring("data", F.col("start"), step + 2).alias("data")
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*parts))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping redundant clauses whose terms are a strict superset of another's."""
    clauses = {_all_of([query]) for query in queries}
    minimal = frozenset(
        clause
        for clause in clauses
        if not any(other.parts < clause.parts for other in clauses)
    )
    return next(iter(minimal)) if len(minimal) == 1 else TrigramQuery(False, minimal)


def _literals_query(literals: set[str]) -> TrigramQuery:
    trigram_sets = (
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in literals
    )
    return _any_of(TrigramQuery(True, trigrams) for trigrams in trigram_sets)


def _sequence_query(items: Iterable) -> TrigramQuery:
    """Expand runs of items into small sets of literals, and AND their queries with those of the items in between."""
    clauses, literals = [], {""}
    for op, args in items:
        expansions = _expand_item(op.name, args)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
        else:
            clauses += [_literals_query(literals), _item_query(op.name, args)]
            literals = expansions or {""}
    return _all_of([*clauses, _literals_query(literals)])


def _item_query(op: str, args) -> TrigramQuery:
    if op == "BRANCH":
        return _any_of(map(_sequence_query, args[-1]))
    if op == "SUBPATTERN" or (op in _REPEATS and args[0] > 0):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_item(op: str, args) -> set[str] | None:
    """Return all strings a pattern item can match, lowercased, or None if there are too many or any is non-ASCII."""
    if op in _ZERO_WIDTH:
        return {""}
    if op == "LITERAL":
        return {chr(args).lower()} if chr(args).isascii() else None
    if op == "RANGE":
        return _union_expansions(
            _expand_item("LITERAL", code) for code in range(args[0], args[1] + 1)
        )
    if op == "IN":
        return _union_expansions(
            _expand_item(member.name, value) for member, value in args
        )
    if op == "BRANCH":
        return _union_expansions(map(_expand_sequence, args[-1]))
    if op == "SUBPATTERN":
        return _expand_sequence(args[-1])
    if op in _REPEATS and args[1] <= MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence(list(args[-1]) * count)
            for count in range(args[0], args[1] + 1)
        )
    return None


def _expand_sequence(items: Iterable) -> set[str] | None:
    return reduce(
        _concat_expansions, (_expand_item(op.name, args) for op, args in items), {""}
    )


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions = set()
    for alternative in alternatives:
        if (
            alternative is None
            or len(expansions := expansions | alternative) > MAX_EXPANSIONS
        ):
            return None
    return expansions
