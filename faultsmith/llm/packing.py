"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from a length histogram with at
most ``capacity`` entries. Each piece is then assigned a position based on its rank among pieces of the same length.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.ranking import rank_by_hash
from faultsmith.llm.tokenizing import SEQUENCE_TOKENS
from faultsmith.schema import DEFAULT_SEED
from faultsmith.session import create_small_dataframe
from faultsmith.sources.staging import staged

_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, abreast long, first_offset long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class Layout(NamedTuple):
    """A packing pattern shared by ``count`` sequences. ``contents`` holds (piece length, pieces per sequence) pairs."""

    gap: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, per_sequence: int, count: int) -> "Layout":
        return Layout(
            self.gap - length * per_sequence,
            count,
            (*self.contents, (length, per_sequence)),
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``), packing them contiguously.

    Pieces longer than a third of ``capacity`` are paired by greedy matching, and the rest are packed with best-fit
    decreasing. The seed determines the order of equal-length pieces, and duplicate rows each get their own position.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Empty input returns an
    empty result. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``, which never happens
    for the output of ``tokenize_pieces``.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "piece")
    hashed = staged(
        pieces.select(
            F.col("length").cast("long"),
            sort_hash.alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = create_small_dataframe(
        pieces.sparkSession, _slots(plan_layouts(histogram, capacity)), _SLOT_SCHEMA
    )
    rank = F.col("rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        rank_by_hash(hashed, "length")
        .join(F.broadcast(slots), in_slot)
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(rank_in_slot / F.col("abreast"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + rank_in_slot % F.col("abreast") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces per ``sequence_id``, and list their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute sequence layouts from a histogram of piece lengths.

    Each length adds at most a few layouts, so the plan's size depends on ``capacity`` rather than on corpus size.
    """
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_pair_large_pieces(large_counts, capacity), key=attrgetter("gap"))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _pack_best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_large_pieces(remaining: dict[int, int], capacity: int) -> Iterator[Layout]:
    """Greedily pair the longest remaining piece with the longest one that fits. This yields a maximum matching."""
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        unpaired = Layout(capacity, 0).adding(longest, 1, remaining[longest])
        n_candidates = bisect.bisect_right(
            lengths, capacity - longest, hi=len(lengths) - 1
        )
        if 2 * longest <= capacity and remaining[longest] > 1:
            layout = unpaired.adding(longest, 1, remaining[longest] // 2)
        elif n_candidates:
            match_length = lengths[n_candidates - 1]
            layout = unpaired.adding(
                match_length, 1, min(remaining[longest], remaining[match_length])
            )
        else:
            layout = unpaired
        yield layout
        for length, _ in layout.contents:
            remaining[length] -= layout.count
            if not remaining[length]:
                lengths.remove(length)


def _pack_best_fit(
    layouts: list[Layout], length: int, remaining: int, capacity: int
) -> None:
    """Pack ``remaining`` pieces into ``layouts`` in place using best fit, keeping the list sorted by ``gap``.

    The best-fit sequence remains the best fit until it has no room for another piece, so layouts are filled in bulk.
    """
    while remaining:
        index = bisect.bisect_left(layouts, length, key=attrgetter("gap"))
        fits_existing = index < len(layouts)
        best_fit = layouts.pop(index) if fits_existing else Layout(capacity, remaining)
        per_sequence = min(best_fit.gap // length, remaining)
        n_filled = min(best_fit.count, remaining // per_sequence)
        bisect.insort(
            layouts,
            best_fit.adding(length, per_sequence, n_filled),
            key=attrgetter("gap"),
        )
        if fits_existing and n_filled < best_fit.count:
            bisect.insort(
                layouts,
                best_fit._replace(count=best_fit.count - n_filled),
                key=attrgetter("gap"),
            )
        remaining -= per_sequence * n_filled


def _slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per layout entry, with the range of piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_seq in layout.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + per_seq * layout.count, first_sequence, per_seq, offset
            next_rank[length] += per_seq * layout.count
            offset += per_seq * length
        first_sequence += layout.count
