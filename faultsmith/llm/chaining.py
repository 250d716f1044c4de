"""Find approximately matching passages in two word sequences using seed-chain-align."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from faultsmith.llm.arrays import find_sorted, mark_run_starts
from faultsmith.llm.texts import range_hashes

ANCHOR_WORDS = 3
GAP_COST = 0.25
MAX_GAP_WORDS = 16
# An alignment extends past an edit only if later matches offset the penalty, so it starts and ends with three matches
# separated by at most one edit. These are their offsets in either sequence, relative to its first or last k-mer.
END_SHAPES = ((0, 1, 2), (0, 1, 3), (-1, 1, 2))

_EDIT_PENALTY = 2
_DROP_OFF = 6
_LOOKAHEAD_WORDS = 14
# With fewer sources than this, aligning them directly is faster than prefiltering.
_SIFTED_SOURCES = 4
_SLOTS = 1 << 18


class Anchor(NamedTuple):
    """A match of ``seeds`` consecutive k-mers at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    seeds: int


class Alignment(NamedTuple):
    """Aligned word ranges (end-exclusive) in the text and the source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class KmerIndex:
    """A word sequence with a sorted index of its k-mers."""

    def __init__(self, words: np.ndarray):
        kmers = _kmers(words, ANCHOR_WORDS)
        self.words = words
        self.positions = np.argsort(kmers, kind="stable")
        self.kmers = kmers[self.positions]
        self._slots, self._runs = {}, {}

    def slots(self, k: int) -> np.ndarray:
        """Return the hash bucket of each k-mer of ``k`` words, in text order."""
        if k not in self._slots:
            self._slots[k] = _kmers(self.words, k).astype(np.int32) & _SLOTS - 1
        return self._slots[k]

    def runs(self, min_words: int) -> dict[int, list[range]]:
        """Return the ranges where a word repeats at least ``min_words`` times in a row, keyed by word."""
        if min_words not in self._runs:
            bounds = np.append(
                np.flatnonzero(mark_run_starts(self.words)), len(self.words)
            )
            runs = self._runs[min_words] = {}
            for run in np.flatnonzero(bounds[1:] - bounds[:-1] >= min_words):
                runs.setdefault(int(self.words[bounds[run]]), []).append(
                    range(bounds[run], bounds[run + 1])
                )
        return self._runs[min_words]


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over an array whose entries only increase."""

    def __init__(self, size: int, min_entry: tuple):
        self._lowest = min_entry
        self._nodes = [min_entry] * (size + 1)

    def raise_to(self, index: int, entry: tuple) -> None:
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def among_first(self, count: int) -> tuple:
        nodes, best = self._nodes, self._lowest
        while count:
            if nodes[count] > best:
                best = nodes[count]
            count &= count - 1
        return best


def find_candidate_sources(
    text: KmerIndex, sources: Sequence[KmerIndex], min_words: int, min_identity: float
) -> list[int]:
    """Return the indices of all ``sources`` that share a passage with the text, possibly with a few false positives.

    A candidate must have a segment with enough of the text's k-mers and a segment with enough of its words. All
    sources are checked in one pass, which is much cheaper than aligning each one.
    """
    candidates = list(range(len(sources)))
    for k in (ANCHOR_WORDS, 1):
        slope, intercept, min_kmers = _intact_kmer_bounds(k, min_words, min_identity)
        if len(candidates) < _SIFTED_SOURCES or min_kmers < 1:
            continue
        in_text = np.zeros(_SLOTS, bool)
        in_text[text.slots(k)] = True
        slots = [sources[index].slots(k) for index in candidates]
        hits = np.flatnonzero(in_text.take(np.concatenate(slots)))
        source_indices = np.repeat(
            candidates,
            np.diff(np.searchsorted(hits, [0, *accumulate(map(len, slots))])),
        )
        # The penalty for crossing a source boundary exceeds any segment's score, so segments never span sources.
        scores = (
            np.arange(len(hits))
            - slope * hits
            - (len(hits) - intercept + 1) * source_indices
        )
        end_scores = scores[min_kmers - 1 :]
        is_dense = (
            end_scores - np.minimum.accumulate(scores[: len(end_scores)])
            >= intercept + slope - 1
        )
        candidates = np.flatnonzero(
            np.bincount(source_indices[: len(end_scores)][is_dense])
        ).tolist()
    return candidates


def find_shared_passages(
    text: KmerIndex, source: KmerIndex, min_words: int, min_identity: float
) -> list[Alignment]:
    """Return non-nested alignments that span at least ``min_words`` of the text and meet ``min_identity``."""
    anchors = join_seeds(text, source)
    candidates = _filter_candidate_anchors(anchors, min_words, min_identity)
    if not candidates:
        return []
    chains = (
        chain for chain in chain_anchors(anchors) if not candidates.isdisjoint(chain)
    )
    pending = [subchain for chain in chains for subchain in _split_at_wide_gaps(chain)][
        ::-1
    ]
    alignments: list[Alignment] = []
    covered = np.zeros(len(text.words), bool)

    def add_alignment(new: Alignment) -> None:
        alignments[:] = [
            *(
                other
                for other in alignments
                if other.start < new.start or other.end > new.end
            ),
            new,
        ]
        covered[new.start : new.end] = True

    while pending:
        chain = pending.pop()
        if candidates.isdisjoint(chain) or (
            alignments
            and covered[chain[0].start : chain[-1].start + chain[-1].seeds].all()
        ):
            continue
        alignment = align_chain(text.words, source.words, chain)
        if alignment.end - alignment.start < min_words:
            continue
        if alignment.identity < min_identity:
            alignment = align_chain(text.words, source.words, chain, drop_off=0)
        if alignment.identity < min_identity:
            split_index = 1 + max(
                range(len(chain) - 1), key=lambda i: _gap(chain[i], chain[i + 1])
            )
            pending += [chain[split_index:], chain[:split_index]]
        elif alignment.end - alignment.start >= min_words:
            add_alignment(alignment)
    for alignment in _align_repeated_word_runs(text, source, min_words):
        if not covered[alignment.start : alignment.end].all():
            add_alignment(alignment)
    return alignments


def find_unmatched_kmers(
    text: KmerIndex, source: KmerIndex, alignment: Alignment
) -> np.ndarray:
    """Return the offsets, relative to the alignment start, of aligned text k-mers missing from the source."""
    if not alignment.edits:
        return np.empty(0, np.int64)
    _, in_source = find_sorted(source.kmers, text.kmers)
    positions = np.sort(text.positions[~in_source])
    return (
        positions[
            (positions >= alignment.start) & (positions + ANCHOR_WORDS <= alignment.end)
        ]
        - alignment.start
    )


def _align_repeated_word_runs(
    text: KmerIndex, source: KmerIndex, min_words: int
) -> Iterator[Alignment]:
    """Tile each run of one word with its longest run in the source. Chaining alone leaves too short a remainder."""
    for word, runs in text.runs(min_words).items():
        if source_run := max(
            source.runs(min_words).get(word, ()), key=len, default=None
        ):
            for text_run in runs:
                length = min(len(text_run), len(source_run))
                for start in (
                    *range(text_run.start, text_run.stop - length, length),
                    text_run.stop - length,
                ):
                    yield Alignment(
                        start,
                        start + length,
                        source_run.start,
                        source_run.start + length,
                        0,
                    )


def _kmers(words: np.ndarray, k: int) -> np.ndarray:
    return range_hashes(words, slice(0, max(len(words) - k + 1, 0)), slice(k, None))


def _intact_kmer_bounds(
    k: int, min_words: int, min_identity: float
) -> tuple[float, float, int]:
    """Return ``(slope, intercept, min_kmers)``, which bound the number of intact k-mers in a matching passage.

    An edit only breaks the k-mers that overlap it. Of a passage's n k-mers, at least ``slope * n + intercept`` stay
    intact, and never fewer than ``min_kmers``.
    """
    slope = 1 - k * (1 - min_identity)
    # Allow half a k-mer of tolerance for rounding errors.
    intercept = (k - 1) * (slope - 1) - 0.5
    return slope, intercept, math.ceil(slope * max(min_words - k + 1, 1) + intercept)


def _filter_candidate_anchors(
    anchors: list[Anchor], min_words: int, min_identity: float
) -> set[Anchor]:
    """Return the anchors in text segments with enough shared k-mers to be a matching passage.

    Aligning other segments finds nothing, and for two tables where every second word matches, it scans to their ends.
    """
    slope, intercept, min_kmers = _intact_kmer_bounds(
        ANCHOR_WORDS, min_words, min_identity
    )
    prefix_counts = [0, *accumulate(anchor.seeds for anchor in anchors)]
    scores = [
        count - slope * (start + seeds)
        for count, (start, _, seeds) in zip(prefix_counts[1:], anchors)
    ]
    suffix_max = list(accumulate(reversed(scores), max))
    candidates = set()
    covered_end = 0
    for index, anchor in enumerate(anchors):
        end = len(anchors) - bisect_left(
            suffix_max, prefix_counts[index] - slope * anchor.start + intercept
        )
        if end > covered_end and prefix_counts[end] - prefix_counts[index] >= min_kmers:
            candidates.update(anchors[max(index, covered_end) : end])
            covered_end = end
    return candidates


def join_seeds(text: KmerIndex, source: KmerIndex) -> list[Anchor]:
    """Match equal k-mers and merge adjacent matches on the same diagonal into anchors, in text order.

    The n-th occurrence of a k-mer is paired with its n-th occurrence in the source, so repetitive text adds no extra
    cost. Alignment recovers the words between the resulting anchors.
    """
    if not len(source.kmers):
        return []
    lows, in_source = find_sorted(source.kmers, text.kmers)
    shared = in_source.nonzero()[0]
    shared = shared[text.positions[shared].argsort()]
    starts = text.positions[shared]
    kmers = text.kmers[shared]
    lows = lows[shared]
    ranks = shared - text.kmers.searchsorted(kmers)
    highs = source.kmers.searchsorted(kmers, "right")
    source_starts = source.positions[lows + ranks % (highs - lows)]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] - starts[:-1] != 1) | (
        source_starts[1:] - source_starts[:-1] != 1
    )
    bounds = is_boundary.nonzero()[0]
    run_starts = bounds[:-1]
    return list(
        map(
            Anchor,
            starts[run_starts].tolist(),
            source_starts[run_starts].tolist(),
            (bounds[1:] - run_starts).tolist(),
        )
    )


def chain_anchors(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Yield disjoint collinear chains of anchors, highest score first. ``anchors`` must be in text order.

    A chain's score is its word count minus ``GAP_COST`` per word skipped in either sequence. That cost splits into one
    term per anchor, so a sweep along the text finds each anchor's best predecessor in a Fenwick tree over the source.
    """
    source_ends = sorted(anchor.source_start + anchor.seeds for anchor in anchors)
    end_ranks = [
        bisect_left(source_ends, anchor.source_start + anchor.seeds)
        for anchor in anchors
    ]
    eligible_counts = [
        bisect_right(source_ends, anchor.source_start) for anchor in anchors
    ]
    end_events = sorted(
        ((anchor.start + anchor.seeds, index) for index, anchor in enumerate(anchors)),
        reverse=True,
    )
    tree = MaxFenwickTree(len(anchors), (float("-inf"), -1))
    scores = []
    predecessors = []
    for anchor, count in zip(anchors, eligible_counts):
        while end_events[-1][0] <= anchor.start:
            end, prev = end_events.pop()
            tree.raise_to(
                end_ranks[prev],
                (scores[prev] + GAP_COST * (end + source_ends[end_ranks[prev]]), prev),
            )
        best_score, best_index = tree.among_first(count)
        gain = best_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.seeds + ANCHOR_WORDS - 1 + max(gain, 0))
        predecessors.append(best_index if gain > 0 else None)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    text: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Anchor],
    drop_off: int = _DROP_OFF,
) -> Alignment:
    """Align the gaps in a chain exactly, then apply X-drop extension to both ends."""
    edits = sum(
        edit_distance(
            text[left.start + left.seeds : right.start].tolist(),
            source[left.source_start + left.seeds : right.source_start].tolist(),
        )
        for left, right in pairwise(chain)
    )
    start, source_start, _ = chain[0]
    end = chain[-1].start + chain[-1].seeds
    source_end = chain[-1].source_start + chain[-1].seeds
    backward = _extend(text[:start][::-1], source[:source_start][::-1], drop_off)
    forward = _extend(text[end:], source[source_end:], drop_off)
    return Alignment(
        start - backward[0],
        end + forward[0],
        source_start - backward[1],
        source_end + forward[1],
        edits + backward[2] + forward[2],
    )


def edit_distance(first: list, second: list) -> int:
    """Return the Levenshtein distance between two lists."""
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def _extend(
    text: np.ndarray, source: np.ndarray, drop_off: int
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment of two sequences as (text length, source length, edits).

    For each edit count, every diagonal is extended while its words match. A diagonal is pruned when its score
    falls more than ``drop_off`` below the best (X-drop).
    """
    prefix_length = _common_prefix(text, source, 0, 0)
    if not _could_repay_an_edit(text[prefix_length:], source[prefix_length:], drop_off):
        return prefix_length, prefix_length, 0
    best_score = -1
    best = (0, 0, 0)
    edits = 0
    frontier = {0: prefix_length}
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, offset in frontier.items():
            offset += _common_prefix(text, source, offset, offset - diagonal)
            score = min(offset, offset - diagonal) - _EDIT_PENALTY * edits
            if score > best_score:
                best_score = score
                best = (offset, offset - diagonal, edits)
            if score - _EDIT_PENALTY >= best_score - drop_off:
                for next_diagonal, next_offset in (
                    (diagonal, offset + 1),
                    (diagonal + 1, offset + 1),
                    (diagonal - 1, offset),
                ):
                    if (
                        next_frontier.get(next_diagonal, -1)
                        < next_offset
                        <= min(len(text), len(source) + next_diagonal)
                    ):
                        next_frontier[next_diagonal] = next_offset
        frontier, edits = next_frontier, edits + 1
    return best


def _could_repay_an_edit(text: np.ndarray, source: np.ndarray, drop_off: int) -> bool:
    """Return whether later matches could offset an edit penalty.

    This needs two consecutive matches, either nearby or after enough single matches to stay within ``drop_off``.
    """
    text_window = text[:_LOOKAHEAD_WORDS].tolist()
    source_window = source[:_LOOKAHEAD_WORDS].tolist()
    matches = sum(
        [
            min(text_window.count(word), source_window.count(word))
            for word in set(text_window).intersection(source_window)
        ]
    )
    if _LOOKAHEAD_WORDS - _EDIT_PENALTY * (_LOOKAHEAD_WORDS - matches) >= -drop_off:
        return True
    return matches > 1 and not set(pairwise(text_window)).isdisjoint(
        pairwise(source_window)
    )


def _common_prefix(
    text: np.ndarray, source: np.ndarray, start: int, source_start: int
) -> int:
    limit = min(len(text) - start, len(source) - source_start)
    if limit <= 0 or text[start] != source[source_start]:
        return 0
    is_match = (
        text[start : start + limit] == source[source_start : source_start + limit]
    )
    return int(is_match.argmin()) or limit


def _gap(left: Anchor, right: Anchor) -> int:
    return (
        max(right.start - left.start, right.source_start - left.source_start)
        - left.seeds
    )


def _split_at_wide_gaps(chain: list[Anchor]) -> list[list[Anchor]]:
    """Split a chain at gaps wider than ``MAX_GAP_WORDS`` to exclude original text between two copied passages."""
    split_indices = [
        i + 1 for i, pair in enumerate(pairwise(chain)) if _gap(*pair) > MAX_GAP_WORDS
    ]
    return [
        chain[start:end] for start, end in pairwise([0, *split_indices, len(chain)])
    ]
