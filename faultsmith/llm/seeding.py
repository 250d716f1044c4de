"""Select the seeds used as join keys to find a text's candidate sources, without missing any passage.

An edit only breaks the seeds that overlap it, so a passage shares a known fraction of its seeds with its source. In
both texts, its rarest shared seeds therefore lie in a segment that is dense with seeds of equal or higher frequency.
Only those seeds are joined. A common phrase surrounded by unique text is filtered out and generates no pairs.

A hot seed would pair all the texts that contain it. Where a passage needs more than that seed, the join condition
requires the extra context too: a word next to a single-word run, or a seed next to an already removed span. A common
phrase too short to be a passage triggers no source lookup. Any passage containing it has a boundary triple (``tip``),
its first or last three matching words, outside the phrase, so the candidate boundary triples are joined instead.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from faultsmith.llm.arrays import (
    Ragged,
    mark_high_scoring_segments,
    run_ends,
    mark_run_starts,
    sort_hashes,
)
from faultsmith.llm.chaining import ANCHOR_WORDS, END_SHAPES, MAX_GAP_WORDS
from faultsmith.llm.spans import merge_spans
from faultsmith.llm.texts import range_hashes, mix64

# Requiring several seeds per pair avoids aligning most chance matches. The value does not affect recall.
_VOTES = 4
_UNIT = 1000
# A total packs a seed's count into the low 32 bits and its lead count into the high 32 bits. A lead is a row that may
# contain the seed's first occurrence.
_LEAD = 1 << 32
# A seed's level is log2 of its count. Seeds at or above this level are hot; below it, processing a seed's pairs is
# cheaper than filtering them.
_CROWDED_LEVEL = 4
# A seed is common if it occurs in one row per this many corpus bytes. Ordinary prose has few such seeds at any scale.
_BYTES_PER_COMMON_SEED = 1 << 20
_ANY = -1
# No seed maps to the sign bit. Every source sets it, so a wildcard (_ANY) query mask matches all sources.
_ALWAYS = np.iinfo(np.int64).min
MASKS = 2


class Seeds(NamedTuple):
    """Selected seeds, each with its row, the word range a passage around it could span, and its votes for a source.

    Votes count only if each of the ``MASKS`` bitmasks in ``wants`` intersects its counterpart in the source's
    ``offers``. For a seed that represents only contiguous single-word runs, ``run`` is the longest run length;
    otherwise it is 0.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    votes: np.ndarray
    wants: np.ndarray
    offers: np.ndarray
    run: np.ndarray


class _SeedFlags(NamedTuple):
    """Boolean masks over seed positions.

    ``chosen`` seeds are joined, ``silent`` seeds have no votes, and a ``decisive`` seed is enough on its own to form a
    candidate pair. ``tip`` marks the positions whose boundary triples are enough to form one.
    """

    chosen: np.ndarray
    silent: np.ndarray
    decisive: np.ndarray
    tip: np.ndarray


class SeedFilter:
    """Filter seeds using a lower bound on the overlap between a passage and its source.

    The bound holds for every passage that satisfies ``min_words`` and ``min_identity``, wherever its edits are.
    """

    def __init__(self, min_words: int, min_identity: float, corpus_bytes: int = 0):
        self.min_words = min_words
        self.min_source_words = math.floor(min_words * min_identity)
        self._min_identity = min_identity
        for width in range(min(ANCHOR_WORDS, min_words), 0, -1):
            min_density = math.floor(_UNIT * (1 - width * (1 - min_identity)))
            min_intact = math.ceil(min_density * min_words / _UNIT) - width + 1
            if min_intact > 0:
                break
        self.width = width
        self.votes = min(_VOTES, max(min_intact, 1))
        self._share = min_density
        self._intact = min_intact
        self._adjacent_share = max(
            math.floor(_UNIT * (1 - (width + 1) * (1 - min_identity))), 0
        )
        self._has_tips = width == ANCHOR_WORDS
        self._common_level = max(
            (corpus_bytes // _BYTES_PER_COMMON_SEED).bit_length() - 1, _CROWDED_LEVEL
        )

    def hashes(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's position in ``words.values`` and its hash."""
        row_ends = np.repeat(words.offsets[1:], words.lengths())
        positions = np.flatnonzero(np.arange(len(row_ends)) + self.width <= row_ends)
        return positions, range_hashes(words.values, positions, positions + self.width)

    def count(
        self, words: Ragged, passages: Sequence[Sequence[dict]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's hash and count increment, given the ``passages`` found so far in each row.

        A row counts once per distinct seed. It is a lead unless it copied the seed from a source, and a fully removed
        row counts only if it is a lead. This ensures that the first row to contain a seed is a lead, and that every
        row that may search for a source is counted.
        """
        positions, hashes = self.hashes(words)
        rows, (is_removed, _) = words.rows()[positions], self._around(words, passages)
        is_copied = Ragged(np.zeros(len(words.values), bool), words.offsets)
        for row, row_passages in enumerate(passages):
            for passage in row_passages:
                is_intact = np.ones(
                    max(passage["end"] - passage["start"] - ANCHOR_WORDS + 1, 0), bool
                )
                is_intact[passage["changed"]] = False
                is_copied[row][passage["start"] :][: len(is_intact)] |= is_intact
        is_lead = ~is_copied.values[positions]
        has_remaining = (
            np.bincount(rows[~is_removed[positions]], minlength=len(words)) > 0
        )
        return hashes, (
            (is_lead | has_remaining[rows]) + _LEAD * is_lead
        ) * _mark_first_occurrences(rows, hashes)

    def choose(
        self, words: Ragged, passages: Sequence[Sequence[dict]], totals: np.ndarray
    ) -> Seeds:
        """Select the seeds to join, given each row's ``passages`` and the corpus-wide ``totals`` of ``count``.

        A seed with no votes only makes its row available as a source.
        """
        positions, hashes = self.hashes(words)
        rows, lead_counts = words.rows(), totals // _LEAD
        levels = np.full(len(rows), -1, np.int8)
        multi_lead = np.zeros(len(rows), bool)
        levels[positions], multi_lead[positions] = (
            np.log2(np.maximum(totals - _LEAD * lead_counts, lead_counts)),
            lead_counts > 1,
        )
        lengths, (is_removed, near_removed) = words.lengths(), self._around(
            words, passages
        )
        source_only = ((lengths >= self.min_source_words) & (lengths < self.min_words))[
            rows
        ] & (levels >= 0)
        is_candidate = self._possible(levels > 0, levels < 0)
        active_idx, is_separator = _compact_marked_positions(
            np.arange(len(rows)), is_candidate
        )
        is_query = np.zeros(len(rows), bool)
        is_common = multi_lead & (levels >= self._common_level)
        is_query[active_idx] = self._possible(
            (multi_lead | is_removed & (levels > 0))[active_idx], is_separator
        )
        flags = self._mark(
            levels, is_candidate, is_removed, multi_lead & is_query & ~is_removed
        )
        is_selected = flags.chosen | source_only & (levels > 0)

        # A passage that extends past a removed span may have only one seed outside it. If that seed is too frequent
        # to vote, the rarer seeds inside the span vote instead.
        skipped_idx = np.flatnonzero(
            near_removed & is_query & multi_lead & (flags.silent | ~is_selected)
        )
        max_skipped_level = np.zeros(len(words), np.int8)
        np.maximum.at(max_skipped_level, rows[skipped_idx], levels[skipped_idx])
        votes = np.where(
            near_removed, self.votes, ~is_removed | (levels < max_skipped_level[rows])
        )
        votes *= is_query & (multi_lead | is_removed) & ~flags.silent

        is_hot = (multi_lead & (levels >= _CROWDED_LEVEL))[positions]
        # Seeds from the same phrase usually have the same total, so a phrase sets few bits in the second mask.
        bloom_hashes = np.stack(
            (hashes[is_hot], mix64(totals[is_hot].view(np.uint64))), axis=1
        )
        hot_idx = positions[is_hot]
        positions, hashes = (
            positions[is_selected[positions]],
            hashes[is_selected[positions]],
        )

        def build_bloom_masks(subset: np.ndarray | slice) -> np.ndarray:
            shape = len(words), levels.max(initial=0) + 1
            masks = _higher_level_bloom_masks(
                rows[hot_idx[subset]],
                levels[hot_idx[subset]],
                bloom_hashes[subset],
                shape,
            )
            return masks[rows[positions], levels[positions]]

        query_masks = build_bloom_masks(near_removed[hot_idx])
        source_masks = build_bloom_masks(slice(None)) | _ALWAYS
        query_masks[~is_removed[positions]] = _ANY
        is_segment_start = mark_run_starts(is_candidate, rows)
        starts = np.flatnonzero(is_segment_start)
        ends = np.flatnonzero(run_ends(is_segment_start)) + self.width

        def aggregate_by_segment(
            seed_idx: np.ndarray,
            keys: np.ndarray,
            seed_votes: np.ndarray,
            masks: tuple,
            is_hot: np.ndarray,
        ) -> Seeds:
            segment_ids = np.searchsorted(starts, seed_idx, "right") - 1
            order = np.lexsort((keys, segment_ids))
            group_starts = np.flatnonzero(
                mark_run_starts(segment_ids[order], keys[order])
            )
            first_idx = order[group_starts]
            seed_rows, segment_ids = rows[seed_idx[first_idx]], segment_ids[first_idx]
            bounds = (
                bound[segment_ids] - words.offsets[seed_rows]
                for bound in (starts, ends)
            )
            masks = (
                np.bitwise_or.reduceat(mask[order], group_starts) for mask in masks
            )
            seed_votes = np.add.reduceat(seed_votes[order], group_starts)
            seeds = Seeds(
                seed_rows,
                *bounds,
                keys[first_idx],
                seed_votes,
                *masks,
                np.zeros(len(group_starts), np.int64)
            )
            return self._tell_runs_apart(
                seeds, words, seed_idx[first_idx], is_hot[first_idx]
            )

        seeds = aggregate_by_segment(
            positions,
            hashes,
            votes[positions],
            (query_masks, source_masks),
            levels[positions] >= _CROWDED_LEVEL,
        )
        if not self._has_tips:
            return seeds

        needs_triples = (
            source_only
            & (
                np.bincount(rows[is_common], minlength=len(words))
                > self._intact - self.votes
            )[rows]
        )
        needs_triples[active_idx] |= self._dense(
            is_common[active_idx], is_separator, lacking=self.votes - 1
        )
        positions, hashes, is_contiguous = _boundary_triples(
            words, rows, np.flatnonzero(needs_triples)
        )
        votes = self.votes * (
            flags.tip[positions]
            | is_contiguous & (flags.decisive & is_selected)[positions]
        )
        triples = aggregate_by_segment(
            positions,
            hashes,
            votes,
            2 * (np.full((len(positions), MASKS), _ANY),),
            needs_triples[positions],
        )
        # Invert the hashes so boundary triples only join to each other. Otherwise, text far from any common phrase
        # could be paired on just three words.
        return Seeds(
            *map(np.concatenate, zip(seeds, triples._replace(hash=~triples.hash)))
        )

    def _mark(
        self,
        levels: np.ndarray,
        is_candidate: np.ndarray,
        is_removed: np.ndarray,
        is_unresolved: np.ndarray,
    ) -> _SeedFlags:
        """Flag seeds level by level, rarest first, in the segments where that level can be a passage's rarest."""
        flags = _SeedFlags(*np.zeros((len(_SeedFlags._fields), len(levels)), bool))
        local_max = levels * is_unresolved
        for _ in range(self.width - 1):
            local_max = np.maximum.reduce(
                [local_max, np.roll(local_max, 1), np.roll(local_max, -1)]
            )
        # A passage is looked up by its rarest seed, or by a boundary triple with only rarer seeds nearby.
        is_rare_seed = is_unresolved & (levels < self._common_level)
        is_rare_triple = local_max < self._common_level
        active_idx = np.arange(len(levels))
        is_dense = is_candidate
        for level in range(1, levels.max(initial=0) + 1):
            # Segments at higher levels are nested within those at lower levels.
            active_idx, is_separator = _compact_marked_positions(active_idx, is_dense)
            seed_mask = levels[active_idx] >= level
            at_level = levels[active_idx] == level
            is_dense = self._dense(seed_mask, is_separator, lacking=self.votes - 1)
            if not is_dense.any():
                break
            flags.chosen[active_idx[is_dense & at_level]] = True
            if level < self._common_level or not self._has_tips:
                continue
            in_phrase = self._dense(
                seed_mask & is_unresolved[active_idx],
                is_separator,
                lacking=self.votes - 1,
            )
            if not in_phrase.any():
                continue
            segment_ids = np.cumsum(mark_run_starts(is_dense))
            no_removed_seeds = (
                is_dense
                & (np.bincount(segment_ids, seed_mask & is_removed[active_idx]) == 0)[
                    segment_ids
                ]
            )
            flags.silent[active_idx[no_removed_seeds & at_level & in_phrase]] = True
            flags.decisive[
                active_idx[
                    in_phrase
                    & (
                        is_rare_seed[active_idx]
                        | no_removed_seeds & is_removed[active_idx]
                    )
                ]
            ] = True

            phrase_idx, is_separator = _compact_marked_positions(active_idx, in_phrase)
            seed_mask = (levels[phrase_idx] >= level) & is_unresolved[phrase_idx]
            has_enough_seeds = self._possible(seed_mask, is_separator)
            flags.tip[phrase_idx[has_enough_seeds & is_rare_triple[phrase_idx]]] = True
            passage_idx = phrase_idx[
                has_enough_seeds
                & self._possible(
                    seed_mask, is_separator, edges=local_max[phrase_idx] >= level
                )
            ]
            flags.decisive[
                passage_idx[(levels[passage_idx] == level) & is_unresolved[passage_idx]]
            ] = True
            is_rare_triple[passage_idx[local_max[passage_idx] == level]] = True
        return flags

    def _tell_runs_apart(
        self, seeds: Seeds, words: Ragged, positions: np.ndarray, is_hot: np.ndarray
    ) -> Seeds:
        """Expand each hot seed that repeats a single word into one seed per context key (see ``_companions``)."""
        middle_words = words.values[positions + self.width // 2]
        is_run = is_hot & (
            seeds.hash
            == _row_hashes(np.repeat(middle_words[:, None], self.width, axis=1))
        )
        run_idx = np.flatnonzero(is_run)
        if self.width == 1 or not len(run_idx):
            return seeds
        context_keys, run_lengths = zip(
            *(self._companions(words[seeds.row[i]], middle_words[i]) for i in run_idx)
        )
        repeats = np.ones(len(positions), np.int64)
        repeats[run_idx] = list(map(len, context_keys))
        seeds = Seeds(*(np.repeat(column, repeats, axis=0) for column in seeds))
        seeds.hash[np.repeat(is_run, repeats)] ^= mix64(np.concatenate(context_keys))
        seeds.run[np.repeat(is_run, repeats)] = np.concatenate(run_lengths)
        return seeds

    def _companions(
        self, text: np.ndarray, word: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context keys for runs of ``word``, and the ``run`` value of each key.

        Two texts share a key if a passage between them matches a run of ``word``. Such a passage either matches
        another word within one gap before or after the run, or matches only ``word``.
        """
        positions = np.flatnonzero(text == word)
        max_distance = MAX_GAP_WORDS + ANCHOR_WORDS
        clusters = np.cumsum(np.diff(positions, prepend=positions[0]) > max_distance)
        boundary_idx = np.flatnonzero(
            positions[self.width - 1 :] - positions[: 1 - self.width] <= self.width
        )
        keys, run_lengths = [], []
        for cluster in np.unique(clusters[boundary_idx]):
            first, last = positions[clusters == cluster][[0, -1]]
            before = text[max(first - max_distance, 0) : last]
            after = text[first : last + max_distance + 1]
            keys += [before[before != word], ~after[after != word]]
            first, last = boundary_idx[clusters[boundary_idx] == cluster][[0, -1]]
            matches = positions[first : last + self.width]
            prefix_scores = np.arange(len(matches)) - self._min_identity * matches
            end_scores = prefix_scores[max(self.min_source_words - 1, 0) :]
            if (
                end_scores + 1
                >= np.minimum.accumulate(prefix_scores)[: len(end_scores)]
            ).any():
                run_lengths.append(
                    len(matches) * (matches[-1] - matches[0] < len(matches))
                )
        keys = np.unique(np.concatenate([*keys, np.full(len(run_lengths), word)]))
        return keys, (keys == word) * all(run_lengths) * max(run_lengths, default=0)

    def _dense(
        self,
        seed_mask: np.ndarray,
        is_separator: np.ndarray,
        lacking: int = 0,
        edges: np.ndarray | None = None,
    ) -> np.ndarray:
        """Mark segments that are long enough and have enough seeds for a passage, allowing ``lacking`` fewer seeds."""
        return self._stretches(
            seed_mask, is_separator, self._share, self.width - 1 + lacking, edges
        )

    def _possible(
        self,
        seed_mask: np.ndarray,
        is_separator: np.ndarray,
        edges: np.ndarray | None = None,
    ) -> np.ndarray:
        """Mark dense segments that also have enough consecutive seeds for a passage.

        Two tabular texts tend to share few consecutive seeds.
        """
        adjacent = self._stretches(
            seed_mask & np.roll(seed_mask, -1),
            is_separator,
            self._adjacent_share,
            self.width,
            edges,
        )
        return (
            adjacent & self._dense(seed_mask, is_separator, edges=edges)
            if adjacent.any()
            else adjacent
        )

    def _stretches(
        self,
        seed_mask: np.ndarray,
        is_separator: np.ndarray,
        min_density: int,
        tolerance: int,
        edges: np.ndarray | None,
    ) -> np.ndarray:
        """Mark segments of at least ``min_words`` that are at most ``tolerance`` seeds short of ``min_density``."""
        min_score = (self.width - 1) * min_density - tolerance * _UNIT
        min_length = self.min_words - self.width + 1
        if np.count_nonzero(seed_mask) * _UNIT - min_density * min_length < min_score:
            return np.zeros(len(seed_mask), bool)
        scores = seed_mask * _UNIT - min_density
        scores[is_separator] = min(min_score, 0) - _UNIT * len(scores)
        return mark_high_scoring_segments(scores, min_length, min_score, edges)

    def _around(
        self, words: Ragged, passages: Sequence[Sequence[dict]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the seeds that overlap a removed span, and of the other seeds within chaining distance.

        When a passage has many copies, some share an adjacent word by chance. That does not mean the word was copied.
        """
        is_removed, near_removed = (
            Ragged(np.zeros(len(words.values), bool), words.offsets) for _ in range(2)
        )
        max_distance = MAX_GAP_WORDS + self.width
        for row, row_passages in enumerate(passages):
            for start, end in merge_spans(row_passages):
                is_removed[row][max(start - self.width + 1, 0) : end] = True
                near_removed[row][
                    max(start - max_distance, 0) : end + max_distance
                ] = True
        return is_removed.values, near_removed.values & ~is_removed.values


def _compact_marked_positions(
    positions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each unmarked run of ``positions`` to one separator. Return the positions and the separator mask."""
    keep_mask = mask | mark_run_starts(mask)
    return positions[keep_mask], ~mask[keep_mask]


def _boundary_triples(
    words: Ragged, rows: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Enumerate the word triples that can start or end a passage at ``positions``.

    Return each triple's position, its hash, and whether its words are contiguous.
    """
    word_idx = (positions[:, None, None] + np.array(END_SHAPES)).reshape(
        -1, ANCHOR_WORDS
    )
    positions = np.repeat(positions, len(END_SHAPES))
    in_bounds = (word_idx[:, 0] >= words.offsets[rows[positions]]) & (
        word_idx[:, -1] < words.offsets[rows[positions] + 1]
    )
    word_idx = word_idx[in_bounds]
    return (
        positions[in_bounds],
        _row_hashes(words.values[word_idx]),
        word_idx[:, -1] - word_idx[:, 0] < ANCHOR_WORDS,
    )


def _row_hashes(words: np.ndarray) -> np.ndarray:
    """Hash each row of a word matrix the same way seeds are hashed."""
    starts = np.arange(0, words.size, words.shape[1])
    return range_hashes(words.ravel(), starts, starts + words.shape[1])


def _mark_first_occurrences(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each hash within its row."""
    sorted_hashes, order = sort_hashes(hashes)
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_first = np.ones(len(hashes), bool)
    is_first[order[duplicate_idx + 1]] = (
        rows[order[duplicate_idx + 1]] != rows[order[duplicate_idx]]
    )
    return is_first


def _higher_level_bloom_masks(
    rows: np.ndarray, levels: np.ndarray, hashes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a Bloom filter per row and level of the given seeds at higher levels. Each seed sets one bit per mask."""
    bits = 1 << (hashes % 63).astype(np.int64)
    masks = np.zeros((*shape, MASKS), np.int64)
    np.bitwise_or.at(masks, (rows, levels - 1), bits)
    masks = np.bitwise_or.accumulate(masks[:, ::-1], axis=1)[:, ::-1]
    masks[:, :_CROWDED_LEVEL] = _ANY
    return masks
