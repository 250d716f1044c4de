"""Compute 64-bit hashes of the words, shingles and minimizers of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, expand_ranges

SHINGLE_WORDS = 5

# SplitMix64 constants. The first is odd, so it also serves as the base of a rolling hash.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_HALF = np.uint64(0xFFFFFFFF)
# Higher powers of the base are computed as products of two lower ones, which is faster than one long cumprod.
_POWER_STRIDE = 4096


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full text, to avoid name collisions with an operator's internal columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitised_text()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that makes every output bit pseudorandom."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


def range_hashes(
    tokens: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Hash ``tokens[start:end]`` for each range. The hash depends only on the range's contents, not on its offset."""
    powers = np.cumprod(np.full(min(len(tokens) + 1, _POWER_STRIDE), _BASE, np.uint64))
    if len(tokens) >= _POWER_STRIDE:
        stride_powers = powers[-1] ** np.arange(
            len(tokens) // _POWER_STRIDE + 1, dtype=np.uint64
        )
        powers = np.outer(stride_powers, powers).ravel()[: len(tokens) + 1]
    prefix_sums = np.empty(len(tokens) + 1, np.uint64)
    prefix_sums[0], prefix_sums[1:] = 0, tokens
    prefix_sums[1:] += np.uint64(1)
    prefix_sums[1:] *= powers[:-1]
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_power = np.uint64(pow(_BASE, -len(tokens), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )


def word_bounds(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets in ``texts.values`` of each text's words, splitting on ASCII whitespace."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def word_hashes(column: pa.Array) -> Ragged:
    """Hash the lowercased words of each text."""
    texts = Ragged.from_binary(pc.utf8_lower(column))
    starts, ends = word_bounds(texts)
    return Ragged(range_hashes(texts.values, starts.values, ends), starts.offsets)


def shingle_hashes(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash every ``width``-word shingle, in order. A shorter text is one shingle, and a text with no words has none."""
    lengths = words.lengths()
    counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    starts = expand_ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(words.offsets[1:], counts))
    return Ragged.from_lengths(range_hashes(words.values, starts, ends), counts)


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are relative to the start of the run's row."""

    row: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def minimizers(tokens: Ragged, gram_size: int, window: int) -> Minimizers:
    """Select the ``gram_size``-token n-gram with the lowest hash in each sliding ``window`` of a row's tokens.

    Identical windows have the same minimizer and adjacent windows usually do, so a few n-grams represent all windows.
    """
    values, offsets = tokens.values, tokens.offsets
    if len(values) < window:
        return Minimizers(*np.empty((4, 0), np.int64), np.empty(0, np.uint64))
    hashes = range_hashes(
        values, slice(0, len(values) - gram_size + 1), slice(gram_size, None)
    )
    minima = _sliding_minimum(
        (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64),
        window - gram_size + 1,
    )
    has_window = tokens.lengths() >= window
    changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    bounds = np.unique(
        np.concatenate(
            (changes, offsets[:-1][has_window], offsets[1:][has_window] - window + 1)
        )
    )
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    fits_in_row = bounds[:-1] + window <= offsets[rows + 1]
    rows = rows[fits_in_row]
    first_windows = bounds[:-1][fits_in_row]
    last_windows = bounds[1:][fits_in_row] - 1
    positions = (minima[first_windows] & _LOW_HALF).astype(np.int64)
    row_offsets = offsets[rows]
    return Minimizers(
        rows,
        first_windows - row_offsets,
        last_windows - row_offsets,
        positions - row_offsets,
        hashes[positions],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
