"""Ragged arrays and NumPy helpers for vectorized processing of document batches within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Create a view of an Arrow string or binary column."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(
            self.values[mask], np.searchsorted(np.flatnonzero(mask), self.offsets)
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_run_start = mark_run_starts(sorted_rows.values, sorted_rows.rows())
        return sorted_rows.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def to_list(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row as a binary value, which Spark transfers much faster than an array."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to a mask of run ends."""
    return np.roll(is_run_start, -1)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def mark_high_scoring_segments(
    scores: np.ndarray,
    min_length: int,
    min_score: float,
    is_boundary: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of all segments of at least ``min_length`` whose ``scores`` sum to at least ``min_score``.

    If ``is_boundary`` is given, it must be true at the first and last position of a segment.
    """
    prefix_sums = np.concatenate(([0], np.cumsum(scores)))
    end_sums = (
        prefix_sums
        if is_boundary is None
        else np.where(
            np.append(False, is_boundary),
            prefix_sums,
            prefix_sums.min() + min_score - 1,
        )
    )
    suffix_max = np.maximum.accumulate(end_sums[::-1])
    starts = np.flatnonzero(
        suffix_max[::-1][min_length:] - prefix_sums[:-min_length] >= min_score
    )
    starts = starts if is_boundary is None else starts[is_boundary[starts]]
    ends = np.zeros(len(scores), np.int64)
    ends[starts] = len(scores) - np.searchsorted(
        suffix_max, prefix_sums[starts] + min_score
    )
    return np.maximum.accumulate(ends) > np.arange(len(scores))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned ``hashes`` in ascending order and return them with their original indices.

    Packing the indices into the low bits allows a plain sort. A second sort resolves ties in the remaining bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes << np.uint64(64 - int(hashes.max(initial=1)).bit_length())
    order &= ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        tiebreak_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[tiebreak_order], order[tiebreak_order]
    return sorted_hashes, order


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the non-empty ``sorted_values``, returning an in-bounds index and a found flag for each key."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each chunk holds at most ``chunk_bytes`` of ``column`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        chunk_starts = np.flatnonzero(
            mark_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
