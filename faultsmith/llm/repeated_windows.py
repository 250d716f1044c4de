"""Exact substring deduplication: remove every byte covered by a window that occurs more than once in the corpus.

Suffixes are MSD radix sorted to a depth of one window, so the groups that are still tied at that depth are exactly the
repeated windows. The leading digit is the window's minimizer, which Spark partitions by. Adjacent suffixes usually
share a minimizer, so they are shuffled together as one substring, called a piece. Suffixes with a unique leading digit
are filtered out before the shuffle. Within a task, the remaining digits are the window's bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import (
    Ragged,
    expand_ranges,
    split_batches,
    run_ends,
    mark_run_starts,
)
from faultsmith.llm.corpus_totals import AggregationRequest, map_with_corpus_totals
from faultsmith.llm.spans import (
    SPANS_FIELD,
    SPANS_TYPE,
    attach_findings,
    merge_spans,
    outside_spans,
    with_text_version,
)
from faultsmith.llm.texts import Minimizers, minimizers
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.sources.staging import Stage, shuffle_cleanup, scratch_tables, staged

WINDOW_BYTES = 400
SORT_BYTES = 2 << 20

_DIGIT_BYTES = 8
_MAX_PIECE_WINDOWS = 1024
_REFINEMENT = 8
_PIECE_SCHEMA = "doc_id long, version long, start long, digit long, piece binary"


def remove_repeated_windows(
    documents: DataFrame, window: int = WINDOW_BYTES, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, merged removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if a ``window``-byte substring covering it also occurs at another position, in
    the same document or another. All occurrences are removed, and ``kept`` may be cut mid-character. Each task sorts
    about ``sort_bytes`` of text at a time; a leading digit that exceeds this limit is split into finer-grained ones.

    Null text is treated as empty, and text shorter than the window is kept. Every row counts as a document, even if
    its ``doc_id`` is null or duplicated, so duplicate rows match each other. Other columns are ignored. Empty input
    produces an empty result.
    """
    spark = documents.sparkSession
    texts = with_text_version(documents)
    with scratch_tables(spark) as stage, shuffle_cleanup(spark):
        pieces = _build_bounded_pieces(texts, window, sort_bytes, stage)
        matches = pieces.join(
            stage(_sort_suffixes(pieces, window, sort_bytes)), "digest"
        )
        start = F.col("start") + F.col("first")
        end = F.col("start") + F.col("last") + window
        spans = staged(
            matches.select("doc_id", "version", start.alias("start"), end.alias("end"))
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data = batch["text"].cast(pa.binary()).to_pylist()
            removed_spans = [
                merge_spans(findings) for findings in batch["findings"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": list(map(len, data)),
                    "spans": pa.array(removed_spans, SPANS_TYPE),
                    "kept": list(map(outside_spans, data, removed_spans)),
                }
            )

    return attach_findings(texts, spans).mapInArrow(
        remove_spans, f"doc_id long, n_bytes long, {SPANS_FIELD}, kept binary"
    )


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``starts`` of the suffixes of ``data`` that share their first ``depth`` bytes with another one.

    ``starts`` must be sorted by ``leading_digits``. Each radix pass sorts only the groups that differ in the current
    digit, then drops singleton groups.
    """
    padded = np.concatenate((data, np.zeros(_DIGIT_BYTES, np.uint8)))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    starts, is_group_start = _drop_singletons(starts, mark_run_starts(leading_digits))
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:].take(starts) >> (
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        splits = mark_run_starts(digits) & ~is_group_start
        if splits.any():
            group_ids = np.cumsum(is_group_start) - 1
            to_sort = np.flatnonzero(
                np.logical_or.reduceat(splits, np.flatnonzero(is_group_start))[
                    group_ids
                ]
            )
            order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            starts[to_sort], digits[to_sort] = starts[order], digits[order]
            starts, is_group_start = _drop_singletons(
                starts, is_group_start | mark_run_starts(digits)
            )
    return starts


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_duplicate = ~(is_group_start & run_ends(is_group_start))
    return starts[has_duplicate], is_group_start[has_duplicate]


def _build_bounded_pieces(
    texts: DataFrame, window: int, sort_bytes: int, stage: Stage
) -> DataFrame:
    """Build pieces for all suffixes with a shared leading digit, at most ``sort_bytes`` of distinct pieces per digit.

    A passage shared by many documents skews its digits, because each surrounding context yields a distinct piece.
    Those suffixes are rekeyed by the minimizer of a longer n-gram, and ultimately by the hash of the whole window,
    which only exact duplicates share.
    """
    initial_gram_size = window - 3 * window // 4

    def request_counts(batch: pa.RecordBatch) -> AggregationRequest:
        runs = minimizers(Ragged.from_binary(batch["text"]), initial_gram_size, window)
        return AggregationRequest(runs.hash, np.ones(len(runs.hash), np.int64), runs)

    def extract_shared_pieces(
        batch: pa.RecordBatch, runs: Minimizers, totals: np.ndarray
    ) -> pa.Table:
        shared_runs = Minimizers(*(column[totals > 1] for column in runs))
        return pa.table(
            _extract_pieces(
                batch,
                batch["text"],
                np.zeros(batch.num_rows, np.int64),
                shared_runs,
                window,
            )
        )

    pieces = stage(
        _with_digest_and_size(
            map_with_corpus_totals(
                texts, request_counts, np.add, extract_shared_pieces, _PIECE_SCHEMA
            )
        )
    )
    bounded_dfs = []
    slack = window - initial_gram_size
    while slack:
        digit_sizes = (
            pieces.select("digit", "digest", "size")
            .distinct()
            .groupBy("digit")
            .agg(F.sum("size").alias("load"))
        )
        hot_keys = stage(digit_sizes.where(F.col("load") > sort_bytes).select("digit"))
        if hot_keys.isEmpty():
            break
        slack //= _REFINEMENT
        bounded_dfs.append(pieces.join(hot_keys, "digit", "left_anti"))
        pieces = stage(
            _with_digest_and_size(
                _refine_pieces(
                    pieces.join(hot_keys, "digit", "left_semi"), window - slack, window
                )
            )
        )
    return reduce(DataFrame.unionByName, bounded_dfs, pieces)


def _with_digest_and_size(pieces: DataFrame) -> DataFrame:
    return pieces.withColumns(
        {"digest": F.unhex(F.sha2("piece", 256)), "size": F.length("piece")}
    )


def _refine_pieces(pieces: DataFrame, gram_size: int, window: int) -> DataFrame:
    def refine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "piece"):
            runs = minimizers(Ragged.from_binary(batch["piece"]), gram_size, window)
            yield _extract_pieces(
                batch, batch["piece"], batch["start"].to_numpy(), runs, window
            )

    return pieces.mapInArrow(refine_batches, _PIECE_SCHEMA)


def _extract_pieces(
    batch: pa.RecordBatch,
    column: pa.Array,
    base_offsets: np.ndarray,
    runs: Minimizers,
    window: int,
) -> pa.RecordBatch:
    """Extract the text of each run of windows. Adjacent runs with the same digit, as in periodic text, are merged."""
    is_piece_start = mark_run_starts(
        runs.row, runs.hash, runs.first_window // _MAX_PIECE_WINDOWS
    )
    is_piece_start[1:] |= runs.first_window[1:] != runs.last_window[:-1] + 1
    rows = runs.row[is_piece_start]
    starts = runs.first_window[is_piece_start]
    ends = runs.last_window[run_ends(is_piece_start)] + window
    data = column.cast(pa.binary()).to_pylist()
    pieces = [
        data[row][start:end]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "start": base_offsets[rows] + starts,
            "digit": runs.hash[is_piece_start].view(np.int64),
            "piece": pa.array(pieces, pa.binary()),
        }
    )


def _sort_suffixes(pieces: DataFrame, window: int, sort_bytes: int) -> DataFrame:
    """Return the runs of repeated windows for each piece ``digest``, as inclusive ``first`` and ``last`` offsets."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    num_buckets = max(
        num_partitions, (pieces.agg(F.sum("size")).first()[0] or 0) // sort_bytes
    )
    distinct_pieces = pieces.groupBy("digit", "digest", "piece").agg(
        F.count("*").alias("copies")
    )

    def find_repeated_runs(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("digit")
        texts = Ragged.from_binary(bucket["piece"])
        digits = bucket["digit"].to_numpy()
        window_counts = texts.lengths() - window + 1
        is_duplicate = bucket["copies"].to_numpy() > 1
        # Duplicate pieces are sorted only once. All their windows are repeated, regardless of any other matches.
        is_group_start = mark_run_starts(digits)
        needs_sort = ~np.logical_and.reduceat(
            is_duplicate, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        suffixes = expand_ranges(
            texts.offsets[:-1][needs_sort], window_counts[needs_sort]
        )
        leading_digits = np.repeat(digits[needs_sort], window_counts[needs_sort])
        is_repeated = np.zeros(len(texts.values), bool)
        is_repeated[
            find_repeated_suffixes(texts.values, suffixes, leading_digits, window)
        ] = True
        is_repeated[
            expand_ranges(texts.offsets[:-1][is_duplicate], window_counts[is_duplicate])
        ] = True
        starts = np.flatnonzero(is_repeated)
        rows = texts.where(is_repeated).rows()
        is_run_start = mark_run_starts(rows, starts - np.arange(len(starts)))
        offsets = starts - texts.offsets[rows]
        return pa.table(
            {
                "digest": bucket["digest"].take(rows[is_run_start]),
                "first": offsets[is_run_start],
                "last": offsets[run_ends(is_run_start)],
            }
        )

    bucketed = distinct_pieces.withColumn(
        "lot", F.pmod(F.xxhash64("digit"), num_buckets)
    ).repartition(num_partitions, "lot")
    return bucketed.groupBy("lot").applyInArrow(
        find_repeated_runs, "digest binary, first long, last long"
    )
