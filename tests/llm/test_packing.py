"""Test tokenization against the underlying tokenizer, and sequence packing against naive best-fit decreasing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultsmith.llm import tokenizing
from faultsmith.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from faultsmith.llm.queries import packed_sequences
from faultsmith.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder, tokenize_pieces
from tests.comparison import run_sql
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_TEXTS = ["", "  ", "It's  ΟΔΟΣ İ e\u0301 \u0301x\x1c\x85y"]
EDGE_CASE_TEXTS += ["a<|startoftext|>b <|endoftext|>", "1,5 😀\r\n<|"]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def split_into_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        slices = [
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
        chunks += [
            (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            for start, chunk in slices
        ]
    return chunks


def compute_best_fit_gaps(lengths: list[int], capacity: int) -> list[int]:
    gaps = []
    for length in sorted(lengths, reverse=True):
        if not (candidate_gaps := [gap for gap in gaps if gap >= length]):
            gaps.append(capacity)
        gaps[gaps.index(min(candidate_gaps, default=capacity))] -= length
    return sorted(gaps)


def assert_tightly_packed(packed_chunks: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    gaps = sorted(capacity - length for length in sequence_lengths.values())
    assert gaps == compute_best_fit_gaps(
        [chunk.length for chunk in packed_chunks], capacity
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TextEncoder(read_tokenizer_definition(name))
    for texts in (
        [generate_text(500, 1), *EDGE_CASE_TEXTS[:3]],
        EDGE_CASE_TEXTS,
        [generate_text(500, 1)],
        [""],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None, max_examples=300)
def test_layouts_match_naive_best_fit_decreasing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    packed_counts = Counter()
    for layout in layouts:
        assert layout.gap == 30 - sum(
            length * chunks_per_sequence
            for length, chunks_per_sequence in layout.contents
        )
        for length, chunks_per_sequence in layout.contents:
            packed_counts[length] += chunks_per_sequence * layout.count
    assert packed_counts == Counter(lengths)
    assert sorted(
        layout.gap for layout in layouts for _ in range(layout.count)
    ) == compute_best_fit_gaps(lengths, 30)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((i, generate_text(i, i)) for i in range(150)),
        *[(7, "same")] * 100,
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), capacity=256), capacity=256
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(
        split_into_chunks(rows, 256)
    )
    assert_tightly_packed(chunks, 256)
    doc_ids_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        doc_ids_by_sequence[chunk.sequence_id].append(chunk.doc_id)
    assert doc_ids_by_sequence == {
        sequence_id: row.doc_ids for sequence_id, row in sequences.items()
    }


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, offset string"
    (row,) = pack_pieces(documents(spark, [(1, 0, 5, "stale")], schema)).collect()
    assert (row.offset, row.sequence_id, row.rank, row.draw, row.row) == (
        0,
        0,
        "extra",
        "extra",
        "extra",
    )
    assert pack_pieces(tokenize_pieces(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(documents(spark, [(1, 0, None, ""), (2, 0, 4097, "")], schema))


def test_packed_sequences_query_packs_all_documents(spark, data_root):
    rows = list(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.001")
            .to_pydict()
            .values()
        )
    )
    packed_chunks = packed_sequences(spark, str(data_root / "sf0.001")).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in split_into_chunks(rows, 4096)
    ]
    assert to_sorted_tuples(chunk[:5] for chunk in packed_chunks) == to_sorted_tuples(
        expected
    )
    assert_tightly_packed(packed_chunks, 4096)
