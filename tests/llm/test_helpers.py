"""Test hashing, minimizers, corpus totals, ranking and connected components against plain Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultsmith.llm import corpus_totals
from faultsmith.llm.arrays import Ragged, split_batches, sort_hashes
from faultsmith.llm.components import connected_components
from faultsmith.llm.corpus_totals import AggregationRequest, map_with_corpus_totals
from faultsmith.llm.ranking import rank_by_hash
from faultsmith.llm.texts import (
    select_document_texts,
    minimizers,
    range_hashes,
    shingle_hashes,
    word_hashes,
)
from faultsmith.session import create_small_dataframe
from faultsmith.sources.staging import scratch_tables
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

TEXTS = st.lists(st.text("abÉé \n", max_size=40), min_size=1, max_size=6)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


@given(TEXTS)
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts):
    hashes_per_text = shingle_hashes(word_hashes(pa.array(["padding", *texts])[1:]), 3)
    pairs = set()
    for words, hashes in zip(map(split, texts), hashes_per_text, strict=True):
        shingles = [
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes, strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


@given(TEXTS, st.integers(1, 4), st.integers(0, 6))
@settings(deadline=None)
def test_minimizers_select_lowest_hash_ngram_per_window(texts, ngram_size, max_offset):
    data = Ragged.from_binary(pa.array(texts))
    runs = zip(*minimizers(data, ngram_size, ngram_size + max_offset))
    actual = {
        (row, start): pos
        for row, first, last, pos, _ in runs
        for start in range(first, last + 1)
    }
    expected = {}
    for row, values in enumerate(data):
        for start in range(len(values) - ngram_size - max_offset + 1):
            positions = np.arange(start, start + max_offset + 1)
            expected[row, start] = (
                start + range_hashes(values, positions, positions + ngram_size).argmin()
            )
    assert actual == expected


@given(TEXTS)
@settings(deadline=None)
def test_split_batches_preserves_rows_and_order(texts):
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([pa.record_batch({"text": texts})], chunk_bytes=16)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) <= 16 for chunk in chunks)


@pytest.mark.parametrize(
    "senders_per_task", [8, 3, 2], ids=["directly", "by a relay", "by two relays"]
)
def test_corpus_totals_match_global_word_counts(spark, monkeypatch, senders_per_task):
    monkeypatch.setattr(corpus_totals, "SENDERS_PER_TASK", senders_per_task)
    rows = [
        (i, f"common {generate_text(30, i)}") for i in range(200)
    ] + make_edge_case_rows()

    def build_request(chunk):
        hashes = word_hashes(chunk["text"])
        return AggregationRequest(
            hashes.values, np.ones(len(hashes.values), np.int64), hashes.offsets
        )

    def attach_totals(chunk, offsets, totals):
        return pa.table(
            {"doc_id": chunk["doc_id"], "counts": Ragged(totals, offsets).to_list()}
        )

    texts_df = select_document_texts(documents(spark, rows))
    result_df = map_with_corpus_totals(
        texts_df,
        build_request,
        np.add,
        attach_totals,
        "doc_id long, counts array<long>",
    )
    counts = Counter(word for _, text in rows for word in split(text))
    expected = [
        (doc_id, [counts[word] for word in split(text)]) for doc_id, text in rows
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_ranks_follow_hash_order_across_shards(spark):
    group_col = F.least(F.col("id") % 7, F.lit(2)).alias("group")
    ranked_pdf = rank_by_hash(
        spark.range(3000).select(group_col, F.xxhash64("id").alias("draw")), "group"
    ).toPandas()
    assert (
        ranked_pdf["rank"] == ranked_pdf.groupby("group").draw.rank() - 1
    ).all() and len(ranked_pdf) == 3000


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    with scratch_tables(spark) as stage:
        actual = connected_components(
            create_small_dataframe(spark, edges, "node long, parent long"), stage
        ).collect()
    star_rows = [(node, 100) for node in (*range(101, 400), 500)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [*((node, 0) for node in range(1, 40)), *star_rows, (801, 800)]
    )


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_hash_sort_is_stable_even_when_only_low_bits_differ(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.uint64))
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


def test_range_hashes_are_position_independent():
    starts = np.arange(0, 21_000, 7)
    hashes = range_hashes(
        np.tile(np.arange(7, dtype=np.uint8), len(starts)), starts, starts + 7
    )
    assert set(hashes) == set(
        range_hashes(np.arange(7, dtype=np.uint8), starts[:1], starts[1:2])
    )
