"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from faultsmith.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    duplicate_classes,
)
from faultsmith.llm.weighted_minhash import WeightedSampler, weighted_jaccard
from tests.llm.corpus import (
    documents,
    replace_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def cluster_by_brute_force(rows: list[tuple]) -> dict:
    docs = [
        (doc_id, (text or "").lower().split())
        for doc_id, text in rows
        if doc_id is not None
    ]
    term_freqs = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for _, words in docs
    ]
    doc_freqs = Counter(shingle for tf in term_freqs for shingle in tf)
    idf = {
        shingle: 1 + math.log(len(term_freqs) / count, len(term_freqs) + 1)
        for shingle, count in doc_freqs.items()
    }
    weights = [
        {shingle: (1 + math.log(count)) * idf[shingle] for shingle, count in tf.items()}
        for tf in term_freqs
    ]
    totals, clusters = [sum(doc_weights.values()) for doc_weights in weights], {
        doc_id: doc_id for doc_id, _ in docs
    }
    for i, j in combinations(range(len(docs)), 2):
        left, right = weights[i], weights[j]
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection >= 0.8 * (totals[i] + totals[j] - intersection):
            merged_ids = {clusters[docs[i][0]], clusters[docs[j][0]]}
            clusters = {
                doc_id: min(merged_ids) if cluster_id in merged_ids else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def make_near_duplicate_rows() -> list[tuple]:
    """Build duplicates, incremental edits, variants near the similarity threshold and texts sharing only a passage."""
    rng = random.Random(5)
    base = generate_text(300, "base")
    borderline_base = generate_text(200, "crowd")
    passage = generate_text(60, "passage")
    texts = [base.upper().replace(" ", "\n "), *[generate_text(40, "hot")] * 60]
    texts += [replace_words(base, range(5, 5 + 40 * step, 10)) for step in range(7)]
    texts += [
        replace_words(borderline_base, rng.sample(range(200), rng.randint(1, 5)), i)
        for i in range(60)
    ]
    texts += [f"{passage} {generate_text(60, i // 2)} {i}" for i in range(30)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(4000, seed=1)
    elements = np.sort(rng.integers(0, 2**64, 600, np.uint64))
    weights = rng.uniform(0.5, 8, 600)
    for other in (
        (elements, weights * 2),
        (elements[60:], weights[60:]),
        (elements, weights[::-1]),
    ):
        collision_rate = np.mean(
            sampler.sample(elements, weights) == sampler.sample(*other)
        )
        assert collision_rate == pytest.approx(
            weighted_jaccard(elements, weights, *other), abs=0.03
        )
    assert weighted_jaccard(elements, weights, elements, weights * 2) == pytest.approx(
        0.5
    )


def test_clusters_match_brute_force_when_buckets_span_many_tiles(spark):
    rows = make_near_duplicate_rows()
    expected = cluster_by_brute_force(rows)
    assert 30 < len(set(expected.values())) < 70
    actual = duplicate_classes(
        documents(spark, rows), Similarity(tile_texts=2)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, expected.get(doc_id)) for doc_id, _ in rows
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    base = generate_text(200, "base")
    docs_df = documents(
        spark,
        [
            (3, base),
            (2, replace_words(base, [7])),
            (1, generate_text(200, "other")),
            *make_edge_case_rows(),
        ],
    )
    deduped_rows = (
        drop_near_duplicates(docs_df.select(*reversed(docs_df.columns)))
        .select(*docs_df.columns)
        .collect()
    )
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [1, 2, 900, 903, 904, 905, 906, None, -(2**63), 2**63 - 1]
    )
    assert set(deduped_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert duplicate_classes(documents(spark, [])).collect() == []
