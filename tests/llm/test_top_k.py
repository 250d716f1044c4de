"""Test pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsmith.llm import top_k
from faultsmith.llm.queries import EMBEDDING_NEIGHBOURS_SQL, embedding_neighbours
from faultsmith.llm.top_k import Vectors, quantise, search_buckets, top_inner_products
from faultsmith.session import create_small_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents, to_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    def drop_nulls(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    scores_by_query = {}
    for query_id, query in drop_nulls(queries):
        scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in drop_nulls(vectors):
            if vec_id != query_id:
                scores[vec_id] = max(
                    sum(a * b for a, b in zip(query, vector)),
                    scores.get(vec_id, -math.inf),
                )
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        )
    ]


def test_length_and_coordinate_pruning_skip_products_without_changing_results(
    monkeypatch,
):
    rng = np.random.default_rng(3)
    product_counts = {"_prune_by_length": 0, "_prune_by_coordinates": 0}
    values = (rng.normal(size=(3000, 4)) * rng.lognormal(4, 0.4, (3000, 1))).astype(
        np.int64
    )
    vectors = Vectors(np.arange(3000), values, np.linalg.norm(values, axis=1))

    def make_prune_spy(name: str, prune):
        def prune_spy(*args):
            for products, ids in prune(*args):
                product_counts[name] += len(products)
                yield products, ids

        return prune_spy

    monkeypatch.setattr(top_k, "BUCKET_ROWS", 32)
    for name in product_counts:
        monkeypatch.setattr(top_k, name, make_prune_spy(name, getattr(top_k, name)))
    scores, ids = search_buckets(
        vectors.take(slice(40)), vectors, 5, np.full(40, -(2**62))
    )
    rows = list(enumerate(values.tolist()))
    assert list(zip(ids.ravel(), scores.ravel())) == [
        row[2:] for row in brute_force_top_k(rows[:40], rows, 5)
    ]
    assert all(product_counts.values()) and sum(product_counts.values()) < 40 * 3000 / 5


def test_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-3, 4, (300, 5)) * rng.choice([1, 1, 4, 30], (300, 1))
    rows = [
        *enumerate(values.tolist()),
        *((vec_id, [90, 0, 0, 0, -90]) for vec_id in range(300, 450)),
    ]
    rows += [
        (500, None),
        (501, [1, None]),
        (None, [9] * 5),
        (502, []),
        (503, [0] * 5),
        (504, [7]),
        rows[4],
        (5, [80]),
    ]
    queries = rows[::25] + rows[-8:]
    result_df = top_inner_products(
        documents(spark, queries, SCHEMA), documents(spark, rows, SCHEMA), 10, 40, 8
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_top_k(queries, rows, 10)
    )


def test_handles_few_vectors_negative_scores_and_products_beyond_double_precision(
    spark,
):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 3, 2]), (3, [-(2**30), 5])]
    vectors_df = documents(spark, rows, SCHEMA)
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df).collect()
    ) == to_sorted_tuples(brute_force_top_k(rows, rows, 10))
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(vectors_df, documents(spark, [(4, [2**40])], SCHEMA))


def test_quantises_only_finite_embeddings(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantised_df = create_small_dataframe(spark, rows, "embedding array<float>").select(
        quantise(F.col("embedding"), 1024)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_embedding_neighbours_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_same_rows(
        embedding_neighbours(spark, data_dir),
        run_sql(EMBEDDING_NEIGHBOURS_SQL, data_dir),
    )
