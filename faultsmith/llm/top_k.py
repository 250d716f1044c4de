"""Exact top-k inner product search over integer vectors, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is bounded by the product of the two norms, so vectors are grouped into bands by norm. The largest-norm
vectors give each query a lower bound on its scores, which prunes bands whose norms are too small. In the remaining
bands, that bound becomes a per-bucket cosine threshold: a high threshold prunes by coordinates, a low one by length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.llm.shipping import broadcast_with_code
from faultsmith.session import create_small_dataframe
from faultsmith.sources.staging import staged

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 4096
BUCKET_ROWS = 512
BAND_RATIO = 1.25
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 8

_NO_SCORE = np.iinfo(np.int64).min + 1
# Bounds are computed in floating point and widened by this tolerance, so rounding never prunes a result or a tie.
_SLACK = 1e-6


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, dim: int) -> "Vectors":
        lists = table["vector"].combine_chunks()
        values = np.zeros((len(lists), dim), np.int64)
        values[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten().to_numpy()
        )
        return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))


def quantise(embedding: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the embedding is null or has a null or non-finite value."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite,
        F.transform(embedding, lambda x: F.floor(x.cast("double") * float(scale))),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Each task compares one query block with one shard
    of a norm band, both of bounded size, so neither input is broadcast and identical vectors do not cause skew.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate ids are
    deduplicated, keeping the highest score. Other columns are ignored, and the result is empty if either input is.
    Raises ``ValueError`` if the norms are large enough for an inner product to overflow 64 bits.
    """
    vectors = staged(_with_norm_and_band(vectors))
    queries = staged(_with_norm_and_band(queries))
    band_stats = (
        vectors.groupBy("band")
        .agg(F.count("*"), F.max("norm"), F.max(F.size("vector")))
        .collect()
    )
    num_queries, max_query_norm, query_dim = queries.agg(
        F.count("*"), F.max("norm"), F.max(F.size("vector"))
    ).first()
    if not band_stats or not num_queries:
        return create_small_dataframe(
            vectors.sparkSession, [], "query_id long, rank int, vec_id long, score long"
        )
    if max_query_norm * max(max_norm for _, _, max_norm, _ in band_stats) >= 2**63 * (
        1 - _SLACK
    ):
        raise ValueError("the vectors are too long for 64-bit products")
    dim = max(query_dim, *(dim for *_, dim in band_stats))
    num_blocks = -(-num_queries // block_rows)
    layout = [
        (band, max_norm, -(-num_rows // shard_rows))
        for band, num_rows, max_norm, _ in band_stats
    ]
    bands = F.broadcast(
        create_small_dataframe(
            vectors.sparkSession, layout, "band long, longest double, shards long"
        )
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column, *extra_cols: str):
        tiles = df.select(
            "band",
            block.alias("block"),
            shard.alias("shard"),
            "id",
            "vector",
            "norm",
            *extra_cols,
        )
        return tiles.groupBy("band", "block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors = Vectors.from_arrow(block, dim)
        scores, ids = search_buckets(
            query_vectors, Vectors.from_arrow(shard, dim), k, block["floor"].to_numpy()
        )
        is_hit = scores > _NO_SCORE
        return pa.table(
            {
                "query_id": query_vectors.ids[np.nonzero(is_hit)[0]],
                "vec_id": ids[is_hit],
                "score": scores[is_hit],
            }
        )

    is_candidate_band = F.col("norm") * F.col("longest") * (1 + _SLACK) >= F.col(
        "floor"
    )
    query_bands = _with_score_lower_bound(queries, vectors, k, dim).withColumn(
        "band", F.explode(F.lit([row[0] for row in layout]))
    )
    query_bands = (
        query_bands.withColumn("band", F.col("band").cast("long"))
        .join(bands, "band")
        .where(is_candidate_band)
    )
    query_tiles = group_by_tile(
        query_bands,
        _hash_partition_id(F.lit(num_blocks)),
        _explode_partition_ids(F.col("shards")),
        "floor",
    )
    vector_tiles = group_by_tile(
        vectors.join(bands, "band"),
        _explode_partition_ids(F.lit(num_blocks)),
        _hash_partition_id(F.col("shards")),
    )
    hits = query_tiles.cogroup(vector_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    unique_hits = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return unique_hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_buckets(
    queries: Vectors, shard: Vectors, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores of at least ``min_scores`` and their ids, scanning by descending norm."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros((len(queries.ids), k), np.int64)
    shard = shard.take(np.lexsort((shard.ids, -shard.norms)))
    for start in range(0, len(shard.ids), BUCKET_ROWS):
        bucket = shard.take(slice(start, start + BUCKET_ROWS))
        thresholds = np.maximum(min_scores, scores[:, -1])
        cosines = (
            thresholds / np.maximum(queries.norms * bucket.norms[0], _SLACK) - _SLACK
        )
        if (cosines > 1).all():
            break
        by_length = np.flatnonzero(cosines < COORDINATE_COSINE)
        by_coordinates = np.flatnonzero((cosines >= COORDINATE_COSINE) & (cosines <= 1))
        candidates = (
            *zip(
                by_length,
                _prune_by_length(queries.take(by_length), bucket, cosines[by_length]),
            ),
            *zip(
                by_coordinates,
                _prune_by_coordinates(
                    queries.take(by_coordinates), bucket, cosines[by_coordinates]
                ),
            ),
        )
        for query_index, (products, candidate_ids) in candidates:
            hits = np.flatnonzero(
                (products >= thresholds[query_index])
                & (candidate_ids != queries.ids[query_index])
            )
            if len(hits):
                _update_top_k(
                    scores[query_index],
                    ids[query_index],
                    products[hits],
                    candidate_ids[hits],
                )
    return scores, ids


def _prune_by_length(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score the bucket prefix whose norms can meet the threshold, using a single matrix multiplication."""
    prefix_lengths = np.searchsorted(-bucket.norms, -cosines * bucket.norms[0], "right")
    products = _exact_products(
        queries, bucket.take(slice(prefix_lengths.max(initial=0)))
    )
    return (
        (row[:count], bucket.ids[:count])
        for row, count in zip(products, prefix_lengths)
    )


def _prune_by_coordinates(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score only vectors whose direction can meet the cosine threshold, based on the query's largest coordinates."""
    unit_vectors = bucket.values.T / np.maximum(bucket.norms, _SLACK)
    for values, norm, cosine in zip(queries.values, queries.norms, cosines):
        focus = np.argsort(-np.abs(values))[:FOCUS_COORDINATES]
        angles = np.arccos(np.clip(values[focus, None] / norm, -1, 1))
        max_angle = np.arccos(cosine)
        lower = np.cos(np.minimum(angles + max_angle, np.pi))
        upper = np.cos(np.maximum(angles - max_angle, 0))
        feasible = (
            (unit_vectors[focus] >= lower - _SLACK)
            & (unit_vectors[focus] <= upper + _SLACK)
        ).all(axis=0)
        yield bucket.values[feasible] @ values, bucket.ids[feasible]


def _exact_products(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 multiplication when all sums fit in 53 bits."""
    if left.norms.max(initial=0) * right.norms.max(initial=0) < 2**52:
        return (
            left.values.astype(np.float64) @ right.values.astype(np.float64).T
        ).astype(np.int64)
    return left.values @ right.values.T


def _update_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> None:
    has_score = scores > _NO_SCORE
    all_scores = np.concatenate((scores[has_score], new_scores))
    all_ids = np.concatenate((ids[has_score], new_ids))
    order = np.lexsort((all_ids, -all_scores))
    top_indices = order[
        np.sort(np.unique(all_ids[order], return_index=True)[1])[: len(scores)]
    ]
    scores[: len(top_indices)], ids[: len(top_indices)] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )


def _with_score_lower_bound(
    queries: DataFrame, vectors: DataFrame, k: int, dim: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's results: its k-th best score among the largest-norm vectors."""
    top_by_norm = (
        vectors.orderBy(F.desc("norm"), "id").limit(max(BUCKET_ROWS, k + 1)).toArrow()
    )
    broadcast_vectors = broadcast_with_code(
        vectors.sparkSession, Vectors.from_arrow(top_by_norm, dim)
    )

    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vectors = Vectors.from_arrow(pa.table(batch), dim)
            scores, _ = search_buckets(
                query_vectors,
                broadcast_vectors.value,
                k,
                np.full(batch.num_rows, _NO_SCORE),
            )
            yield batch.append_column("floor", pa.array(scores[:, -1]))

    return queries.drop("band").mapInArrow(
        add_lower_bounds, "id long, vector array<long>, norm double, floor long"
    )


def _with_norm_and_band(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    vectors = vectors.where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return vectors.withColumn("norm", norm).withColumn(
        "band", F.floor(F.log(BAND_RATIO, F.col("norm") + 1))
    )


def _hash_partition_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("id"), count.cast("long"))


def _explode_partition_ids(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))
