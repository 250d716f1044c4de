"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

1. Compute each shingle's exact document frequency. Collapse exact duplicates, and prune texts whose unique shingles
   carry too much weight for any match to reach the threshold. This bound is exact.
2. Compute signatures for the remaining texts with consistent weighted sampling, and split them into LSH bands.
3. Within each LSH bucket, verify every text against a pivot: the text with the least unique weight, which in a
   group of edited copies is the original. This resolves nearly all buckets.
4. If texts sharing a pivot are still in different clusters, verify them across clusters in tiles of bounded size.
   Buckets are never truncated, and each task emits only the edges that merge two clusters.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, split_batches
from faultsmith.llm.components import connected_components
from faultsmith.llm.corpus_totals import AggregationRequest, map_with_corpus_totals
from faultsmith.llm.texts import (
    SHINGLE_WORDS,
    select_document_texts,
    shingle_hashes,
    word_hashes,
)
from faultsmith.llm.weighted_minhash import (
    WeightedSampler,
    band_hashes,
    weighted_jaccard,
)
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.schema import DEFAULT_SEED
from faultsmith.sources.staging import Stage, shuffle_cleanup, scratch_tables, staged

_MIN_TILE_TEXTS = 64
_LINKS_PER_BATCH = 10_000
_ROUNDING = 1e-9
_VECTOR_COLUMNS = ("shingles", "counts", "holders")


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A pair at similarity s is missed with probability ``(1 - s ** band_samples) ** bands``: 3 in a million at the
    default threshold. ``tile_texts`` is the maximum number of texts a verification task holds in memory at once.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 24
    band_samples: int = 4
    tile_texts: int = 512
    seed: int = DEFAULT_SEED


STANDARD_SIMILARITY = Similarity()


def tf_idf(
    term_freqs: np.ndarray, doc_freqs: np.ndarray, corpus_size: int
) -> np.ndarray:
    """Compute TF-IDF shingle weights from term frequencies and document frequencies.

    The logarithmic IDF is scaled to between 1 and 2. Without scaling, the shingles shared by a very large cluster
    would carry so little weight relative to each copy's edits that the largest clusters would go undetected.
    """
    return (1 + np.log(term_freqs)) * (
        1 + np.log(corpus_size / doc_freqs) / np.log(corpus_size + 1)
    )


def duplicate_classes(
    documents: DataFrame, config: Similarity = STANDARD_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ID in its connected component of near duplicates.

    Two texts are connected if the weighted Jaccard similarity over all their shingles meets the threshold, ignoring
    case and whitespace. Texts shorter than a shingle match only exact duplicates, and all texts without words,
    including nulls, match each other. Duplicate rows each get a result. Rows with a null ``doc_id`` are excluded from
    matching and get a null ``class_id``. Other columns are ignored, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    with scratch_tables(spark) as stage, shuffle_cleanup(spark):
        corpus_size = texts_with_id.count()
        shingle_counts = stage(_count_shingles(texts_with_id, corpus_size, config))
        signatures = stage(_compute_signatures(shingle_counts, corpus_size, config))
        clusters = _cluster_lsh_buckets(signatures, config, stage).toDF(
            "first_id", "class_id"
        )
        canonical_ids = (
            shingle_counts.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
            .join(clusters, "first_id", "left")
        )
        cluster_by_digest = stage(
            canonical_ids.select(
                "digest", F.coalesce("class_id", "first_id").alias("class_id")
            )
        )
        result = staged(
            shingle_counts.join(cluster_by_digest, "digest").select(
                "doc_id", "class_id"
            )
        )
    return result.unionByName(
        texts.select("doc_id").where(F.col("doc_id").isNull()), allowMissingColumns=True
    )


def drop_near_duplicates(
    documents: DataFrame, config: Similarity = STANDARD_SIMILARITY
) -> DataFrame:
    """Keep one original row with the lowest ID per ``duplicate_classes`` cluster, plus all rows with a null ID."""
    clusters = duplicate_classes(documents, config)
    canonical_ids = clusters.where(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    deduplicated = documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return documents.where(F.col("doc_id").isNull()).unionByName(deduplicated)


def _count_shingles(
    texts: DataFrame, corpus_size: int, config: Similarity
) -> DataFrame:
    """Return each document's word ``digest``, plus its shingles and frequencies if it has enough shared weight."""

    def build_request(chunk: pa.RecordBatch) -> AggregationRequest:
        words = word_hashes(chunk["text"])
        shingles, term_freqs = shingle_hashes(words, config.shingle_words).tally()
        return AggregationRequest(
            shingles.values,
            np.ones(len(term_freqs), np.int64),
            (words, shingles, term_freqs),
        )

    def build_output(
        chunk: pa.RecordBatch, context: tuple, doc_freqs: np.ndarray
    ) -> pa.Table:
        words, shingles, term_freqs = context
        row_indices = shingles.rows()
        weights = tf_idf(term_freqs, doc_freqs, corpus_size)
        shared_weight, total_weight = (
            np.bincount(row_indices, values, len(words))
            for values in (weights * (doc_freqs > 1), weights)
        )
        is_candidate = (shared_weight >= (config.threshold - _ROUNDING) * total_weight)[
            row_indices
        ]
        vectors = (
            Ragged(column, shingles.offsets).where(is_candidate)
            for column in (shingles.values, term_freqs, doc_freqs)
        )
        digests = [
            hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in words
        ]
        columns = {
            name: vector.to_binary() for name, vector in zip(_VECTOR_COLUMNS, vectors)
        }
        return pa.table({"doc_id": chunk["doc_id"], "digest": digests} | columns)

    schema = (
        "doc_id long, digest binary, shingles binary, counts binary, holders binary"
    )
    return map_with_corpus_totals(texts, build_request, np.add, build_output, schema)


def _compute_signatures(
    shingle_counts: DataFrame, corpus_size: int, config: Similarity
) -> DataFrame:
    """Compute TF-IDF weights, ``shared`` weight and LSH band hashes for each distinct text that could have a match."""
    vector_aggs = (F.first(name).alias(name) for name in _VECTOR_COLUMNS)
    distinct_texts = (
        shingle_counts.where(F.length("shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *vector_aggs
        )
    )

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(config.bands * config.band_samples, config.seed)
        for chunk in split_batches(batches, "shingles"):
            signatures = []
            for doc in chunk.to_pylist():
                term_freqs = np.frombuffer(doc["counts"], np.int64)
                doc_freqs = np.frombuffer(doc["holders"], np.int64)
                weights = tf_idf(term_freqs, doc_freqs, corpus_size)
                shared_weight = weights[doc_freqs > doc["copies"]].sum()
                total_weight = weights.sum()
                if shared_weight >= (config.threshold - _ROUNDING) * total_weight:
                    samples = sampler.sample(
                        np.frombuffer(doc["shingles"], np.uint64), weights
                    )
                    signatures.append(
                        {
                            "doc_id": doc["doc_id"],
                            "shingles": doc["shingles"],
                            "weights": weights.tobytes(),
                            "shared": shared_weight,
                            "total": total_weight,
                            "bands": band_hashes(samples, config.bands),
                        }
                    )
            if signatures:
                yield pa.RecordBatch.from_pylist(signatures)

    schema = "doc_id long, shingles binary, weights binary, shared double, total double, bands array<long>"
    return distinct_texts.mapInArrow(compute_minhashes, schema)


def _cluster_lsh_buckets(
    signatures: DataFrame, config: Similarity, stage: Stage
) -> DataFrame:
    """Cluster the texts and map each non-root member (``node``) to the lowest ID in its cluster (``parent``)."""
    unique_weight = (F.col("total") - F.col("shared")).alias("own")
    members = signatures.select(
        "doc_id", unique_weight, F.explode("bands").alias("bucket")
    )
    pivot = F.min_by("doc_id", F.struct("own", "doc_id")).alias("pivot")
    buckets = stage(
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    candidates = members.join(buckets, "bucket").where(
        F.col("doc_id") != F.col("pivot")
    )
    # Deduplicate candidate pairs: the same texts collide in many bands, usually with the same pivot.
    candidates = stage(
        candidates.groupBy("pivot", "doc_id").agg(F.max("size").alias("size"))
    )
    clusters = connected_components(
        _verify_candidates(_build_pivot_tiles(candidates, config), signatures, config),
        stage,
    )
    cross_edges = stage(
        _verify_candidates(
            _build_cross_class_tiles(candidates, clusters, config, stage),
            signatures,
            config,
        )
    )
    return (
        clusters
        if cross_edges.isEmpty()
        else connected_components(clusters.unionByName(cross_edges), stage)
    )


def _build_pivot_tiles(candidates: DataFrame, config: Similarity) -> DataFrame:
    """Create tiles with a pivot on the build side and a hash partition of its candidates on the probe side."""
    tile = F.array(
        "pivot", _hash_partition_id(F.ceil(F.col("size") / _tile_side("size", config)))
    ).alias("tile")
    build_side = candidates.select(
        tile, F.col("pivot").alias("doc_id"), F.lit(False).alias("probes")
    ).distinct()
    probe_side = candidates.select(tile, "doc_id", F.lit(True).alias("probes"))
    return build_side.unionByName(probe_side).withColumn("class_id", F.col("doc_id"))


def _build_cross_class_tiles(
    candidates: DataFrame, clusters: DataFrame, config: Similarity, stage: Stage
) -> DataFrame:
    """Create tiles comparing all of a pivot's candidates (probe) to those outside their largest cluster (build)."""
    labelled = candidates.join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
    labelled = stage(
        labelled.select(
            "pivot", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
        )
    )
    cluster_sizes = labelled.groupBy("pivot", "class_id").count()
    pivot_stats = cluster_sizes.groupBy("pivot").agg(
        F.max_by("class_id", "count").alias("largest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    unresolved = labelled.join(stage(pivot_stats.where(F.col("outside") > 0)), "pivot")
    build_partitions, probe_partitions = (
        F.ceil(F.col(count_col) / _tile_side("size", config))
        for count_col in ("outside", "size")
    )

    def assign_tiles(
        side: DataFrame,
        build_partition_id: Column,
        probe_partition_id: Column,
        is_probe: bool,
    ) -> DataFrame:
        partitioned = side.select(
            "pivot",
            "doc_id",
            "class_id",
            build_partition_id.alias("i"),
            probe_partition_id.alias("j"),
        )
        tile = F.array("pivot", "i", "j").alias("tile")
        return partitioned.select(
            tile, "doc_id", F.lit(is_probe).alias("probes"), "class_id"
        )

    outside_largest = unresolved.where(F.col("class_id") != F.col("largest"))
    build_side = assign_tiles(
        outside_largest,
        _hash_partition_id(build_partitions),
        _explode_partition_ids(probe_partitions),
        False,
    )
    return build_side.unionByName(
        assign_tiles(
            unresolved,
            _explode_partition_ids(build_partitions),
            _hash_partition_id(probe_partitions),
            True,
        )
    )


def _tile_side(size_col: str, config: Similarity) -> Column:
    """Return the number of texts per tile side. Smaller tiles add parallelism; larger ones reduce replication."""
    return F.least(
        F.greatest(F.sqrt(size_col), F.lit(_MIN_TILE_TEXTS)), F.lit(config.tile_texts)
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_partitions)


def _explode_partition_ids(num_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_partitions - 1))


def _verify_candidates(
    tiles: DataFrame, signatures: DataFrame, config: Similarity
) -> DataFrame:
    """Verify each tile's candidate pairs and return the edges (``node``, ``parent``) between matching clusters."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = (
            doc
            for chunk in split_batches(batches, "shingles")
            for doc in chunk.to_pylist()
        )
        edges = (
            edge
            for _, tile in groupby(docs, itemgetter("tile"))
            for edge in _find_tile_links(tile, config)
        )
        for edge_batch in batched(edges, _LINKS_PER_BATCH):
            nodes, parents = np.array(edge_batch, np.int64).T
            yield pa.record_batch({"node": nodes, "parent": parents})

    tiles_with_vectors = tiles.join(signatures.drop("bands"), "doc_id").repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return tiles_with_vectors.sortWithinPartitions("tile", "probes").mapInArrow(
        verify_partition, "node long, parent long"
    )


def _find_tile_links(
    tile: Iterator[dict], config: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield edges by buffering the tile's build side and streaming its probe side, skipping already connected pairs."""
    threshold, build_docs, parents = config.threshold - _ROUNDING, [], {}
    for is_probe, docs in groupby(tile, itemgetter("probes")):
        if not is_probe:
            build_docs = list(docs)
            continue
        shared_weight, total_weight, cluster_ids = (
            np.array([doc[name] for doc in build_docs])
            for name in ("shared", "total", "class_id")
        )
        for probe in docs:
            probe_root = probe["class_id"]
            while probe_root in parents:
                probe_root = parents[probe_root]
            max_overlap = np.minimum(shared_weight, probe["shared"])
            for build_idx in np.flatnonzero(
                (cluster_ids != probe_root)
                & (
                    max_overlap
                    >= threshold * (total_weight + probe["total"] - max_overlap)
                )
            ):
                build_root = int(cluster_ids[build_idx])
                if (
                    build_root != probe_root
                    and weighted_jaccard(
                        *_decode_sparse_vector(probe),
                        *_decode_sparse_vector(build_docs[build_idx]),
                    )
                    >= threshold
                ):
                    yield probe_root, build_root
                    cluster_ids[cluster_ids == probe_root] = parents[probe_root] = (
                        build_root
                    )
                    probe_root = build_root


def _decode_sparse_vector(doc: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(doc["shingles"], np.uint64), np.frombuffer(doc["weights"])
