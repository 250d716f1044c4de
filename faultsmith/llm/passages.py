"""Find and remove passages that are exact or near duplicates of text in a document with a lower id.

The fast pass joins word minimizers to the first document that contains them, so a passage in a million documents
produces a million pairs rather than a quadratic number. Only the excerpts around shared seeds are shuffled to their
source, where the shared k-mers are chained and aligned.

This resolves most duplicates cheaply. The dense pass then searches the remaining words with seeds short and dense
enough that every passage must contain them (``seeding``), and aligns them with every earlier document that shares
those seeds. Texts with many candidate sources tend to share them, so pairs are grouped into tiles and each text is
shuffled once per tile rather than once per pair. Runs of a single repeated word are duplicates of each other, so they
are only compared with texts whose run is longer than all earlier ones.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, expand_ranges, split_batches, mark_run_starts
from faultsmith.llm.chaining import (
    KmerIndex,
    find_unmatched_kmers,
    find_candidate_sources,
    find_shared_passages,
)
from faultsmith.llm.corpus_totals import AggregationRequest, map_with_corpus_totals
from faultsmith.llm.seeding import MASKS, SeedFilter
from faultsmith.llm.spans import (
    SPANS_FIELD,
    SPANS_TYPE,
    attach_findings,
    null_safe_join_key,
    key_texts_by_id,
    merge_spans,
    outside_spans,
    with_text_version,
)
from faultsmith.llm.texts import minimizers, word_bounds, word_hashes
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.sources.staging import Stage, shuffle_cleanup, scratch_tables, staged

TILE_SOURCE_BYTES = 4 << 20
TILE_TEXTS = 512

_AFTER_ALL_IDS = np.iinfo(np.int64).max
_WORD = r"[^\x20\x09-\x0D]+"
_TIE_BREAKS = ("edits", "source_start", "source_end")
_WANTS, _OFFERS = (
    [f"{prefix}_{i}" for i in range(MASKS)] for prefix in ("wants", "offers")
)
_EXCERPT_SCHEMA = "doc_id long, version long, source_id long, origin long, n_words long, excerpt binary"
_PASSAGE_SCHEMA = "doc_id long, version long, start long, end long, source_id long, source_start long, source_end long, edits long"
_PASSAGE_TYPE = pa.struct(
    {field.split()[0]: pa.int64() for field in _PASSAGE_SCHEMA.split(",")}
)


@dataclass(frozen=True)
class PassageRule:
    """Passage match thresholds: at least ``min_words`` words and an edit rate of at most ``1 - min_identity``."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 14

    def seed_shapes(self) -> list[tuple[int, int]]:
        """Return the (seed length, window size) pairs for the fast pass, in words.

        Short seeds tolerate edits. Long seeds match an exact duplicate to the first document that contains the whole
        passage, even if each of its sentences appears in an earlier document.
        """
        return [
            (self.seed_words, self.seed_window),
            (4 * self.min_words // 5, self.min_words),
        ]


STANDARD_RULE = PassageRule()


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = STANDARD_RULE
) -> DataFrame:
    """Return one row per repeated passage, ignoring case and whitespace. Positions are end-exclusive word offsets.

    The columns are ``doc_id``, ``start``, ``end``, the earlier ``source_id``, ``source_start``, ``source_end`` and
    the number of word ``edits``. Nulls and duplicate ids are handled as in ``remove_repeated_passages``.
    """
    # The fast pass may find only part of a passage that the dense pass aligns with the same source.
    window = Window.partitionBy("doc_id", "version", "source_id").orderBy(
        "start", F.desc("end"), *_TIE_BREAKS
    )
    prev_max_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    passages = _find_passages(with_text_version(documents), rule).withColumn(
        "reached", prev_max_end
    )
    return (
        passages.where(F.col("end") > F.col("reached"))
        .drop("version", "reached")
        .distinct()
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = STANDARD_RULE
) -> DataFrame:
    """Remove repeated passages from each document, keeping the first occurrence in the corpus.

    Each row has ``doc_id``, ``n_words``, the removed word ``spans``, their ``source_ids`` and the remaining ``text``.
    Repeats within a single document are kept. Null text is treated as empty, and text without repeated passages is
    returned unchanged. Rows with the same ``doc_id`` are never matched against each other, and rows with a null
    ``doc_id`` are ordered last. Other columns are ignored. Empty input returns an empty result.
    """
    texts = with_text_version(documents)
    passages = _find_passages(texts, rule).select(
        "doc_id", "version", "start", "end", "source_id"
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            data, findings = (
                Ragged.from_binary(chunk["text"]),
                chunk["findings"].to_pylist(),
            )
            (word_starts, _), removed_spans = word_bounds(data), [
                merge_spans(matches) for matches in findings
            ]
            cleaned_texts = []
            for row, spans in enumerate(removed_spans):
                # Remove each word together with its trailing whitespace.
                bounds = (
                    np.append(word_starts[row], data.offsets[row + 1])
                    - data.offsets[row]
                )
                cleaned_texts.append(
                    outside_spans(
                        data[row].tobytes(),
                        [(bounds[lo], bounds[hi]) for lo, hi in spans],
                    )
                )
            source_ids = [
                sorted({finding["source_id"] for finding in matches})
                for matches in findings
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": word_starts.lengths(),
                    "spans": pa.array(removed_spans, SPANS_TYPE),
                    "source_ids": pa.array(source_ids, pa.list_(pa.int64())),
                    "text": pa.array(cleaned_texts, pa.string()),
                }
            )

    schema = (
        f"doc_id long, n_words long, {SPANS_FIELD}, source_ids array<long>, text string"
    )
    return attach_findings(texts, passages).mapInArrow(remove_spans, schema)


def _find_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the fast-pass passages, plus any dense-pass passages not contained in one of them."""
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = texts.sparkSession
    seeding = SeedFilter(rule.min_words, rule.min_identity, corpus_bytes)
    with shuffle_cleanup(spark):
        with scratch_tables(spark) as stage:
            fast_matches = staged(
                _align_with_sources(stage(_extract_excerpts(texts, rule)), texts, rule)
            )
        with scratch_tables(spark) as stage:
            candidates = stage(
                _candidates(
                    stage(_find_dense_seeds(texts, fast_matches, seeding)), seeding
                )
            )
            # An excerpt may truncate its passage, so also align the full text with each matched source.
            partial = fast_matches.join(
                fast_matches.where("entire"), ["doc_id", "version"], "anti"
            )
            full_pairs = partial.withColumns(
                {"start": F.lit(0), "end": F.lit(sys.maxsize)}
            ).select(candidates.columns)
            tiles = staged(_assign_tiles(candidates.union(full_pairs), texts, stage))
    dense_matches = _align_tiles(_attach_tile_texts(tiles, texts), rule).alias("own")
    within = F.expr(
        "own.doc_id <=> q.doc_id AND own.version = q.version AND own.start >= q.start AND own.end <= q.end"
    )
    return fast_matches.drop("entire", "changed").unionByName(
        dense_matches.join(fast_matches.alias("q"), within, "anti")
    )


def _align_with_sources(
    excerpts: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Align each excerpt with its source and return the matching passages.

    ``entire`` flags passages that cover the whole text, and ``changed`` lists the positions of unmatched k-mers.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_text, source_index = None, None
        for chunk in split_batches(batches):
            rows, matches, unmatched_kmers = [], [], []
            for row, (text, excerpt) in enumerate(
                zip(chunk["text"], Ragged.from_binary(chunk["excerpt"], np.uint64))
            ):
                # The join emits a source's excerpts consecutively, so its index can be reused.
                if text != source_text:
                    source_text, source_index = text, KmerIndex(
                        word_hashes(chunk["text"].slice(row, 1)).values
                    )
                excerpt_index = KmerIndex(excerpt)
                passages = find_shared_passages(
                    excerpt_index, source_index, rule.min_words, rule.min_identity
                )
                rows += [row] * len(passages)
                matches += passages
                unmatched_kmers += [
                    find_unmatched_kmers(excerpt_index, source_index, passage)
                    for passage in passages
                ]
            pairs = chunk.select(
                ["doc_id", "version", "origin", "n_words", "source_id"]
            ).take(np.array(rows, np.int64))
            start, end, source_start, source_end, edits = (
                np.array(matches, np.int64).reshape(-1, 5).T
            )
            yield pa.record_batch(
                {
                    "doc_id": pairs["doc_id"],
                    "version": pairs["version"],
                    "start": start + pairs["origin"].to_numpy(),
                    "end": end + pairs["origin"].to_numpy(),
                    "source_id": pairs["source_id"],
                    "source_start": source_start,
                    "source_end": source_end,
                    "edits": edits,
                    "entire": end - start == pairs["n_words"].to_numpy(),
                    "changed": pa.array(unmatched_kmers, pa.list_(pa.int64())),
                }
            )

    # Both sides are plain shuffles, so AQE can split the skewed partition of a heavily duplicated source.
    pairs = excerpts.select("*", null_safe_join_key("source_id")).join(
        key_texts_by_id(texts).hint("merge"), "key"
    )
    return pairs.drop("key").mapInArrow(
        align, f"{_PASSAGE_SCHEMA}, entire boolean, changed array<long>"
    )


def _extract_excerpts(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Extract the words around each cluster of seeds that a document shares with a single earlier document."""

    def build_request(chunk: pa.RecordBatch) -> AggregationRequest:
        words = word_hashes(chunk["text"])
        seeds_by_shape = [
            (minimizers(words, length, window), length)
            for length, window in rule.seed_shapes()
        ]
        columns = [
            (seeds.hash, seeds.row, seeds.position, seeds.position + length)
            for seeds, length in seeds_by_shape
        ]
        hashes, rows, starts, ends = map(np.concatenate, zip(*columns))
        doc_ids = chunk["doc_id"].fill_null(_AFTER_ALL_IDS).to_numpy()[rows]
        return AggregationRequest(hashes, doc_ids, (words, doc_ids, rows, starts, ends))

    def build_excerpts(
        chunk: pa.RecordBatch, context: tuple, sources: np.ndarray
    ) -> pa.Table:
        words, doc_ids, rows, starts, ends = context
        repeated = np.flatnonzero(sources < doc_ids)
        order = repeated[
            np.lexsort((starts[repeated], sources[repeated], rows[repeated]))
        ]
        rows, sources, starts, ends = _cluster_seeds(
            rows[order], sources[order], starts[order], ends[order], rule
        )
        origins = np.maximum(starts - rule.min_words, 0)
        lengths = np.minimum(ends + rule.min_words, words.lengths()[rows]) - origins
        excerpts = Ragged.from_lengths(
            words.values[expand_ranges(words.offsets[rows] + origins, lengths)], lengths
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "source_id": sources,
                "origin": origins,
                "n_words": words.lengths()[rows],
                "excerpt": excerpts.to_binary(),
            }
        )

    return map_with_corpus_totals(
        texts, build_request, np.minimum, build_excerpts, _EXCERPT_SCHEMA
    )


def _cluster_seeds(
    rows: np.ndarray,
    sources: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, ...]:
    """Merge sorted seeds whose excerpts would touch, leaving clusters under ``min_words / 2`` to the dense pass."""
    is_first = mark_run_starts(rows, sources)
    is_first[1:] |= starts[1:] - ends[:-1] > 2 * rule.min_words
    first_idx = np.flatnonzero(is_first)
    ends = np.maximum.reduceat(ends, first_idx)
    is_long = 2 * (ends - starts[first_idx]) >= rule.min_words
    return (
        rows[first_idx[is_long]],
        sources[first_idx[is_long]],
        starts[first_idx[is_long]],
        ends[is_long],
    )


def _find_dense_seeds(
    texts: DataFrame, matches: DataFrame, seeding: SeedFilter
) -> DataFrame:
    """Count each seed's document frequency and select those that could yield a passage not already in ``matches``."""

    def build_request(chunk: pa.RecordBatch) -> AggregationRequest:
        words = word_hashes(chunk["text"])
        passages = [row_spans or () for row_spans in chunk["note"].to_pylist()]
        return AggregationRequest(*seeding.count(words, passages), (words, passages))

    def emit_seeds(
        chunk: pa.RecordBatch, context: tuple, counts: np.ndarray
    ) -> pa.Table:
        seeds = seeding.choose(*context, counts)
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(seeds.row),
                "version": chunk["version"].take(seeds.row),
                "start": seeds.start,
                "end": seeds.end,
                "seed": seeds.hash.view(np.int64),
                "votes": seeds.votes,
                "run": seeds.run,
                **dict(zip(_WANTS + _OFFERS, [*seeds.wants.T, *seeds.offers.T])),
            }
        )

    spans = matches.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end", "changed")).alias("note")
    )
    cols = [
        "doc_id",
        "version",
        "start",
        "end",
        "seed",
        "votes",
        "run",
        *_WANTS,
        *_OFFERS,
    ]
    return map_with_corpus_totals(
        texts,
        build_request,
        np.add,
        emit_seeds,
        ", ".join(f"{c} long" for c in cols),
        spans,
    )


def _candidates(seeds: DataFrame, seeding: SeedFilter) -> DataFrame:
    """Pair each span with every earlier document sharing enough seeds, since the earliest may match only partially."""
    postings = seeds.where(F.col("run") == 0).select(
        "seed", F.col("doc_id").alias("source_id"), *_OFFERS
    )
    postings = postings.unionByName(
        _find_word_run_sources(seeds).withColumns(dict.fromkeys(_OFFERS, F.lit(-1)))
    )
    hits = (
        seeds.where(F.col("votes") > 0)
        .drop(*_OFFERS)
        .join(postings.hint("merge"), "seed")
    )
    hits = hits.where(
        " AND ".join(
            f"({query_col} & {src_col}) != 0"
            for query_col, src_col in zip(_WANTS, _OFFERS)
        )
    )
    earlier_hits = hits.where(
        "source_id < doc_id OR (doc_id IS NULL AND source_id IS NOT NULL)"
    )
    pairs = earlier_hits.groupBy("doc_id", "version", "start", "end", "source_id").agg(
        F.sum("votes").alias("votes")
    )
    return pairs.where(F.col("votes") >= seeding.votes).drop("votes")


def _find_word_run_sources(seeds: DataFrame) -> DataFrame:
    """For each repeated word, find the texts whose run is longer than all earlier ones. Other runs are duplicates."""
    first_sources = (
        seeds.where(F.col("run") > 0)
        .groupBy("seed", "run")
        .agg(F.min("doc_id").alias("source_id"))
    )
    min_source_id = F.min("source_id").over(
        Window.partitionBy("seed").orderBy(F.desc("run"))
    )
    return first_sources.select("seed", min_source_id.alias("source_id")).distinct()


def _assign_tiles(pairs: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Group ``pairs`` by ``tile`` and text. Each pair is in exactly one tile, regardless of text or source skew.

    Sources are grouped by their highest-degree paired text, then split into buckets of about ``TILE_SOURCE_BYTES``.
    Each bucket is replicated across enough tiles to give each tile about ``TILE_TEXTS`` texts.
    """
    text_key = F.xxhash64("doc_id", "version")
    edges = pairs.select("source_id", text_key.alias("partner"))
    edges = edges.withColumn("load", F.count("*").over(Window.partitionBy("partner")))
    hubs = edges.groupBy("source_id").agg(
        F.max(F.struct("load", "partner"))["partner"].alias("hub")
    )
    sizes = texts.groupBy(F.col("doc_id").alias("source_id")).agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    byte_offset = F.sum("size").over(
        Window.partitionBy("hub").orderBy("source_id")
    ) - F.col("size")
    bucket_id = F.xxhash64("hub", F.floor(byte_offset / TILE_SOURCE_BYTES))
    bucketed = pairs.join(
        hubs.join(sizes, "source_id").select("source_id", bucket_id.alias("lot")),
        "source_id",
    )
    pair_set = F.collect_set(F.struct("start", "end", "source_id"))
    bucket_texts = stage(
        bucketed.groupBy("lot", "doc_id", "version").agg(pair_set.alias("pairs"))
    )
    tile_counts = bucket_texts.groupBy("lot").agg(
        F.ceil(F.count("*") / TILE_TEXTS).alias("repeats")
    )
    tile_id = F.xxhash64("lot", F.pmod(text_key, "repeats"))
    return bucket_texts.join(tile_counts, "lot").select(
        tile_id.alias("tile"), "doc_id", "version", "pairs"
    )


def _attach_tile_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each tile to the text it needs for alignment.

    Source rows have null ``pairs`` and their full text. Other rows have only the words spanned by their pairs,
    starting at word offset ``origin``.
    """
    sources = tiles.select(
        "tile", F.explode("pairs.source_id").alias("doc_id")
    ).distinct()
    tile_rows = tiles.unionByName(sources, allowMissingColumns=True)
    joined = tile_rows.select("*", null_safe_join_key()).join(
        key_texts_by_id(texts).hint("merge"), "key"
    )
    matched = joined.where(F.isnull("pairs") | (F.col("version") == F.xxhash64("text")))
    origin = F.array_min("pairs.start")
    end = F.array_max("pairs.end")
    words = F.slice(
        F.regexp_extract_all("text", F.lit(_WORD), 0), origin + 1, end - origin
    )
    text = F.when(end < sys.maxsize, F.array_join(words, " ")).otherwise(F.col("text"))
    return matched.select(*tiles.columns, origin.alias("origin"), text.alias("text"))


def _align_tiles(tile_rows: DataFrame, rule: PassageRule) -> DataFrame:
    """Align all pairs and return their passages. A task keeps one tile's sources in memory and streams its texts."""

    def align_row(
        row: dict, words: np.ndarray, index_cache: dict[int, list[KmerIndex]]
    ) -> Iterator[tuple]:
        origin = row["origin"]
        sources_by_span = defaultdict(set)
        for pair in row["pairs"]:
            sources_by_span[pair["start"], min(pair["end"], origin + len(words))].add(
                pair["source_id"]
            )
        for (span_start, span_end), source_ids in sources_by_span.items():
            query = KmerIndex(words[span_start - origin : span_end - origin])
            ids, sources = zip(
                *(
                    (source_id, source)
                    for source_id in source_ids
                    for source in index_cache[source_id]
                )
            )
            for i in find_candidate_sources(
                query, sources, rule.min_words, rule.min_identity
            ):
                for start, end, *rest in find_shared_passages(
                    query, sources[i], rule.min_words, rule.min_identity
                ):
                    yield row["doc_id"], row[
                        "version"
                    ], span_start + start, span_start + end, ids[i], *rest

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, index_cache = None, None
        for chunk in split_batches(batches):
            matches = []
            for row, words in zip(
                chunk.drop_columns("text").to_pylist(), word_hashes(chunk["text"])
            ):
                if row["tile"] != current_tile:
                    current_tile = row["tile"]
                    index_cache = defaultdict(list)
                if row["pairs"] is None:
                    index_cache[row["doc_id"]].append(KmerIndex(words))
                else:
                    matches += align_row(row, words, index_cache)
            yield pa.RecordBatch.from_struct_array(pa.array(matches, _PASSAGE_TYPE))

    partitioned = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", F.isnotnull("pairs")).mapInArrow(
        align, _PASSAGE_SCHEMA
    )
