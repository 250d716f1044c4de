"""Score document quality with weighted k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

Each document is represented as a bag of terms: words, word shapes, n-gram repetition counts and document length. The
space is spanned by the leading singular vectors of the corpus TF-IDF matrix, so fitting it requires no labels.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, split_batches, mark_run_starts
from faultsmith.llm.shipping import broadcast_with_code
from faultsmith.llm.texts import (
    select_document_texts,
    shingle_hashes,
    sanitised_text,
    word_bounds,
    word_hashes,
)
from faultsmith.parallelism import limit_partitions
from faultsmith.schema import DEFAULT_SEED

DEFAULT_DIMENSIONS = 64
DEFAULT_NEIGHBOURS = 10
MAX_EXAMPLES = 10_000

# Any two texts are fairly similar, so votes are weighted by cosine similarity raised to this power. This stops the few
# close matches for a rare type of low-quality text from being outvoted by weakly similar neighbours.
VOTE_POWER = 16

# Character classes for word shapes. Non-ASCII bytes count as lowercase letters, and all remaining bytes as symbols.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
)
_SHAPE_LENGTHS = 8
_PHRASE_WORDS = 3

# Term indices form four ranges: hashed words, word shapes, n-gram repetition buckets and document length buckets.
_FIRST_SHAPE = 464
_FIRST_RECURRENCE = 720
_FIRST_SIZE = 744
TERMS = 768
_LOG2_BUCKETS = 24
_SIZE_FREQUENCY = 0.02

_ROWS_PER_BLOCK = 256
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A k-NN quality model: the LSA projection and the labelled examples, embedded as unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        dimensions: int = DEFAULT_DIMENSIONS,
        max_examples: int = MAX_EXAMPLES,
        seed: int = DEFAULT_SEED,
    ) -> "QualityModel":
        """Fit the LSA projection on all ``documents``, and embed those with a ``quality`` of 0 or 1 in ``labels``.

        The examples are broadcast to every executor, so they are limited to a seeded sample of ``max_examples``.
        Labels that are null or match no document are ignored, and multiple labels for one ``doc_id`` are averaged.
        """
        texts = select_document_texts(documents)
        projection = _fit_lsa_projection(texts, dimensions)
        doc_labels = (
            labels.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        sort_hash = F.xxhash64(F.lit(seed), "doc_id")
        sample = (
            doc_labels.join(texts, "doc_id", "left_semi")
            .orderBy(sort_hash)
            .limit(max_examples)
        )

        def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _split_into_blocks(batches):
                vectors = pa.array(
                    [vector.tobytes() for vector in _embed(block["text"], projection)]
                )
                yield block.select(["doc_id", "label"]).append_column("vector", vectors)

        lsa_df = texts.join(F.broadcast(sample), "doc_id").mapInArrow(
            embed, "doc_id long, label double, vector binary"
        )
        examples = (
            lsa_df.groupBy("doc_id", "label")
            .agg(F.min("vector").alias("vector"))
            .toArrow()
            .sort_by("doc_id")
        )
        vectors = np.frombuffer(
            b"".join(examples["vector"].to_pylist()), np.float32
        ).reshape(-1, dimensions)
        return cls(projection, vectors, examples["label"].to_numpy())

    def score(
        self, documents: DataFrame, neighbours: int = DEFAULT_NEIGHBOURS
    ) -> DataFrame:
        """Add ``score``, from 0 to 1: the mean label of the nearest examples, weighted by similarity to the full text.

        The search is exhaustive and includes all examples tied with the k-th neighbour. Null text is treated as empty,
        and all empty texts share one embedding. The score falls back to the mean label if no example is similar, or
        to 0.5 if there are no examples. All rows are preserved, and an existing ``score`` column is replaced.
        """
        model_bc = broadcast_with_code(documents.sparkSession, self)

        @F.arrow_udf("double")
        def neighbour_vote(texts: pa.Array) -> pa.Array:
            blocks = _split_into_blocks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [model_bc.value.vote(block["text"], neighbours) for block in blocks]
                )
            )

        return documents.withColumn("score", neighbour_vote(sanitised_text()))

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Compute the weighted k-NN scores for one block of texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = _embed(texts, self.projection) @ self.examples.T
        kth_index = max(len(self.labels) - neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        rows, cols = np.nonzero(
            similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = similarities[rows, cols].astype(np.float64) ** VOTE_POWER
        label_sums, totals = (
            np.bincount(rows, votes, len(texts))
            for votes in (weights * self.labels[cols], weights)
        )
        return np.divide(
            label_sums,
            totals,
            out=np.full(len(texts), self.labels.mean()),
            where=totals > 0,
        )


def term_vectors(column: pa.Array) -> np.ndarray:
    """Return an L2-normalised vector of square-rooted relative term frequencies for each text."""
    texts = Ragged.from_binary(column)
    words = word_hashes(column)
    ngrams, ngram_counts = shingle_hashes(words, _PHRASE_WORDS).tally()
    n_words, rows = words.lengths(), words.rows()

    def count_terms(
        row_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            row_indices * TERMS + terms, weights, len(texts) * TERMS
        ).reshape(-1, TERMS)

    counts = (
        count_terms(rows, (words.values % _FIRST_SHAPE).astype(np.int64))
        + count_terms(
            rows,
            _FIRST_SHAPE + _word_shapes(texts, ~mark_run_starts(words.values, rows)),
        )
        + count_terms(
            ngrams.rows(), _FIRST_RECURRENCE + _log2_bucket(ngram_counts), ngram_counts
        )
    )
    frequencies = counts / np.maximum(n_words, 1)[:, None]
    frequencies[np.arange(len(texts)), _FIRST_SIZE + _log2_bucket(n_words)] = (
        _SIZE_FREQUENCY
    )
    return _normalise_rows(np.sqrt(frequencies))


def _word_shapes(texts: Ragged, is_repeat: np.ndarray) -> np.ndarray:
    """Encode each word's character classes and length bucket. Bucket 0 marks a repeat of the previous word."""
    class_bits = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint8)
    class_bits[128:] = 1
    for bit, characters in enumerate(_CHARACTER_CLASSES):
        class_bits[list(characters.encode())] = 1 << bit
    class_bits[list(string.whitespace.encode())] = 0
    starts, ends = word_bounds(texts)
    class_masks = np.bitwise_or.reduceat(
        class_bits[texts.values], starts.values
    ).astype(np.int64)
    length_buckets = np.minimum((ends - starts.values + 2) // 3, _SHAPE_LENGTHS - 1)
    return class_masks * _SHAPE_LENGTHS + np.where(is_repeat, 0, length_buckets)


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], _LOG2_BUCKETS - 1)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    return _normalise_rows(term_vectors(texts) @ projection).astype(np.float32)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, chunk_bytes=1 << 20):
        yield from (
            chunk.slice(start, _ROWS_PER_BLOCK)
            for start in range(0, chunk.num_rows, _ROWS_PER_BLOCK)
        )


def _fit_lsa_projection(texts: DataFrame, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the TF-IDF matrix, scaled by the IDF weights."""
    gram, doc_freqs = _term_statistics(texts)
    # Each document has exactly one length term, so their document frequencies sum to the document count.
    idf = 1 + np.log((1 + doc_freqs[_FIRST_SIZE:].sum()) / (1 + doc_freqs))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    # A small corpus gives a rank-deficient matrix. Zero out the null-space eigenvectors, which are arbitrary.
    eigenvectors[
        :, eigenvalues <= eigenvalues[-1] * TERMS * np.finfo(np.float64).eps
    ] = 0
    return idf[:, None] * eigenvectors[:, : -dimensions - 1 : -1]


def _term_statistics(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the term Gram matrix and each term's document frequency over the whole corpus."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, doc_freqs = np.zeros((TERMS, TERMS)), np.zeros(TERMS)
        for block in _split_into_blocks(batches):
            vectors = term_vectors(block["text"])
            gram += vectors.T @ vectors
            doc_freqs += (vectors > 0).sum(axis=0)
        seen_terms = np.flatnonzero(doc_freqs)
        sums = [
            np.append(doc_freqs[term], gram[term, : term + 1]).tobytes()
            for term in seen_terms
        ]
        yield pa.record_batch({"term": seen_terms, "sums": pa.array(sums, pa.binary())})

    def merge_sums(partials: pa.Table) -> pa.Table:
        sums = (
            Ragged.from_binary(partials["sums"], np.float64)
            .values.reshape(partials.num_rows, -1)
            .sum(axis=0)
        )
        return pa.table({"term": partials["term"][:1], "sums": [sums.tobytes()]})

    schema = "term long, sums binary"
    totals = (
        limit_partitions(texts)
        .mapInArrow(sum_partition, schema)
        .groupBy("term")
        .applyInArrow(merge_sums, schema)
    )
    gram = np.zeros((TERMS, TERMS))
    doc_freqs = np.zeros(TERMS)
    for term, packed in totals.collect():
        sums = np.frombuffer(packed)
        doc_freqs[term] = sums[0]
        gram[term, : term + 1] = gram[: term + 1, term] = sums[1:]
    return gram, doc_freqs
