"""Language identification using prediction by partial matching (PPM).

Each language is modeled as a tree of byte contexts with static counts. A text is assigned to the language that encodes
it in the fewest bits, escaping to shorter contexts with method C and full exclusion (Moffat, 1990).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, find_sorted, split_batches, mark_run_starts
from faultsmith.llm.shipping import broadcast_with_code
from faultsmith.llm.texts import mix64, sanitised_text
from faultsmith.sources.staging import scratch_tables

UNDETERMINED = "und"
DEFAULT_ORDER = 3
MAX_ORDER = 6
MAX_NODES = 2_000_000
MIN_SCORE = 0.9

# An n-gram is a context plus the next byte, packed into an integer: length in the top byte, last byte in the lowest.
_LENGTH_SHIFT = 56
_BYTE_VALUES = 256
_TRAINING_CHUNK_BYTES = 2 << 20
_PENDING_GRAMS = 2_000_000
_LEVELS_PER_DOUBLING = 8
_MEMO_CELLS = 1 << 22
_CELLS_PER_STEP = 1 << 18


class ContextTree:
    """N-gram counts for one language. Exclusion requires every suffix of a stored n-gram to be stored too."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(grams)
        self.grams = grams[sort_indices]
        self.counts = counts[sort_indices]
        contexts = _context(self.grams)
        lengths = self.grams >> _LENGTH_SHIFT
        starts = np.flatnonzero(mark_run_starts(contexts))
        suffix_idx, has_suffix = find_sorted(
            self.grams, _suffix(self.grams, lengths - 1)
        )
        self.contexts = contexts[starts]
        self.totals = np.add.reduceat(self.counts, starts)
        self.symbols = np.diff(starts, append=len(contexts))
        # Total count of each context's symbols at the next lower order, where they are excluded after an escape.
        self.totals_below = np.add.reduceat(
            self.counts[suffix_idx] * has_suffix, starts
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        lengths = grams >> _LENGTH_SHIFT
        bits = np.zeros(len(grams))
        is_encoded = np.zeros(len(grams), bool)
        excluded_total, excluded_symbols = np.zeros((2, len(grams)), np.int64)
        for length in range(lengths.max(initial=0), 0, -1):
            active_idx = np.flatnonzero(~is_encoded & (lengths >= length))
            context_idx, has_context = find_sorted(
                self.contexts, _context(_suffix(grams[active_idx], length))
            )
            active_idx = active_idx[has_context]
            context_idx = context_idx[has_context]
            gram_idx, has_gram = find_sorted(
                self.grams, _suffix(grams[active_idx], length)
            )
            denominator = (
                self.totals[context_idx]
                - excluded_total[active_idx]
                + self.symbols[context_idx]
            )
            bits[active_idx] += np.log2(
                denominator
                / np.where(has_gram, self.counts[gram_idx], self.symbols[context_idx])
            )
            is_encoded[active_idx] = has_gram
            excluded_total[active_idx], excluded_symbols[active_idx] = (
                self.totals_below[context_idx],
                self.symbols[context_idx],
            )
        bits[~is_encoded] += np.log2(_BYTE_VALUES - excluded_symbols[~is_encoded])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = DEFAULT_ORDER,
        max_nodes: int = MAX_NODES,
    ) -> "LanguageModel":
        """Train on the full text of each row with a non-null ``lang``, using contexts of up to ``order`` bytes.

        The model is broadcast to every executor, so it is capped at ``max_nodes`` n-grams. Only above that cap are
        the largest languages pruned to their most frequent n-grams, evenly splitting the capacity left by the
        smaller ones. Duplicate rows are counted each time, and languages with no text are omitted.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order is between 0 and {MAX_ORDER}")
        labelled = documents.where(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), sanitised_text()
        )
        partial_counts = labelled.mapInArrow(
            lambda batches: _count_grams(batches, order),
            "lang string, gram long, n long",
        )
        with scratch_tables(documents.sparkSession) as stage:
            counts = stage(
                partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            )
            nodes = _prune_rare_grams(counts, max_nodes).toArrow()
        trees = {}
        for lang in sorted(pc.unique(nodes["lang"]).to_pylist()):
            lang_nodes = nodes.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree(
                lang_nodes["gram"].to_numpy(), lang_nodes["n"].to_numpy()
            )
        return cls(order, trees)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` under uniform priors, and its code length in ``bits``.

        A random-bytes baseline counts as an extra class, so a text that no trained language compresses scores near 0.
        Null texts, texts without letters, and all texts under an empty model get ``und``, score 0 and null bits.
        Ties are broken by language name. All rows are preserved, and existing columns with these names are replaced.
        """
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "bits": F.lit(None).cast("double"),
        }
        if not self.trees:
            return documents.withColumns(defaults)
        broadcast_model = broadcast_with_code(documents.sparkSession, self)

        @F.arrow_udf("lang_pred string, score double, bits double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _CodeLengthScorer(broadcast_model.value)
            for texts in batches:
                chunks = split_batches([pa.record_batch({"text": texts})])
                yield pa.concat_arrays([scorer.classify(chunk) for chunk in chunks])

        # Mark as nondeterministic so predicate pushdown cannot move the UDF below a shuffle meant to parallelize it.
        predictions = documents.withColumn(
            "lang_pred", predict_language.asNondeterministic()(sanitised_text())
        )
        return predictions.withColumns(
            {name: F.col("lang_pred")[name] for name in defaults}
        )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the original rows scoring at least ``min_score`` as one of ``languages`` (default: all trained ones)."""
    predictions = model.identify(documents.select("text", F.struct("*").alias("row")))
    is_allowed = F.col("lang_pred").isin(
        list(model.trees) if languages is None else languages
    )
    return predictions.where(
        is_allowed & F.col("bits").isNotNull() & (F.col("score") >= min_score)
    ).select("row.*")


class _CodeLengthScorer:
    """Computes exact code lengths within a task, caching the result for each n-gram."""

    def __init__(self, model: LanguageModel):
        self.model = model
        num_slots = 1 << ((_MEMO_CELLS // len(model.trees)).bit_length() - 1)
        self.grams = np.zeros(num_slots, np.int64)
        self.bits = np.zeros((num_slots, len(model.trees)))

    def classify(self, chunk: pa.RecordBatch) -> pa.StructArray:
        texts = Ragged.from_binary(chunk["text"])
        bits = self._text_lengths(_longest_grams(texts, self.model.order))
        min_bits = bits.min(axis=1)
        candidate_bits = np.column_stack((bits, 8 * texts.lengths()))
        probability = np.exp2(
            -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
        )
        has_letter = pc.match_substring_regex(chunk["text"], r"\pL")
        predictions = {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(list(self.model.trees)).take(bits.argmin(1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, probability, 0.0),
            "bits": pc.if_else(has_letter, min_bits, None),
        }
        return pa.record_batch(predictions).to_struct_array()

    def _text_lengths(self, grams: Ragged) -> np.ndarray:
        totals = np.zeros((len(grams), len(self.model.trees)))
        row_indices = grams.rows()
        batch_size = max(_CELLS_PER_STEP // len(self.model.trees), 1)
        for offset in range(0, len(row_indices), batch_size):
            starts = np.flatnonzero(
                mark_run_starts(row_indices[offset : offset + batch_size])
            )
            bits = self._gram_lengths(grams.values[offset : offset + batch_size])
            totals[row_indices[offset + starts]] += np.add.reduceat(bits, starts)
        return totals

    def _gram_lengths(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slots(grams)
        bits = self.bits.take(slots, axis=0)
        cache_misses = np.flatnonzero(self.grams.take(slots) != grams)
        new_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
        new_bits = np.column_stack(
            [tree.code_lengths(new_grams) for tree in self.model.trees.values()]
        )
        bits[cache_misses] = new_bits[inverse]
        slots, first_indices = np.unique(self._slots(new_grams), return_index=True)
        self.grams[slots], self.bits[slots] = (
            new_grams[first_indices],
            new_bits[first_indices],
        )
        return bits

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return mix64(grams.view(np.uint64)).view(np.int64) & (len(self.grams) - 1)


def _suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return (length << _LENGTH_SHIFT) | (grams & ((1 << (8 * length)) - 1))


def _context(grams: np.ndarray) -> np.ndarray:
    return _suffix(grams >> 8, (grams >> _LENGTH_SHIFT) - 1)


def _longest_grams(texts: Ragged, order: int) -> Ragged:
    """Return the n-gram ending at each byte, with up to ``order`` bytes of context from the same text."""
    data = texts.values.astype(np.int64)
    grams = data | ((order + 1) << _LENGTH_SHIFT)
    for lag in range(1, order + 1):
        grams[lag:] |= data[:-lag] << (8 * lag)
    for position in range(order):
        boundary_idx = texts.offsets[:-1][texts.lengths() > position] + position
        grams[boundary_idx] = _suffix(grams[boundary_idx], position + 1)
    return Ragged(grams, texts.offsets)


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language, flushing partial counts to keep memory bounded."""
    buffers: dict[str, list] = defaultdict(list)
    num_buffered = 0
    for chunk in split_batches(batches, chunk_bytes=_TRAINING_CHUNK_BYTES):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            texts = Ragged.from_binary(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            buffers[lang].append(np.unique_counts(_longest_grams(texts, order).values))
            num_buffered += len(buffers[lang][-1].values)
        if num_buffered > _PENDING_GRAMS:
            buffers = defaultdict(
                list,
                {lang: [_merge_counts(partials)] for lang, partials in buffers.items()},
            )
            num_buffered = sum(len(grams) for [(grams, _)] in buffers.values())
            if 2 * num_buffered > _PENDING_GRAMS:
                yield from _emit_suffix_counts(buffers, order)
                buffers, num_buffered = defaultdict(list), 0
    yield from _emit_suffix_counts(buffers, order)


def _emit_suffix_counts(
    buffers: dict[str, list], order: int
) -> Iterator[pa.RecordBatch]:
    for lang, partials in buffers.items():
        longest, counts = _merge_counts(partials)
        masks = {
            length: longest >> _LENGTH_SHIFT >= length for length in range(1, order + 2)
        }
        grams, counts = _merge_counts(
            [
                (_suffix(longest[mask], length), counts[mask])
                for length, mask in masks.items()
            ]
        )
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
        )


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partials))
    sort_indices = np.argsort(grams, kind="stable")
    starts = np.flatnonzero(mark_run_starts(grams[sort_indices]))
    return grams[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _max_grams_per_language(sizes: list[int], max_nodes: int) -> int:
    """Return the per-language n-gram cap that fits ``max_nodes``, leaving languages below the cap unpruned."""
    remaining = max_nodes
    for num_unpruned, size in enumerate(sorted(sizes)):
        fair_share = remaining // (len(sizes) - num_unpruned)
        if size > fair_share:
            return fair_share
        remaining -= size
    return max_nodes


def _prune_rare_grams(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language at the lowest frequency cutoff that fits its cap.

    A suffix is at least as frequent as its n-gram, so the suffixes of retained n-grams are retained too.
    """
    max_grams = _max_grams_per_language(
        [size for _, size in counts.groupBy("lang").count().collect()], max_nodes
    )
    # Log-scale bins limit each language's frequency histogram to a few hundred rows, regardless of corpus size.
    binned = counts.withColumn("level", F.floor(F.log2("n") * _LEVELS_PER_DOUBLING))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("level"))
    )
    histogram = (
        binned.groupBy("lang", "level").count().withColumn("nodes", cumulative_count)
    )
    cutoffs = (
        histogram.where(F.col("nodes") <= max_grams)
        .groupBy("lang")
        .agg(F.min("level").alias("floor"))
    )
    return (
        binned.join(F.broadcast(cutoffs), "lang")
        .where("level >= floor")
        .select("lang", "gram", "n")
    )
