"""Mix sources to target weights by repeating and sampling whole documents.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its documents are
stratified by exact size, a bounded knapsack sets a quota per size, and a seeded ordering selects the documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.llm.arrays import find_sorted
from faultsmith.llm.ranking import rank_by_hash
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.ordering import add_global_row_number
from faultsmith.schema import DEFAULT_SEED
from faultsmith.session import create_small_dataframe
from faultsmith.sources.staging import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KNAPSACK_WORDS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a list assigned round-robin to the
    sources in code point order, nulls last. The total word budget is ``budget`` times the corpus size. Each target
    is capped at ``max_epochs`` times the size of its source, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = DEFAULT_SEED


STANDARD_MIXTURE = Mixture()


def source_targets(
    source_sizes: DataFrame, mixture: Mixture = STANDARD_MIXTURE
) -> DataFrame:
    """Add the row number ``source_no`` and the ``target`` word count to a table of ``source`` and ``source_size``.

    Sources can have high cardinality (e.g. web hosts), so only aggregates are collected to the driver. Each iteration
    redistributes the remaining budget among uncapped sources, until no further source reaches its cap.
    """
    sources = _with_weights(
        add_global_row_number(source_sizes, ["source"], "source_no")[0], mixture.weights
    )
    weight = F.col("weight")
    cap = mixture.max_epochs * F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = mixture.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(documents: DataFrame, mixture: Mixture = STANDARD_MIXTURE) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    Null and empty texts have size 0 and are copied once per full epoch of their source. Null is treated as a separate
    source. Every input row counts as a document, including duplicates and rows with a null ``doc_id``. The seed
    orders documents of equal size. Other columns are ignored, and empty input produces an empty plan.
    """
    plan = _count_copies(documents, F.col("doc_id"), mixture)
    return plan.select(
        F.col("row").alias("doc_id"), "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame, mixture: Mixture = STANDARD_MIXTURE
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies that ``plan_mix`` assigns to it."""
    plan = _count_copies(documents, F.struct("*"), mixture)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def fit_counts_to_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return per-size document quotas, bounded by ``counts``, whose total word count is closest to ``budget``.

    All but the last ``KNAPSACK_WORDS`` words are allocated proportionally, which preserves the source's size
    distribution and keeps the knapsack table small. The knapsack fills the remainder. While a closer sum may exist,
    progressively more documents of each size are released to it, so proportional allocation never loses optimality.
    """
    rng = np.random.default_rng(seed)
    allocated = np.zeros_like(counts)
    proportional_budget = max(budget - KNAPSACK_WORDS, 0)
    total_words = int(sizes @ counts)
    cumulative_words = 0
    allocated_words = 0
    for size_idx in rng.permutation(np.flatnonzero(sizes)):
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        cumulative_words += size * count
        allocated[size_idx] = min(
            max(
                round(
                    (
                        proportional_budget * cumulative_words / total_words
                        - allocated_words
                    )
                    / size
                ),
                0,
            ),
            count,
            (budget - allocated_words) // size,
        )
        allocated_words += size * int(allocated[size_idx])
    size_gcd = max(int(np.gcd.reduce(sizes)), 1)
    num_released = 0
    while True:
        fixed_counts = np.maximum(allocated - num_released, 0)
        quotas = fixed_counts + _bounded_knapsack(
            sizes, counts - fixed_counts, budget - int(sizes @ fixed_counts), rng
        )
        # Every sum is a multiple of the GCD. Swaps can be ordered so the running sum differs from the budget by at
        # most the largest size, so an optimum is reached before any sum in that range repeats.
        is_optimal = -size_gcd <= 2 * (int(sizes @ quotas) - budget) < size_gcd
        if (
            is_optimal
            or not fixed_counts.any()
            or num_released * size_gcd > 2 * sizes.max()
        ):
            return quotas
        num_released = max(2 * num_released, 1)


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-size counts whose word total is closest to ``budget``, preferring the smaller total on a tie."""
    max_sum = budget + min(budget, int(sizes.max()))
    items = [
        (size_idx, quantity)
        for size_idx in np.flatnonzero(sizes)
        for quantity in _binary_split(min(counts[size_idx], max_sum // sizes[size_idx]))
    ]
    # Store only reachable sums, since they are sparse below the budget when documents are long.
    sums = np.zeros(1, np.int64)
    backpointers = np.zeros(1, np.int32)
    for item_idx in rng.permutation(len(items)):
        if find_sorted(sums, budget)[1]:
            break
        size_idx, quantity = items[item_idx]
        candidate_sums = sums + sizes[size_idx] * quantity
        new_sums = candidate_sums[
            (candidate_sums <= max_sum) & ~find_sorted(sums, candidate_sums)[1]
        ]
        insert_idx = np.searchsorted(sums, new_sums)
        sums = np.insert(sums, insert_idx, new_sums)
        backpointers = np.insert(backpointers, insert_idx, item_idx)
    remaining_words = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while remaining_words:
        size_idx, quantity = items[backpointers[np.searchsorted(sums, remaining_words)]]
        selected_counts[size_idx] += quantity
        remaining_words -= sizes[size_idx] * quantity
    return selected_counts


def _binary_split(count: int) -> Iterator[int]:
    """Split ``count`` into powers of two plus a remainder, so that every smaller count is a subset sum."""
    part = 1
    while count > 0:
        yield min(part, count)
        count, part = count - part, 2 * part


def _count_copies(documents: DataFrame, payload: Column, mixture: Mixture) -> DataFrame:
    sized_docs = staged(
        documents.select(
            F.col("source").cast("string"),
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("draw"),
            payload.alias("row"),
        )
    )
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    target_words = "bigint(rint(target))"
    epoch_words = "greatest(source_size, 1)"
    epoch_columns = {
        "epochs": F.expr(f"{target_words} div {epoch_words}"),
        "rest": F.expr(f"{target_words} % {epoch_words}"),
    }
    # Wrapping the join key in a struct makes it null-safe, so the null source also matches its target.
    join_key = F.struct("source")
    stratum = F.struct("source_no", "size").alias("kind")
    targets = (
        source_targets(source_sizes, mixture)
        .withColumns(epoch_columns | {"name": join_key})
        .drop("source")
    )
    docs_with_targets = lookup_join(
        sized_docs.withColumn("name", join_key), targets, ["name"]
    ).select("*", stratum)

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        quotas = fit_counts_to_budget(
            sizes, counts, histogram["rest"][0].as_py(), mixture.seed
        )
        return pa.table(
            {"source_no": histogram["source_no"], "size": sizes, "quota": quotas}
        )

    # A source of W words has fewer than sqrt(2W) distinct sizes, so its histogram fits in a single task.
    histograms = (
        docs_with_targets.groupBy("source_no", "rest", "size")
        .count()
        .groupBy("source_no")
    )
    quotas = histograms.applyInArrow(
        compute_quotas, "source_no long, size long, quota long"
    ).select(stratum, "quota")
    extra_copy = (F.col("rank") < F.col("quota")).cast("long")
    return rank_by_hash(docs_with_targets, "kind", quotas).withColumn(
        "copies", F.col("epochs") + extra_copy
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            ((name,), float(weight)) for name, weight in weights.items() if weight > 0
        ]
        weights_df = create_small_dataframe(
            sources.sparkSession,
            weight_rows,
            "name struct<source: string>, weight double",
        )
        return (
            sources.join(weights_df, F.struct("source") == F.col("name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )
    weight_cycle = [max(float(weight), 0.0) for weight in weights] or [0.0]
    return sources.withColumn(
        "weight", F.lit(weight_cycle)[(F.col("source_no") - 1) % len(weight_cycle)]
    )
