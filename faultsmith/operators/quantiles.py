"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. This module only collects
and sorts groups of bounded size. For larger groups it builds a histogram and shuffles only the values in bins
that contain a target rank: duplicates are aggregated into counts, which are ranked across range partitions.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.functions.values import finite_or_null
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.ordering import add_running_total, segment_by_range
from faultsmith.session import checkpoint_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BIN_PRECISION_BITS = 7
MAX_GATHERED_VALUES = 1 << 16


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Return each group's number of finite values (``value_count``) and one quantile per named probability.

    Quantiles are linearly interpolated at the zero-based rank ``probability * (value_count - 1)``. ``few_groups``
    is a performance hint and does not affect the result. ``rows`` is scanned more than once.
    """
    ranks, quantiles = {}, []
    for name, probability in probabilities.items():
        rank = probability * (F.col("value_count") - 1)
        ranks |= {f"_below_{name}": F.floor(rank), f"_above_{name}": F.ceil(rank)}
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        fraction = rank - F.floor(rank)
        quantiles.append(
            F.when(lower == upper, lower)
            .otherwise(lower * (1 - fraction) + upper * fraction)
            .alias(name)
        )
    return get_values_at_ranks(rows, keys, value_col, ranks, few_groups).select(
        *keys, "value_count", *quantiles
    )


def get_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    few_groups: bool = False,
) -> DataFrame:
    """Return each group's finite value at each zero-based rank, given as an expression over ``value_count``.

    Keys must not be null. A group with no finite values has a count of 0 and null values.
    """
    values = rows.select(*keys, finite_or_null(value_col).alias("_value"))
    if few_groups or not keys:
        return _select_ranks_by_binning(values, keys, ranks)
    values = values.where(reduce(operator.and_, map(F.isnotnull, keys)))
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups = checkpoint_dataframe(
        group_sizes.where(F.col("_rows") > MAX_GATHERED_VALUES).drop("_rows")
    )
    if large_groups.isEmpty():
        return _pick_by_sorting(values, keys, ranks)
    small_results = _pick_by_sorting(
        lookup_join(values, large_groups, keys, "left_anti"), keys, ranks
    )
    return small_results.unionByName(
        _select_ranks_by_binning(
            lookup_join(values, large_groups, keys, "left_semi"), keys, ranks
        )
    )


def _pick_by_sorting(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Select values by rank in a single shuffle, collecting each group into a sorted array."""
    # Adding zero normalises -0.0 to 0.0, matching the behaviour of grouping by value.
    collected = values.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.col("_value") + 0.0)).alias("_values")
    )
    indices = {
        name: F.when(rank < 0, 0).otherwise(rank).try_cast("int")
        for name, rank in ranks.items()
    }
    value_exprs = [
        F.get("_values", index).alias(name) for name, index in indices.items()
    ]
    return collected.withColumn("value_count", F.size("_values").cast("long")).select(
        *keys, "value_count", *value_exprs
    )


def _select_ranks_by_binning(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    ranked = _rank_values_in_target_bins(values, keys, ranks.values())
    value_exprs = [
        F.min(F.when(F.col("_at_or_below") > rank, F.col("_value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *value_exprs
    )


def _rank_all_values(
    values: DataFrame, keys: Sequence[str], total: str = "value_count"
) -> DataFrame:
    """Return one row per group and distinct value, with the cumulative count of values at or below it."""
    counts = values.groupBy(*keys, "_value").agg(F.count("_value").alias("_copies"))
    segmented = segment_by_range(counts, keys, ["_value"])
    return add_running_total(
        segmented, keys, ["_value"], F.col("_copies"), "_at_or_below", total
    )


def _rank_values_in_target_bins(
    values: DataFrame, keys: Sequence[str], ranks: Iterable[Column]
) -> DataFrame:
    """Rank values like ``_rank_all_values``, but only in bins that contain a target rank."""
    binned = values.withColumn("_bin", _round_to_bin(F.col("_value")))
    # These windows process one row per bin, and the bin precision bounds the number of bins.
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_bins = preceding.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        binned.groupBy(*keys, "_bin")
        .agg(F.count("_value").alias("_size"))
        .withColumns(
            {
                "_before": F.zeroifnull(F.sum("_size").over(preceding)),
                "value_count": F.sum("_size").over(all_bins),
            }
        )
    )
    contains_rank = [
        rank.between(F.col("_before"), F.col("_before") + F.col("_size") - 1)
        for rank in ranks
    ]
    target_bins = histogram.where(
        reduce(operator.or_, contains_rank, F.col("value_count") == 0)
    )

    candidates = lookup_join(binned, target_bins, [*keys, "_bin"])
    ranked = _rank_all_values(
        candidates, [*keys, "_before", "value_count"], total="_bin_size"
    )
    return ranked.withColumn("_at_or_below", F.col("_before") + F.col("_at_or_below"))


def _round_to_bin(value: Column) -> Column:
    """Round to ``BIN_PRECISION_BITS`` significant bits (Veltkamp splitting). Nulls map to the last bin.

    The rounding preserves order and does not require the value range to be known.
    """
    limit = 1e38
    clamped = (
        F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
        .cast("float")
        .cast("double")
    )
    scaled = clamped * (2.0 ** (53 - BIN_PRECISION_BITS) + 1)
    return scaled - (scaled - clamped)
