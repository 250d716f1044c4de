"""Row numbers, running totals and lag values for series of any length.

A window over a whole series runs in a single task, and the data can be skewed: one engine may account for
a third of the table. Each series is therefore split into *segments*: bounded ranges of consecutive rows.
Windows run within each segment, and a second window over per-segment aggregates propagates totals across them.

Series keys must not be null. The functions read their input more than once, so pass a plain scan or a
checkpointed DataFrame.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultsmith.operators.joins import lookup_join
from faultsmith.parallelism import limit_partitions, get_shuffle_partitions
from faultsmith.session import checkpoint_dataframe

SEGMENT = "_segment"

BLOCK_BITS = 12  # a block spans 4,096 counter values
MAX_BLOCK_ROWS = 1 << 15  # a larger block indicates a stuck counter
MAX_SEGMENTS_PER_SERIES = 1 << 20  # blocks are widened above this limit
MAX_EXTRA_BITS = 6  # blocks are widened by at most 64x
RANGE_SEGMENT_ROWS_PER_PARTITION = 512


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys that put NaN after all numbers and nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def get_total_order_columns(rows: DataFrame, leading: Sequence[str]) -> list[str]:
    """Return ``leading`` followed by the other columns as tiebreakers, so that only identical rows tie."""
    return [*leading, *(name for name in rows.columns if name not in leading)]


def sort_rows(rows: DataFrame, order: Sequence[str], repeats: bool = True) -> DataFrame:
    """Sort a DataFrame globally, keeping partitions balanced even with many duplicate rows.

    Using the source partition ID as the last range key spreads duplicates across partitions. Duplicates
    compress so well that Spark would coalesce those partitions again, so the partition count is fixed
    when ``repeats`` is true.
    """
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    sort_keys = ascending(order)
    partition_args = [get_shuffle_partitions(rows.sparkSession)] if repeats else []
    return (
        tagged_df.repartitionByRange(*partition_args, *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
    )


def get_first_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order`` without a full sort."""
    return limit_partitions(rows).orderBy(*ascending(order)).limit(count)


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Sort globally and add a 1-based row number in one shuffle. Return the result and its row count."""
    sorted_df = checkpoint_dataframe(
        sort_rows(rows, order).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.count("*"), F.min("_place")).collect()
    )
    cumulative_counts = [
        0,
        *itertools.accumulate(size for _, size, _ in partition_stats),
    ]
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, min_row_id), preceding_count in zip(
        partition_stats, cumulative_counts
    ):
        offsets[partition_id] = preceding_count + 1 - min_row_id
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_partition]")
    return (
        sorted_df.select((F.col("_place") + offset).alias(name), *rows.columns),
        cumulative_counts[-1],
    )


def segment_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], repeats: bool = False
) -> DataFrame:
    """Add ``SEGMENT`` by splitting the sorted rows into ranges. Works for any ordering and distribution.

    Range bounds are sampled, so the result is checkpointed to keep them consistent across reads.
    Set ``repeats`` unless duplicate rows have already been aggregated.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # With few partitions, each needs many segments to hash evenly. With many, fewer keep the summary small.
    segment_id = F.expr(
        f"monotonically_increasing_id() div {RANGE_SEGMENT_ROWS_PER_PARTITION * num_partitions}"
    )
    segmented_df = checkpoint_dataframe(
        sort_rows(rows, [*keys, *order], repeats).withColumn(SEGMENT, segment_id)
    )
    return (
        segmented_df.repartition(num_partitions, *keys, SEGMENT)
        if repeats
        else segmented_df
    )


def segment_by_counter(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``SEGMENT`` to series whose first order column is a non-null integer counter, such as a cycle.

    Blocks of consecutive counter values form segments without shuffling the rows. One aggregation over a few
    columns finds series with too many blocks, which get wider ones, and series with a stuck or erratic counter.
    Only the latter are sorted and split by row number. In both cases a series' segments depend only on its own rows.
    """
    segmented_df = rows.withColumn(SEGMENT, F.shiftright(order[0], BLOCK_BITS))
    widening_factor = (F.max(SEGMENT) - F.min(SEGMENT) + 1) / MAX_SEGMENTS_PER_SERIES
    extra_bits = (
        F.when(F.count("*") > MAX_SEGMENTS_PER_SERIES, F.ceil(F.log2(widening_factor)))
        .otherwise(0)
        .cast("int")
    )
    is_erratic = (F.max("count") > MAX_BLOCK_ROWS) | (extra_bits > MAX_EXTRA_BITS)
    block_counts_df = segmented_df.groupBy(*keys, SEGMENT).count()
    series_stats_df = block_counts_df.groupBy(*keys).agg(
        extra_bits.alias("_extra_bits"), is_erratic.alias("_erratic")
    )
    irregular_series_df = series_stats_df.where("_erratic OR _extra_bits > 0")
    if not irregular_series_df.count():
        return segmented_df

    flagged_df = lookup_join(segmented_df, irregular_series_df, keys, "left").fillna(
        {"_erratic": False, "_extra_bits": 0}
    )
    widened_df = flagged_df.where("NOT _erratic").withColumn(
        SEGMENT, F.expr(f"shiftright({SEGMENT}, _extra_bits)")
    )
    erratic_df = segment_by_range(
        flagged_df.where("_erratic"), keys, order, repeats=True
    )
    segment_size_sql = (
        f"greatest({1 << BLOCK_BITS}, ceil(_length / {MAX_SEGMENTS_PER_SERIES}))"
    )
    resegmented_df = add_row_index(
        erratic_df, keys, order, "_number", "_length"
    ).withColumn(SEGMENT, F.expr(f"_number div {segment_size_sql}"))
    return widened_df.select(*segmented_df.columns).unionByName(
        checkpoint_dataframe(resegmented_df.select(*segmented_df.columns))
    )


def segment_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and segment, sorted by ``order``."""
    return Window.partitionBy(*keys, SEGMENT).orderBy(*ascending(order))


def preceding_segments_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the preceding segments of a series. Expects one row per segment."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def all_segments_window(keys: Sequence[str]) -> WindowSpec:
    """Return an ordered window over all segments of a series. Expects one row per segment."""
    return preceding_segments_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def add_running_total(
    segmented_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    running: str,
    total: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` through each row as ``running``, and the series sum as ``total``."""
    segment_offsets_df = (
        segmented_df.groupBy(*keys, SEGMENT)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            SEGMENT,
            F.zeroifnull(F.sum("_weight").over(preceding_segments_window(keys))).alias(
                "_carried"
            ),
            F.sum("_weight").over(all_segments_window(keys)).alias(total),
        )
    )
    cumulative_window = segment_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        segmented_df.withColumn(running, F.sum(weight).over(cumulative_window))
        .join(segment_offsets_df, [*keys, SEGMENT])
        .withColumn(running, F.col(running) + F.col("_carried"))
        .drop("_carried", SEGMENT)
    )


def add_row_index(
    segmented_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    index: str = "row_index",
    count: str = "row_count",
) -> DataFrame:
    """Add each row's 0-based index within its series, and the series' row count."""
    return add_running_total(
        segmented_df, keys, order, F.lit(1), index, count
    ).withColumn(index, F.col(index) - 1)


def add_lag_column(
    segmented_df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Order each series by ``column`` and add the previous row's value, or null for the first row."""
    boundary_values_df = (
        segmented_df.groupBy(*keys, SEGMENT)
        .agg(F.max(column).alias("_last"))
        .select(
            *keys,
            SEGMENT,
            F.max("_last").over(preceding_segments_window(keys)).alias("_carried"),
        )
    )
    return (
        segmented_df.withColumn(
            name, F.lag(column).over(segment_window(keys, [column]))
        )
        .join(boundary_values_df, [*keys, SEGMENT])
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried", SEGMENT)
    )
