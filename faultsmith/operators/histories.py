"""Engine histories with the row indexes and baseline statistics needed for fault injection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions import moments
from faultsmith.functions.hashes import row_hash
from faultsmith.functions.values import filter_complete_rows, float_columns
from faultsmith.operators.ordering import (
    SEGMENT,
    all_segments_window,
    preceding_segments_window,
    segment_by_counter,
    segment_window,
)
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.session import checkpoint_dataframe

STRETCH_BITS = 13


@dataclass(frozen=True)
class Histories:
    """Complete readings, split into segments and indexed per engine.

    ``rows`` contains ``columns`` plus ``row_index``, the engine's ``row_count`` and its baseline statistics.
    ``segments`` contains one row per segment. Per-engine data is joined to the segments first,
    so the readings are shuffled only once, by segment, regardless of history length.
    """

    rows: DataFrame
    segments: DataFrame
    entity: str
    columns: tuple[str, ...]

    def mean(self, sensor: str) -> Column:
        """Return the sensor's per-engine mean before fault injection."""
        return F.col(f"_mean_{sensor}")

    def std(self, sensor: str) -> Column:
        """Return the sensor's per-engine population standard deviation before fault injection."""
        return F.col(f"_std_{sensor}")

    def lengths(self) -> DataFrame:
        """Return one row per engine with its ``row_count``."""
        return self.segments.where(F.col("_first_index") == 0).select(
            self.entity, "row_count"
        )

    def positions(self) -> DataFrame:
        """Generate every ``row_index`` with its engine, segment and ``row_count``, without scanning the readings."""
        first_index = F.col("_first_index")
        indexes = F.explode(
            F.sequence(first_index, first_index + F.col("_segment_rows") - 1)
        ).alias("row_index")
        repartitioned_df = self.segments.repartition(
            get_shuffle_partitions(self.rows.sparkSession), self.entity, SEGMENT
        )
        return repartitioned_df.select(self.entity, SEGMENT, "row_count", indexes)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def join_segments(self, segment_df: DataFrame, how: str = "left") -> Self:
        """Join a DataFrame with one or a few rows per segment, replacing existing columns of the same name."""
        join_keys = [self.entity, SEGMENT]
        value_columns = [name for name in segment_df.columns if name not in join_keys]
        return replace(
            self, rows=self.rows.drop(*value_columns).join(segment_df, join_keys, how)
        )

    def join_engines(self, engine_df: DataFrame, how: str = "left") -> Self:
        """Join a DataFrame with one or a few rows per engine."""
        return self.join_segments(
            self.segments.select(self.entity, SEGMENT).join(engine_df, self.entity), how
        )

    def join_ranges(self, ranges: DataFrame, name: str) -> Self:
        """Add a struct column ``name`` with the range covering each row, or null, without reshuffling the readings.

        ``ranges`` must have an engine key, a ``start_index`` and an exclusive ``end_index``, and must not overlap.
        Each segment gets a sorted array of its ranges and an index array mapping each row to the next range to end.
        """
        segment_start = F.col("_first_index")
        segment_ranges = F.col("_ranges")
        segment_end = segment_start + F.col("_segment_rows")
        other_columns = [
            column
            for column in ranges.columns
            if column not in (self.entity, "start_index")
        ]
        binned_ranges = ranges.select(
            self.entity,
            F.struct("start_index", *other_columns).alias("_range"),
            _stretches(F.col("start_index"), F.col("end_index")),
        )

        def repeat_range_index(current_range: Column, index: Column) -> Column:
            previous_end = F.coalesce(
                F.get(segment_ranges, index - 1)["end_index"], segment_start
            )
            return F.array_repeat(
                index,
                (F.least(current_range["end_index"], segment_end) - previous_end).cast(
                    "int"
                ),
            )

        segment_df = (
            self.segments.select(
                self.entity,
                SEGMENT,
                segment_start,
                "_segment_rows",
                _stretches(segment_start, segment_end),
            )
            .join(binned_ranges, [self.entity, "_stretch"])
            .where(
                (F.col("_range.start_index") < segment_end)
                & (F.col("_range.end_index") > segment_start)
            )
            .groupBy(self.entity, SEGMENT)
            .agg(
                *[
                    F.min(column).alias(column)
                    for column in ("_first_index", "_segment_rows")
                ],
                F.sort_array(F.collect_set("_range")).alias("_ranges"),
            )
            .withColumn(
                "_next_range",
                F.flatten(F.transform(segment_ranges, repeat_range_index)),
            )
        )
        next_range = F.get(
            segment_ranges,
            F.get("_next_range", (F.col("row_index") - segment_start).cast("int")),
        )
        # Force a sort-merge join: Spark would size a broadcast by the shuffled ranges, but the index arrays are far larger.
        joined = self.join_segments(segment_df.hint("merge"))
        return joined.with_columns(
            {name: F.when(next_range["start_index"] <= F.col("row_index"), next_range)}
        )

    def readings(self, *extra_columns: str | Column) -> DataFrame:
        """Select ``row_index`` and the reading columns, followed by ``extra_columns``."""
        return self.rows.select("row_index", *self.columns, *extra_columns)


def index_histories(
    readings: DataFrame,
    baseline_sensors: Sequence[str] = (),
    *,
    entity: str = "engine_id",
    counter: str = "cycle",
    last_column: str | None = None,
) -> Histories:
    """Index each engine's complete readings from 0, ordered by ``counter`` and then by the remaining columns.

    ``baseline_sensors`` lists the sensors that need a per-engine mean and standard deviation. Columns after
    ``last_column`` are dropped, which reduces shuffle size without affecting the order of the retained data.
    """
    columns = tuple(readings.columns)
    if last_column:
        columns = columns[: columns.index(last_column) + 1]
    order = [counter, *(name for name in columns if name not in (entity, counter))]
    # Segment before filtering out incomplete rows, so the segment size check scans only the two key columns.
    segmented_df = segment_by_counter(
        readings.dropna(subset=[entity, counter]), [entity], order
    )
    segmented_df = filter_complete_rows(segmented_df, readings.columns)

    segments = checkpoint_dataframe(
        _compute_segment_statistics(
            segmented_df, entity, list(dict.fromkeys(baseline_sensors))
        )
    )
    rows = (
        segmented_df.select(
            *columns,
            SEGMENT,
            F.row_number().over(segment_window([entity], order)).alias("_place"),
        )
        .join(segments.drop("_segment_rows"), [entity, SEGMENT])
        .withColumn("row_index", F.col("_first_index") + F.col("_place") - 1)
        .drop("_first_index", "_place")
    )
    return Histories(rows, segments, entity, columns)


def _stretches(start: Column, end: Column) -> Column:
    """Explode the row index range ``[start, end)`` into one row per fixed-size bin that it overlaps."""
    first_bin = F.shiftright(start, STRETCH_BITS)
    last_bin = F.shiftright(end - 1, STRETCH_BITS)
    return F.explode(F.sequence(first_bin, last_bin)).alias("_stretch")


def _compute_segment_statistics(
    segmented_df: DataFrame, entity: str, sensors: Sequence[str]
) -> DataFrame:
    """Compute each segment's size and first row index, plus its engine's row count and baseline statistics."""
    size = F.col("_segment_rows")
    if sensors:
        segments = _with_baselines(segmented_df, entity, sensors)
    else:
        segments = segmented_df.groupBy(entity, SEGMENT).agg(
            F.count("*").alias("_segment_rows")
        )
    first_index = F.zeroifnull(F.sum(size).over(preceding_segments_window([entity])))
    return segments.withColumns(
        {
            "_first_index": first_index,
            "row_count": F.sum(size).over(all_segments_window([entity])),
        }
    )


def _with_baselines(
    segmented_df: DataFrame, entity: str, sensors: Sequence[str]
) -> DataFrame:
    """Return each segment's size, with each sensor's mean and standard deviation over the whole history."""
    # Floating-point sums are order-dependent. Sorting by a content hash makes the injected values
    # bit-for-bit reproducible, at the cost of shuffling a few columns.
    content_hash = row_hash(
        segmented_df, list(dict.fromkeys([*float_columns(segmented_df), *sensors]))
    )
    segment_stats = (
        segmented_df.select(entity, SEGMENT, *sensors, content_hash.alias("_content"))
        .repartition(get_shuffle_partitions(segmented_df.sparkSession), entity, SEGMENT)
        .sortWithinPartitions(entity, SEGMENT, "_content")
        .select(
            entity, SEGMENT, F.posexplode(F.array(*sensors)).alias("_sensor", "_value")
        )
        .groupBy(entity, SEGMENT, "_sensor")
        .agg(
            F.count("*").alias("_size"),
            moments.mean("_value").alias("_part_mean"),
            moments.std("_value").alias("_part_std"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    window = all_segments_window([entity, "_sensor"])
    size = F.col("_size")
    min_value = F.min("_low").over(window)
    max_value = F.max("_high").over(window)
    row_count = F.sum(size).over(window)
    scale = F.col("_unit")
    is_constant = F.col("_constant")
    mean = F.sum(F.col("_part_mean") * F.col("_share")).over(window)
    scaled_std = F.col("_part_std") / scale
    mean_delta = F.col("_part_mean") / scale - F.col("_mean") / scale
    std = (
        F.sqrt(
            F.sum(
                F.col("_share") * (scaled_std * scaled_std + mean_delta * mean_delta)
            ).over(window)
        )
        * scale
    )
    baseline_columns = [
        F.expr(f"max(if(_sensor = {position}, {name}, NULL))").alias(f"{name}_{sensor}")
        for position, sensor in enumerate(sensors)
        for name in ("_mean", "_std")
    ]
    return (
        segment_stats.repartition(entity)
        .withColumns(
            {
                "_share": size / row_count,
                "_unit": moments.safe_scale_factor(min_value, max_value),
                "_constant": min_value == max_value,
            }
        )
        .withColumn("_mean", F.when(is_constant, F.col("_low")).otherwise(mean))
        .withColumn("_std", F.when(is_constant, 0.0).otherwise(std))
        .groupBy(entity, SEGMENT)
        .agg(F.max(size).alias("_segment_rows"), *baseline_columns)
    )
