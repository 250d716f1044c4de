"""Data profiling for columns, fault classes, engines and value distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.functions.hashes import row_hash
from faultsmith.functions.values import float_columns, is_finite, quoted, utc_date
from faultsmith.operators.ordering import segment_by_counter, add_lag_column
from faultsmith.operators.quantiles import QUARTILES, compute_exact_quantiles
from faultsmith.operators.reshape import element_at_position, melt, aggregate_per_column
from faultsmith.parallelism import limit_partitions
from faultsmith.schema import FEATURES, KEYS, SENSORS
from faultsmith.session import checkpoint_dataframe

QUANTILE_ACCURACY = 10_000
SKETCH_SIZE_BITS = 14
PROFILE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def get_table_shape(profile: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count`` from the output of ``profile_columns``."""
    return profile.agg(
        F.max("row_count").alias("row_count"), F.count("*").alias("column_count")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and counts of present, null, NaN and infinite values, in one pass."""
    float_column_names = set(float_columns(rows))

    def build_counts_struct(name: str) -> Column:
        column = quoted(name)
        nan_count_sql = f"count_if(isnan({column}))"
        infinite_count_sql = f"count_if(abs({column}) = double('inf'))"
        return F.expr(
            f"named_struct('null_count', count(*) - count({column}),"
            f" 'nan_count', {nan_count_sql if name in float_column_names else '0L'},"
            f" 'infinite_count', {infinite_count_sql if name in float_column_names else '0L'})"
        )

    missing_count = F.col("counts.null_count") + F.col("counts.nan_count")
    return (
        rows.agg(
            F.count("*").alias("row_count"),
            F.array(*map(build_counts_struct, rows.columns)).alias("counts"),
        )
        .select("row_count", F.posexplode("counts").alias("position", "counts"))
        .select(
            element_at_position(rows.columns).alias("column_name"),
            (F.col("position") + 1).cast("long").alias("column_no"),
            element_at_position([dtype for _, dtype in rows.dtypes]).alias(
                "column_type"
            ),
            "row_count",
            (F.col("row_count") - missing_count).alias("present_count"),
            missing_count.alias("missing_count"),
            "counts.*",
        )
    )


def count_classes(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, engine count and row share per non-null label, ranked by descending frequency."""
    engine_counts = (
        labelled_df.dropna(subset="fault_label")
        .groupBy("fault_label", "engine_id")
        .count()
    )
    class_counts = engine_counts.groupBy("fault_label").agg(
        F.sum("count").alias("row_count"), F.count("engine_id").alias("engine_count")
    )
    # Unpartitioned windows are safe here: there is only one row per class.
    rank_window = Window.orderBy(F.desc("row_count"), "fault_label")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return class_counts.withColumns(
        {
            "row_share": F.col("row_count") / F.sum("row_count").over(total_window),
            "frequency_rank": F.row_number().over(rank_window).cast("long"),
        }
    )


def profile_engines(
    readings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarise each engine's history length, cycle range, and duplicate, conflicting and skipped cycles.

    Rows with the same cycle are compared by a 64-bit hash to avoid shuffling the feature columns.
    """
    hashed_df = readings.dropna(subset="engine_id").select(
        *KEYS, row_hash(readings, features).alias("content")
    )
    cycles = checkpoint_dataframe(
        hashed_df.groupBy(*KEYS).agg(
            F.count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
    )
    segmented_df = segment_by_counter(
        cycles.dropna(subset="cycle"), ["engine_id"], ["cycle"]
    )
    lagged_df = add_lag_column(segmented_df, ["engine_id"], "cycle", "previous")
    gap_size = F.col("cycle") - F.col("previous") - 1
    return (
        lagged_df.unionByName(cycles.where(F.isnull("cycle")), allowMissingColumns=True)
        .groupBy("engine_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("cycle").alias("cycle_count"),
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            F.count_if(F.isnotnull("cycle") & (F.col("copies") > 1)).alias(
                "repeated_cycles"
            ),
            F.count_if(F.isnotnull("cycle") & F.col("conflicting")).alias(
                "conflicting_cycles"
            ),
            F.count_if(gap_size > 0).alias("gap_count"),
            F.coalesce(F.max(gap_size), F.lit(0)).alias("longest_gap"),
        )
    )


def compute_quartiles_by_class(
    labelled_df: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the exact five-number summary of each sensor's finite values per class."""
    melted_df = melt(labelled_df.dropna(subset="fault_label"), ["fault_label"], sensors)
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    summaries = compute_exact_quantiles(
        melted_df, ["fault_label", "position"], "value", probabilities
    )
    return summaries.select(
        "fault_label",
        element_at_position(sensors).alias("sensor"),
        "value_count",
        *probabilities,
    )


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [
        estimates[position].alias(name) for position, name in enumerate(probabilities)
    ]


def estimate_score_quartiles(
    scored_df: DataFrame, group_column: str = "fault_type"
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles of finite scores per group, in one pass."""
    return (
        limit_partitions(scored_df)
        .where(F.isnotnull(group_column) & is_finite("anomaly_score"))
        .groupBy(group_column)
        .agg(
            F.count("*").alias("score_count"),
            F.min("anomaly_score").alias("min_score"),
            *_approx_quantile_columns("anomaly_score", QUARTILES),
            F.max("anomaly_score").alias("max_score"),
        )
    )


def estimate_feature_profile(
    readings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count each feature's finite values and estimate their distinct count, median and tail percentiles."""
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    profile = aggregate_per_column(
        limit_partitions(readings),
        features,
        "feature",
        F.count("value").alias("value_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, SKETCH_SIZE_BITS)).alias(
            "distinct_estimate"
        ),
        *_approx_quantile_columns("value", PROFILE_QUANTILES),
    )
    return profile.drop("position").fillna(0, ["value_count", "distinct_estimate"])


def estimate_reporting_engines(feed: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct engine counts per recording day.

    A theta sketch retains the smallest hashes of a set, so duplicates and row order do not affect its estimate.
    """
    daily_sketches = (
        limit_partitions(feed)
        .dropna(subset=["engine_id", "recorded_at"])
        .groupBy(utc_date("recorded_at").alias("recorded_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("engine_id", SKETCH_SIZE_BITS).alias("engines"),
        )
    )
    # An unpartitioned window is safe here: there is only one fixed-size sketch per calendar day.
    cumulative_window = Window.orderBy("recorded_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = F.theta_union_agg("engines", SKETCH_SIZE_BITS).over(
        cumulative_window
    )
    return daily_sketches.select(
        "recorded_day",
        "row_count",
        F.theta_sketch_estimate("engines").alias("engines_that_day"),
        F.theta_sketch_estimate(cumulative_sketch).alias("engines_so_far"),
    )
