"""Queries that profile tables, engines and sensors."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.correlations import correlate
from faultsmith.operators import baselines, profile
from faultsmith.queries.sql_parts import (
    COMPLETE_TELEMETRY_SUBQUERY,
    FEATURE_LIST,
    NAN_AS_NULL,
    STDDEV_EXPR,
    format_columns,
    build_unpivot_sql,
    build_null_padded_sql,
)
from faultsmith.schema import FEATURES, READING_COLUMNS, SENSORS
from faultsmith.sources.tables import load_table

_FINITE_SENSORS_SUBQUERY = f"""(
    SELECT engine_id, cycle, {format_columns("if(isfinite({0}), {0}, NULL) AS {0}", SENSORS)}
    FROM telemetry WHERE engine_id IS NOT NULL)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and missing value counts of each telemetry column."""
    return profile.profile_columns(load_table(spark, data_dir, "telemetry"))


COLUMN_PROFILE_SQL = f"""
    SELECT column_name, column_no, column_type, count(*) FILTER (is_real) AS row_count,
           count(*) FILTER (NOT isnan(x)) AS present_count, row_count - present_count AS missing_count,
           count(*) FILTER (is_real AND x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
           count(*) FILTER (isinf(x)) AS infinite_count
    FROM (SELECT unnest([{format_columns("'{0}'", READING_COLUMNS)}]) AS column_name, unnest(range(1, 27)) AS column_no,
                 unnest([{format_columns("lower(typeof({0}))", READING_COLUMNS)}]) AS column_type,
                 unnest([{format_columns("{0}::DOUBLE", READING_COLUMNS)}]) AS x, is_real
          FROM {build_null_padded_sql("telemetry")})
    GROUP BY column_name, column_no, column_type"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and engines per fault class, ranked by descending frequency."""
    return profile.count_classes(load_table(spark, data_dir, "labelled_readings"))


CLASS_COUNTS_SQL = """
    SELECT fault_label, count(*) AS row_count, count(DISTINCT engine_id) AS engine_count,
           count(*) / sum(count(*)) OVER () AS row_share,
           row_number() OVER (ORDER BY count(*) DESC, fault_label) AS frequency_rank
    FROM labelled_readings WHERE fault_label IS NOT NULL GROUP BY fault_label"""


def engine_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each engine's history length and its duplicate, conflicting and missing cycles."""
    return profile.profile_engines(load_table(spark, data_dir, "telemetry"))


ENGINE_INVENTORY_SQL = f"""
    WITH cycles AS (
        SELECT engine_id, cycle, count(*) AS copies, count(DISTINCT [{FEATURE_LIST}]) AS variants,
               cycle - lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle) - 1 AS skipped
        FROM (SELECT {NAN_AS_NULL} FROM telemetry) WHERE engine_id IS NOT NULL GROUP BY engine_id, cycle)
    SELECT engine_id, sum(copies)::BIGINT AS row_count, count(cycle) AS cycle_count, min(cycle) AS first_cycle,
           max(cycle) AS last_cycle, count(cycle) FILTER (copies > 1) AS repeated_cycles,
           count(cycle) FILTER (variants > 1) AS conflicting_cycles, count(*) FILTER (skipped > 0) AS gap_count,
           coalesce(max(skipped), 0) AS longest_gap
    FROM cycles GROUP BY engine_id"""


def engine_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range per engine and sensor, as baselines for scaling faults."""
    return baselines.sensor_statistics(load_table(spark, data_dir, "telemetry"))


ENGINE_SENSOR_STATS_SQL = f"""
    SELECT engine_id, name AS sensor, count(x) AS value_count, avg(x) AS mean_value, {STDDEV_EXPR} AS std_value,
           min(x) AS min_value, max(x) AS max_value
    FROM {build_unpivot_sql("telemetry", "engine_id", SENSORS)} WHERE engine_id IS NOT NULL GROUP BY engine_id, name"""


def center_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the per-engine mean from each sensor so that engines can be compared."""
    return baselines.subtract_engine_means(load_table(spark, data_dir, "telemetry"))


CENTER_BY_ENGINE_SQL = f"""
    SELECT engine_id, cycle, {format_columns("{0} - avg({0}) OVER w AS {0}", SENSORS)}
    FROM {_FINITE_SENSORS_SUBQUERY} WINDOW w AS (PARTITION BY engine_id)"""


def clip_to_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each sensor to within ten percent of its per-engine mean."""
    return baselines.clamp_to_engine_means(load_table(spark, data_dir, "telemetry"))


_CLAMP_EXPR = "if({0} IS NULL, NULL, least(greatest({0}, 0.9 * avg({0}) OVER w), 1.1 * avg({0}) OVER w)) AS {0}"

CLIP_TO_MEAN_BAND_SQL = f"""
    SELECT engine_id, cycle, {format_columns(_CLAMP_EXPR, SENSORS)}
    FROM {_FINITE_SENSORS_SUBQUERY} WINDOW w AS (PARTITION BY engine_id)"""


def trimmed_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation, iteratively trimming outliers until convergence."""
    return baselines.trimmed_baselines(load_table(spark, data_dir, "telemetry"))


def sensor_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per fault class and sensor to show distribution shifts."""
    return profile.compute_quartiles_by_class(
        load_table(spark, data_dir, "labelled_readings")
    )


SENSOR_QUARTILES_BY_CLASS_SQL = f"""
    SELECT fault_label, name AS sensor, count(x) AS value_count, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {build_unpivot_sql("labelled_readings", "fault_label", SENSORS)}
    WHERE fault_label IS NOT NULL GROUP BY fault_label, name"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations on healthy readings to guide the design of coupled faults."""
    return correlate(filter_complete_rows(load_table(spark, data_dir, "telemetry")))


SENSOR_CORRELATIONS_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS reading, * FROM {build_null_padded_sql(COMPLETE_TELEMETRY_SUBQUERY)}),
    cells AS {build_unpivot_sql("numbered", "reading, unnest(range(24)) AS place", FEATURES)}
    SELECT a.name AS feature_a, b.name AS feature_b, count(a.x) AS row_count,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b ON a.reading = b.reading AND a.place < b.place GROUP BY a.name, b.name"""


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate anomaly score quartiles per fault type, for use when exact quartiles are too expensive."""
    return profile.estimate_score_quartiles(
        load_table(spark, data_dir, "labelled_readings")
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's distinct count, median and tail quantiles to detect constant sensors and outliers."""
    return profile.estimate_feature_profile(load_table(spark, data_dir, "telemetry"))


def approx_reporting_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of reporting engines."""
    return profile.estimate_reporting_engines(
        load_table(spark, data_dir, "telemetry_feed")
    )
