"""Streaming queries that process all available feed data and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.forest import Forest
from faultsmith.models.scaler import Scaler
from faultsmith.queries.models import FIT_SCALER_SQL
from faultsmith.queries.sql_parts import (
    HAS_KEY,
    LATEST_MESSAGES_SUBQUERY,
    DISTINCT_MESSAGES_SUBQUERY,
    READING_LIST,
    RECORDED_DAY_EXPR,
    STDDEV_EXPR,
    format_columns,
    build_forest_score_ctes,
    build_min_gap_ctes,
    build_unpivot_sql,
)
from faultsmith.schema import FEATURES, READING_COLUMNS, SENSORS
from faultsmith.session import make_unique_work_path
from faultsmith.sources.tables import load_table, table_path
from faultsmith.streaming import feed
from faultsmith.streaming.alerts import raise_alerts
from faultsmith.streaming.runner import stream_feed


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, "telemetry_feed"))


def _load_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_table(load_table(spark, data_dir, "forest_nodes"))


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each reading from the feed, handling corrections and redeliveries."""
    return feed.upsert_readings(
        _read_feed_stream(spark, data_dir),
        make_unique_work_path(spark, "current-readings"),
    ).finish()


STREAM_UPSERT_READINGS_SQL = f"""
    SELECT {READING_LIST}, message_id, version_count
    FROM {LATEST_MESSAGES_SUBQUERY}
    JOIN (SELECT engine_id, cycle, count(*) AS version_count FROM {DISTINCT_MESSAGES_SUBQUERY} GROUP BY ALL) USING (engine_id, cycle)"""


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message exactly once with the stored isolation forest."""
    work_path = make_unique_work_path(spark, "scored-feed")
    return feed.score_messages(
        _read_feed_stream(spark, data_dir), _load_forest(spark, data_dir), work_path
    ).finish()


STREAM_SCORE_FEED_SQL = f"""
    WITH RECURSIVE {build_forest_score_ctes(DISTINCT_MESSAGES_SUBQUERY)}
    SELECT message_id, engine_id, cycle, anomaly_score FROM scored"""


def stream_engine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running count, mean and standard deviation per engine and sensor."""
    work_path = make_unique_work_path(spark, "engine-statistics")
    return feed.track_engine_statistics(
        _read_feed_stream(spark, data_dir), work_path
    ).finish()


STREAM_ENGINE_STATS_SQL = f"""
    SELECT engine_id, name AS sensor, count(x) AS value_count, avg(x) AS mean_value, {STDDEV_EXPR} AS std_value
    FROM {build_unpivot_sql(DISTINCT_MESSAGES_SUBQUERY, "engine_id", SENSORS)} WHERE engine_id IS NOT NULL GROUP BY engine_id, name"""


def stream_daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, late and duplicate messages per event date."""
    return feed.track_daily_quality(
        _read_feed_stream(spark, data_dir), make_unique_work_path(spark, "feed-quality")
    ).finish()


STREAM_DAILY_FEED_QUALITY_SQL = f"""
    SELECT {RECORDED_DAY_EXPR}, count(DISTINCT message_id) AS message_count,
           count(*) - message_count AS redelivered_count,
           count(DISTINCT message_id) FILTER ({format_columns("coalesce(isnan({0}::DOUBLE), true)", READING_COLUMNS, " OR ")})
               AS incomplete_count,
           count(DISTINCT message_id) FILTER (epoch_us(received_at) - epoch_us(recorded_at) > 3600000000)
               AS late_count
    FROM telemetry_feed WHERE recorded_at IS NOT NULL GROUP BY recorded_day"""


def stream_spaced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for incoming anomalous readings, throttled to one per engine in any ten cycles."""
    work_path = make_unique_work_path(spark, "alerts")
    return raise_alerts(
        _read_feed_stream(spark, data_dir), _load_forest(spark, data_dir), work_path
    ).finish()


STREAM_SPACED_ALERTS_SQL = f"""
    WITH RECURSIVE {build_forest_score_ctes(DISTINCT_MESSAGES_SUBQUERY)},
    events AS (
        SELECT engine_id, cycle AS start_index, cycle AS end_index, max(anomaly_score) AS anomaly_score
        FROM scored WHERE {HAS_KEY} AND anomaly_score > 0 GROUP BY engine_id, cycle),
    {build_min_gap_ctes("start_index")}
    SELECT engine_id, start_index AS cycle, anomaly_score, rejected AS suppressed_cycles FROM kept"""


def stream_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily feature drift in the feed against a scaler fitted on the healthy readings."""
    scaler = Scaler.fit(filter_complete_rows(load_table(spark, data_dir, "telemetry")))
    work_path = make_unique_work_path(spark, "scaler-drift")
    return feed.track_scaler_drift(
        _read_feed_stream(spark, data_dir), scaler, work_path
    ).finish()


STREAM_SCALER_DRIFT_SQL = f"""
    SELECT recorded_day, feature, count(*) AS value_count, avg((x - mean_value) / scale_value) AS mean_z,
           max(abs(x - mean_value) / scale_value) AS max_abs_z
    FROM {build_unpivot_sql(DISTINCT_MESSAGES_SUBQUERY, RECORDED_DAY_EXPR, FEATURES)} JOIN ({FIT_SCALER_SQL}) ON feature = name
    WHERE recorded_day IS NOT NULL AND x IS NOT NULL GROUP BY recorded_day, feature"""
