"""Streaming jobs that maintain tables derived from the message feed.

Each job takes a stream of messages, a ``path`` for its table and checkpoint, and an optional trigger
``interval``. Every message is counted exactly once, even if it arrives late or is redelivered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.values import missing_count, utc_date
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.models.forest import Forest
from faultsmith.models.scaler import Scaler
from faultsmith.operators.baselines import sensor_statistics
from faultsmith.operators.messages import (
    deduplicate_messages,
    has_key,
    get_latest_versions,
)
from faultsmith.operators.reshape import element_at_position, melt
from faultsmith.schema import KEYS, READING_COLUMNS
from faultsmith.streaming.runner import StreamJob, start_upsert_stream, start

LATE_AFTER_SECONDS = 3600


def upsert_readings(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Upsert the latest version of each reading, along with its version count."""
    latest_df = get_latest_versions(
        deduplicate_messages(feed.where(has_key())), F.count("*").alias("version_count")
    )
    return start_upsert_stream(latest_df.drop("received_at"), KEYS, path, interval)


def score_messages(
    feed: DataFrame,
    model: AnomalyModel | Forest,
    path: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each message's anomaly score to a Parquet table. The score is null if any feature is not finite."""
    spark = feed.sparkSession
    table_path = f"{path}/table"
    scored_df = deduplicate_messages(feed).select(
        "message_id", *KEYS, model.score().alias("anomaly_score")
    )
    query = start(
        spark,
        scored_df.writeStream.format("parquet").option("path", table_path),
        path,
        interval,
    )
    return StreamJob(
        query, lambda: spark.read.schema(scored_df.schema).parquet(table_path)
    )


def track_engine_statistics(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain running count, mean and dispersion statistics per engine and sensor."""
    statistics = sensor_statistics(deduplicate_messages(feed)).drop(
        "min_value", "max_value"
    )
    return start_upsert_stream(statistics, ["engine_id", "sensor"], path, interval)


def track_daily_quality(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamJob:
    """Maintain counts of distinct, redelivered, incomplete and late messages per recording date."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    deliveries = feed.dropna(subset="recorded_at").select(
        "message_id",
        utc_date("recorded_at").alias("recorded_day"),
        (missing_count(feed, READING_COLUMNS) > 0).alias("incomplete"),
        (delay_micros > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
    )
    # Count the stream before and after deduplication; the difference is the number of redeliveries.
    is_distinct = F.col("distinct")
    combined_df = deduplicate_messages(deliveries).withColumn("distinct", F.lit(True))
    combined_df = combined_df.unionByName(
        deliveries.withColumn("distinct", F.lit(False))
    )
    daily_counts = combined_df.groupBy("recorded_day").agg(
        F.count_if(is_distinct).alias("message_count"),
        (F.count_if(~is_distinct) - F.count_if(is_distinct)).alias("redelivered_count"),
        F.count_if(is_distinct & F.col("incomplete")).alias("incomplete_count"),
        F.count_if(is_distinct & F.col("late")).alias("late_count"),
    )
    return start_upsert_stream(daily_counts, ["recorded_day"], path, interval)


def track_scaler_drift(
    feed: DataFrame, scaler: Scaler, path: str, interval: str | None = None
) -> StreamJob:
    """Track drift per day and feature, measured as z-scores against the fitted ``scaler`` statistics."""
    messages = deduplicate_messages(feed.dropna(subset="recorded_at"))
    feature_values = melt(
        messages, [utc_date("recorded_at").alias("recorded_day")], scaler.features
    )
    means, scales = (
        element_at_position(values).cast("double")
        for values in (scaler.means, scaler.scales)
    )
    daily_drift = (
        feature_values.withColumn("z", (F.col("value") - means) / scales)
        .dropna(subset="z")
        .groupBy("recorded_day", "position")
        .agg(
            element_at_position(scaler.features).alias("feature"),
            F.count("*").alias("value_count"),
            F.avg("z").alias("mean_z"),
            F.max(F.abs("z")).alias("max_abs_z"),
        )
    )
    return start_upsert_stream(
        daily_drift.drop("position"), ["recorded_day", "feature"], path, interval
    )
