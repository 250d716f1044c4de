"""Per-engine and fleet-wide sensor baselines, and transformations of readings relative to them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faultsmith.functions import moments
from faultsmith.functions.values import clamp_to_band
from faultsmith.operators.fault_plans import STANDARD_SETTINGS
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.reshape import element_at_position, melt
from faultsmith.schema import KEYS, SENSORS
from faultsmith.session import create_small_dataframe


def _value_statistics() -> list[Column]:
    return [
        F.count("value").alias("value_count"),
        moments.mean("value").alias("mean_value"),
        moments.std("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def _aggregate_by_engine_and_sensor(
    readings: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    values = melt(readings.dropna(subset="engine_id"), ["engine_id"], sensors)
    return values.groupBy("engine_id", "position").agg(
        element_at_position(sensors).alias("sensor"), *_value_statistics()
    )


def sensor_statistics(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of the finite values per engine and sensor.

    Also supports streaming DataFrames.
    """
    return _aggregate_by_engine_and_sensor(readings, sensors).drop("position")


def _apply_with_engine_mean(
    readings: DataFrame,
    sensors: Sequence[str],
    func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``func(value, mean)`` to each sensor value and its engine's mean. Non-finite values become null."""
    ordered_means = F.sort_array(F.collect_list(F.struct("position", "mean_value")))[
        "mean_value"
    ]
    means = (
        _aggregate_by_engine_and_sensor(readings, sensors)
        .groupBy("engine_id")
        .agg(ordered_means.alias("_means"))
    )
    # Use one array expression: with one per sensor, codegen would emit a method too large for the JVM to compile.
    results = F.zip_with(
        F.array(*sensors),
        "_means",
        lambda value, mean: F.when(F.abs(value) < math.inf, func(value, mean)),
    )
    return (
        lookup_join(readings, means, ["engine_id"])
        .select(*KEYS, results.alias("_results"))
        .select(
            *KEYS,
            *[
                F.get("_results", position).alias(sensor)
                for position, sensor in enumerate(sensors)
            ]
        )
    )


def subtract_engine_means(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Subtract the per-engine sensor mean from each value. Non-finite values become null."""
    return _apply_with_engine_mean(readings, sensors, lambda value, mean: value - mean)


def clamp_to_engine_means(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    band: tuple[float, float] = STANDARD_SETTINGS.drift_band,
) -> DataFrame:
    """Clamp each value to ``band`` times the per-engine sensor mean. Non-finite values become null."""
    return _apply_with_engine_mean(
        readings, sensors, lambda value, mean: clamp_to_band(value, mean, band)
    )


def trimmed_baselines(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, n_sigma: float = 3.0
) -> DataFrame:
    """Return each sensor's mean and standard deviation after iterative sigma clipping.

    Values more than ``n_sigma`` standard deviations from the mean are permanently excluded and the statistics
    recomputed. The remaining min and max determine convergence, and later passes read only unconverged sensors.
    """
    stats_by_sensor: dict[str, list[Row]] = {sensor: [] for sensor in sensors}
    unconverged = {sensor: F.col(sensor) for sensor in sensors}
    while unconverged:
        names, values = zip(*unconverged.items())
        iteration_stats = (
            melt(readings, [], values)
            .dropna()
            .groupBy("position")
            .agg(*_value_statistics())
            .collect()
        )
        for stats in iteration_stats:
            stats_by_sensor[names[stats.position]].append(stats)
        unconverged = {
            names[stats.position]: _inlier_or_null(
                names[stats.position], stats, n_sigma
            )
            for stats in iteration_stats
            if max(
                stats.max_value - stats.mean_value, stats.mean_value - stats.min_value
            )
            > n_sigma * stats.std_value
        }
    return create_small_dataframe(
        readings.sparkSession,
        [
            (sensor, *_summarise_trimming(history))
            for sensor, history in stats_by_sensor.items()
        ],
        "sensor string, value_count long, kept_count long, rounds long, mean_value double, std_value double",
    )


def _inlier_or_null(sensor: str, stats: Row, n_sigma: float) -> Column:
    """Return the sensor value if it is within both the min/max range of ``stats`` and the sigma limit, else null."""
    value = F.col(sensor)
    within_limit = F.abs(value - stats.mean_value) <= n_sigma * stats.std_value
    return F.when(value.between(stats.min_value, stats.max_value) & within_limit, value)


def _summarise_trimming(history: Sequence[Row]) -> tuple:
    if not history:
        return 0, 0, 0, None, None
    first, last = history[0], history[-1]
    return (
        first.value_count,
        last.value_count,
        len(history) - 1,
        last.mean_value,
        last.std_value,
    )
