"""Built-in fault injectors.

Each injector maps ``Histories`` to ``Histories``: it preserves every row and modifies only its target sensors,
which must have baseline statistics in the histories. Faults use row indexes, so skipped cycles have no effect.
Drift and bias read the ``onset`` and ``rate`` columns; ``fault_plans`` provides stored and random values for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.draws import standard_normal
from faultsmith.functions.values import clamp_to_band, is_finite, linear_ramp
from faultsmith.operators.fault_plans import STANDARD_SETTINGS
from faultsmith.operators.histories import Histories
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.ordering import SEGMENT, all_segments_window
from faultsmith.operators.spacing import (
    LAST_POSITION,
    filter_by_min_gap,
    number_events_with_min_gap,
)


def steps_since_onset() -> Column:
    """Return the number of rows since ``onset``, or null before the onset or if there is no fault plan."""
    return F.when(
        F.col("row_index") >= F.col("onset"), F.col("row_index") - F.col("onset")
    )


def _apply_from_onset(
    histories: Histories, faulty_values: dict[str, Column]
) -> Histories:
    is_active = F.col("row_index") >= F.col("onset")
    values = {
        sensor: F.when(is_active, value).otherwise(F.col(sensor))
        for sensor, value in faulty_values.items()
    }
    return histories.with_columns(values)


def _drifted_value(sensor: str) -> Column:
    return F.col(sensor) * (1 + F.col("rate") * steps_since_onset())


def inject_drift(
    histories: Histories,
    sensors: Sequence[str],
    band: tuple[float, float] = STANDARD_SETTINGS.drift_band,
) -> Histories:
    """Apply linear drift to all ``sensors`` from each engine's ``onset``, at ``rate`` times their value per row.

    The result is clamped to ``band`` times the engine's mean. The clamp applies to the value, not the drift,
    so it also affects readings that were already outside the band.
    """
    faulty_values = {
        sensor: clamp_to_band(_drifted_value(sensor), histories.mean(sensor), band)
        for sensor in sensors
    }
    return _apply_from_onset(histories, faulty_values)


def drift_effects(
    histories: Histories,
    sensors: Sequence[str],
    band: tuple[float, float] = STANDARD_SETTINGS.drift_band,
    counter: str = "cycle",
) -> DataFrame:
    """Summarise the changes ``inject_drift`` would make per engine and sensor, including clamped row counts."""
    sensor_structs = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(sensor).alias("original"),
            _drifted_value(sensor).alias("drifted"),
            clamp_to_band(_drifted_value(sensor), histories.mean(sensor), band).alias(
                "clamped"
            ),
        )
        for sensor in sensors
    ]
    original = F.col("original")
    drifted = F.col("drifted")
    clamped = F.col("clamped")
    return (
        histories.rows.where(F.col("row_index") >= F.col("onset"))
        .select(histories.entity, counter, F.inline(F.array(*sensor_structs)))
        .groupBy(histories.entity, "sensor")
        .agg(
            F.min(counter).alias("onset_cycle"),
            F.count("*").alias("affected_rows"),
            F.count_if(clamped != original).alias("changed_rows"),
            F.count_if(clamped > drifted).alias("raised_rows"),
            F.count_if(clamped < drifted).alias("capped_rows"),
            F.max(F.abs(clamped - original)).alias("max_change"),
        )
    )


def inject_bias(histories: Histories, sensors: Sequence[str]) -> Histories:
    """Shift each sensor by ``rate`` times its mean, starting at each engine's ``onset``."""
    faulty_values = {
        sensor: F.col(sensor) + F.col("rate") * histories.mean(sensor)
        for sensor in sensors
    }
    return _apply_from_onset(histories, faulty_values)


def noise_draw(histories: Histories, sensor: str, seed: int) -> Column:
    """Return a standard normal sample for each row of each history."""
    return standard_normal(seed, f"noise/{sensor}", histories.entity, "row_index")


def noise_ramp(growth: tuple[float, float] = STANDARD_SETTINGS.noise_growth) -> Column:
    """Return the noise amplitude at each row of a history, in standard deviations of the sensor."""
    return linear_ramp(F.col("row_index"), F.col("row_count"), growth)


def inject_noise(
    histories: Histories,
    sensor: str,
    draw: Column,
    growth: tuple[float, float] = STANDARD_SETTINGS.noise_growth,
) -> Histories:
    """Add noise that ramps up over the whole history, centred on zero to preserve each engine's mean.

    ``draw`` must depend only on the engine and ``row_index``. This allows the mean noise to be computed
    from the row indexes alone, without another scan of the readings.
    """
    entity = histories.entity
    noise = draw * noise_ramp(growth)
    mean_noise = F.sum("_noise").over(all_segments_window([entity])) / F.col(
        "row_count"
    )
    mean_noise_df = (
        histories.positions()
        .groupBy(entity, SEGMENT, "row_count")
        .agg(F.sum(noise).alias("_noise"))
        .select(entity, SEGMENT, mean_noise.alias("_noise"))
    )
    noisy_value = F.col(sensor) + histories.std(sensor) * (noise - F.col("_noise"))
    return histories.join_segments(mean_noise_df).with_columns({sensor: noisy_value})


def _has_valid_range() -> Column:
    return (F.col("start_index") >= 0) & (F.col("duration") >= 1)


def enforce_spike_spacing(
    proposals: DataFrame, min_gap: int = STANDARD_SETTINGS.spike_gap
) -> DataFrame:
    """Return spikes that satisfy the minimum gap, numbered per engine, with the count rejected after each."""
    end = F.coalesce(F.try_add("start_index", "duration"), F.lit(LAST_POSITION)).alias(
        "end_index"
    )
    events = proposals.where(_has_valid_range()).select(
        "engine_id", "spike_id", "start_index", end
    )
    accepted_df = number_events_with_min_gap(
        events,
        "engine_id",
        "start_index",
        "end_index",
        min_gap,
        "spike_no",
        "rejected_after",
    )
    return accepted_df.select(
        "engine_id",
        "spike_no",
        "spike_id",
        "start_index",
        "end_index",
        "rejected_after",
    )


def filter_valid_spikes(histories: Histories, proposals: DataFrame) -> DataFrame:
    """Keep spikes with an in-bounds start, positive duration and finite magnitude; add the engine's ``row_count``."""
    valid_df = proposals.where(_has_valid_range() & is_finite("magnitude"))
    joined_df = lookup_join(valid_df, histories.lengths(), [histories.entity])
    return joined_df.where(F.col("start_index") < F.col("row_count"))


def inject_spikes(
    histories: Histories,
    candidates: DataFrame,
    sensors: Sequence[str],
    min_gap: int = STANDARD_SETTINGS.spike_gap,
) -> Histories:
    """Enforce the minimum gap, then add ``magnitude`` standard deviations to the sensors during each spike.

    ``candidates`` must contain the engine key, its ``row_count``, ``spike_id``, ``start_index``, ``duration`` and
    ``magnitude``; see ``filter_valid_spikes``. Adds a ``spike_id`` column, which is null outside spikes.
    """
    return apply_spikes(assign_spikes(histories, candidates, min_gap), sensors)


def assign_spikes(
    histories: Histories,
    candidates: DataFrame,
    min_gap: int = STANDARD_SETTINGS.spike_gap,
) -> Histories:
    """Tag each row with the accepted spike that covers it, if any. First step of ``inject_spikes``."""
    end = F.least(F.try_add("start_index", "duration"), "row_count").alias("end_index")
    events = candidates.select(
        histories.entity, "spike_id", "start_index", end, "magnitude"
    )
    accepted_df = filter_by_min_gap(
        events, histories.entity, "start_index", "end_index", min_gap
    )
    return histories.join_ranges(accepted_df, "_spike").with_columns(
        {"spike_id": F.col("_spike.spike_id")}
    )


def apply_spikes(
    histories: Histories, sensors: Sequence[str], strength: float = 1.0
) -> Histories:
    """Add the assigned spikes to the sensors, scaled by ``strength``. Second step of ``inject_spikes``."""
    magnitude = F.col("_spike.magnitude") * strength
    return histories.with_columns(
        {
            sensor: F.coalesce(
                F.col(sensor) + magnitude * histories.std(sensor), F.col(sensor)
            )
            for sensor in sensors
        }
    )
