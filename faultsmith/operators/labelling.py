"""Generate one labelled copy of the healthy readings per fault class."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.catalog import STANDARD_CATALOG, FaultClass
from faultsmith.functions.values import filter_complete_rows
from faultsmith.operators import faults
from faultsmith.operators.custom_faults import CustomFault, apply_fault_rule
from faultsmith.operators.fault_plans import (
    STANDARD_SETTINGS,
    FaultSettings,
    draw_spikes,
    random_plan,
)
from faultsmith.operators.histories import Histories, index_histories
from faultsmith.operators.reshape import union_by_name
from faultsmith.schema import DEFAULT_SEED, FEATURES, HEALTHY_LABEL, KEYS

# Maps the variants' column overrides to an array with one score per variant; see ``Forest.variant_scores``.
Scorer = Callable[[Sequence[Mapping[str, Column]]], Column]


class Variant(NamedTuple):
    """A variant of the readings, defined by an injector, its target sensors and constant label columns."""

    inject: Callable[[Histories], Histories]
    sensors: Sequence[str]
    marks: Sequence[Column]


def is_healthy() -> Column:
    return F.col("fault_label") == HEALTHY_LABEL


def is_faulty() -> Column:
    return F.col("fault_label") > HEALTHY_LABEL


def inject_at_random(
    histories: Histories, fault: FaultClass, seed: int, settings: FaultSettings
) -> Histories:
    """Inject a fault with parameters sampled at random for each engine."""
    entity = histories.entity

    def add_random_plan(rates: tuple[float, float]) -> Histories:
        return histories.with_columns(random_plan(fault.label, rates, seed, entity))

    match fault.fault_type:
        case "healthy":
            return histories
        case "gradual_drift":
            return faults.inject_drift(
                add_random_plan(settings.drift_rate), fault.sensors, settings.drift_band
            )
        case "coupled_fault":
            return faults.inject_drift(
                add_random_plan(settings.coupled_rate),
                fault.sensors,
                settings.drift_band,
            )
        case "bias_shift":
            return faults.inject_bias(
                add_random_plan(settings.bias_share), fault.sensors
            )
        case "noise_increase":
            for sensor in fault.sensors:
                draw = faults.noise_draw(histories, sensor, seed)
                histories = faults.inject_noise(
                    histories, sensor, draw, settings.noise_growth
                )
            return histories
        case "spike":
            sampled_spikes = draw_spikes(
                histories.positions(), fault.label, seed, settings, entity
            )
            candidates = sampled_spikes.withColumns(
                {"spike_id": F.col("row_index"), "start_index": F.col("row_index")}
            )
            return faults.inject_spikes(
                histories, candidates, fault.sensors, settings.spike_gap
            )
    raise ValueError(f"no built-in fault is called {fault.fault_type!r}")


def generate_fault_classes(
    readings: DataFrame,
    catalog: Sequence[FaultClass] = STANDARD_CATALOG,
    seed: int = DEFAULT_SEED,
    settings: FaultSettings = STANDARD_SETTINGS,
    custom_faults: Sequence[CustomFault] = (),
    *,
    entity: str = "engine_id",
    counter: str = "cycle",
    scorer: Scorer | None = None,
) -> DataFrame:
    """Return each complete reading once per class, with that class's fault injected at random.

    Labels apply to the whole history, including unmodified rows. Each of ``custom_faults`` adds a class without
    affecting the others. A ``scorer`` adds ``anomaly_score`` at a much lower cost than scoring each copy separately.
    """
    baseline_sensors = [sensor for fault in catalog for sensor in fault.sensors]
    baseline_sensors += [
        sensor for fault in custom_faults for sensor in fault.baselines
    ]
    histories = index_histories(
        readings, baseline_sensors, entity=entity, counter=counter
    )
    inject = partial(inject_at_random, seed=seed, settings=settings)
    variants = [
        Variant(partial(inject, fault=fault), fault.sensors, fault.label_columns())
        for fault in catalog
    ]
    custom_dfs = [
        apply_fault_rule(histories, fault.rule, fault.label, fault.fault_type)
        for fault in custom_faults
    ]
    scores = {"anomaly_score": scorer([{}])[0]} if scorer else {}
    labelled_df = union_by_name(
        explode_variants(histories, variants, scorer=scorer),
        *[df.withColumns(scores) for df in custom_dfs],
    )
    return labelled_df.select(
        *histories.columns, *scores, "fault_label", "fault_type", "fault_target"
    )


def explode_variants(
    histories: Histories,
    variants: Sequence[Variant],
    *passthrough_columns: str,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Return one row per reading and variant, with the variant's label columns and ``passthrough_columns``.

    Variants are computed as columns on one copy of the readings, which is shuffled once and exploded at the end.
    A ``scorer`` also runs before the explode, adding each variant's ``anomaly_score`` and the reading's ``original_score``.
    """
    target_sensors = list(
        dict.fromkeys(sensor for variant in variants for sensor in variant.sensors)
    )
    histories = histories.with_columns(
        {f"_original_{sensor}": F.col(sensor) for sensor in target_sensors}
    )
    column_maps = []
    sensor_values = {sensor: F.col(sensor) for sensor in target_sensors}
    variant_index = F.col("_variant")
    for index, (inject, sensors, _) in enumerate(variants):
        # Store the faulty values in temporary columns and restore the originals for the next variant.
        column_maps.append({sensor: f"_variant_{index}_{sensor}" for sensor in sensors})
        faulty_values = {
            name: F.col(sensor) for sensor, name in column_maps[index].items()
        }
        original_values = {sensor: F.col(f"_original_{sensor}") for sensor in sensors}
        histories = inject(histories).with_columns(faulty_values | original_values)
        for sensor, name in column_maps[index].items():
            sensor_values[sensor] = F.when(
                variant_index == index, F.col(name)
            ).otherwise(sensor_values[sensor])
    rows, scores = histories.rows, []
    if scorer:
        if temp_columns := [
            name for column_map in column_maps for name in column_map.values()
        ]:
            # The generator forces evaluation here, so rows do not retain their segment's spike arrays during scoring.
            rows = rows.select(
                *histories.columns,
                *passthrough_columns,
                F.inline(F.array(F.struct(*temp_columns))),
            )
        overrides = [
            {sensor: F.col(name) for sensor, name in column_map.items()}
            for column_map in column_maps
        ]
        rows = rows.withColumn("_scores", scorer([*overrides, {}]))
        scores = [
            F.get("_scores", variant_index).alias("anomaly_score"),
            F.get("_scores", len(variants)).alias("original_score"),
        ]
    labels = F.posexplode(
        F.array(*[F.struct(*variant.marks) for variant in variants])
    ).alias("_variant", "_marks")
    shared_columns = [name for name in histories.columns if name not in target_sensors]
    sensor_columns = [value.alias(sensor) for sensor, value in sensor_values.items()]
    return rows.select("*", labels).select(
        *shared_columns, *passthrough_columns, *sensor_columns, "_marks.*", *scores
    )


def prepare_model_inputs(
    labelled_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the keys, a feature vector, and the binary and multiclass targets from complete, labelled rows."""
    valid_df = filter_complete_rows(labelled_df, [*KEYS, *features]).where(
        F.col("fault_label") >= HEALTHY_LABEL
    )
    return valid_df.select(
        *KEYS,
        F.array(*features).alias("features"),
        is_faulty().alias("is_faulty"),
        "fault_type",
    )
