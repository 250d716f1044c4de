"""Job that sweeps fault strengths to find the level at which a forest detects each planned fault."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.catalog import (
    BIAS_SHIFT,
    COUPLED_FAULT,
    GRADUAL_DRIFT,
    HEALTHY,
    SPIKE,
    FaultClass,
)
from faultsmith.models.forest import Forest
from faultsmith.operators import faults
from faultsmith.operators.fault_plans import get_latest_plans
from faultsmith.operators.histories import Histories, index_histories
from faultsmith.operators.labelling import Variant, explode_variants
from faultsmith.operators.quantiles import compute_exact_quantiles
from faultsmith.operators.scores import ALARM_THRESHOLD, SCORE
from faultsmith.session import create_small_dataframe
from faultsmith.sources.staging import scratch_tables

log = logging.getLogger(__name__)

STRENGTHS = (0.25, 0.5, 1.0, 2.0)
PLANNED_FAULTS = (GRADUAL_DRIFT, BIAS_SHIFT, SPIKE, COUPLED_FAULT)
RESULT_SCHEMA = (
    "fault_label long, strength double, row_count long, alarm_count long, new_alarm_count long, "
    "median_score double, healthy_median double"
)


def sweep_fault_strengths(
    spark: SparkSession,
    readings_path: str,
    plans_path: str,
    spikes_path: str,
    forest_path: str,
    strengths: Sequence[float] = STRENGTHS,
) -> DataFrame:
    """Inject each planned fault, scaling its rates or magnitudes by each strength, and score it with a saved forest.

    All inputs are Parquet tables. Returns one row per fault and strength with the alarm count, the count of alarms
    not raised by the original reading, and the faulty and healthy median scores. Warns if the median does not increase.
    """
    readings, plans, spikes, nodes = map(
        spark.read.parquet, (readings_path, plans_path, spikes_path, forest_path)
    )
    keys = ["fault_label", "strength"]
    is_alarm = F.col(SCORE) > ALARM_THRESHOLD
    with scratch_tables(spark) as stage:
        scores = stage(
            _score_fault_variants(
                readings,
                plans,
                spikes,
                Forest.from_table(nodes),
                sorted(set(strengths)),
            )
        )
        counts = scores.groupBy(*keys).agg(
            F.count("*"),
            F.count_if(is_alarm),
            F.count_if(is_alarm & ~F.col("_alarmed")),
        )
        medians = compute_exact_quantiles(
            scores, keys, SCORE, {"median": 0.5}, few_groups=True
        ).select(*keys, "median")
        results = sorted(counts.join(medians, keys).collect())
    healthy_median = next(
        (row.median for row in results if row.fault_label == HEALTHY.label), None
    )
    fault_results = [row for row in results if row.fault_label != HEALTHY.label]
    for row in fault_results:
        if None in (row.median, healthy_median) or row.median <= healthy_median:
            log.warning(
                "Fault %d at strength %g does not raise the median score",
                row.fault_label,
                row.strength,
            )
    return create_small_dataframe(
        spark, [(*row, healthy_median) for row in fault_results], RESULT_SCHEMA
    )


def _score_fault_variants(
    readings: DataFrame,
    plans: DataFrame,
    spikes: DataFrame,
    forest: Forest,
    strengths: Sequence[float],
) -> DataFrame:
    """Score each reading unmodified and for every fault and strength, shuffling the readings only once."""
    histories = index_histories(
        readings, [sensor for fault in PLANNED_FAULTS for sensor in fault.sensors]
    )
    plan_map = F.map_from_entries(
        F.collect_list(F.struct("fault_label", F.struct("onset", "rate")))
    ).alias("_plans")
    engine_plans = (
        get_latest_plans(plans, *(fault.label for fault in PLANNED_FAULTS))
        .groupBy("engine_id")
        .agg(plan_map)
    )
    with_spikes = faults.assign_spikes(
        histories.join_engines(engine_plans),
        faults.filter_valid_spikes(histories, spikes),
    )
    variants = [Variant(lambda x: x, (), _marks(HEALTHY, 0))] + [
        Variant(
            partial(_inject_planned_fault, fault, strength),
            fault.sensors,
            _marks(fault, strength),
        )
        for fault in PLANNED_FAULTS
        for strength in strengths
    ]
    scored = explode_variants(with_spikes, variants, scorer=forest.variant_scores)
    return scored.select(
        "fault_label",
        "strength",
        (F.col("original_score") > ALARM_THRESHOLD).alias("_alarmed"),
        SCORE,
    )


def _marks(fault: FaultClass, strength: float) -> list[Column]:
    return [
        F.lit(fault.label).alias("fault_label"),
        F.lit(float(strength)).alias("strength"),
    ]


def _inject_planned_fault(
    fault: FaultClass, strength: float, placed: Histories
) -> Histories:
    if fault == SPIKE:
        return faults.apply_spikes(placed, fault.sensors, strength)
    plan = F.col("_plans")[fault.label]
    with_plan = placed.with_columns(
        {"onset": plan["onset"], "rate": plan["rate"] * strength}
    )
    return (faults.inject_bias if fault == BIAS_SHIFT else faults.inject_drift)(
        with_plan, fault.sensors
    )
