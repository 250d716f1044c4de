"""Audits of the faults injected into a delivered dataset, comparing faulty readings with their healthy counterparts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.catalog import SPIKE, STANDARD_CATALOG, FaultClass
from faultsmith.functions.values import filter_complete_rows
from faultsmith.operators.fault_plans import STANDARD_SETTINGS, FaultSettings
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.labelling import is_faulty, is_healthy
from faultsmith.operators.ordering import (
    add_running_total,
    segment_by_counter,
    add_lag_column,
)
from faultsmith.operators.reshape import element_at_position
from faultsmith.operators.scores import (
    CLASS_HISTORY_KEYS,
    compute_max_cycle_scores,
    is_alarm,
)
from faultsmith.schema import FEATURES, KEYS
from faultsmith.session import checkpoint_dataframe


def join_healthy_readings(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Join each complete faulty reading to the healthy reading for the same engine and cycle.

    The result has the feature arrays ``faulty`` and ``healthy``. Both sides are first deduplicated by keeping the
    minimum array per key, so the join matches one row per class and cannot fan out.
    """
    min_features = F.min(F.array(*features))
    complete_df = filter_complete_rows(labelled, [*KEYS, *features])
    faulty_df = (
        complete_df.where(is_faulty())
        .groupBy("fault_label", *KEYS)
        .agg(min_features.alias("faulty"))
    )
    healthy_df = (
        complete_df.where(is_healthy())
        .groupBy(*KEYS)
        .agg(min_features.alias("healthy"))
    )
    return faulty_df.join(healthy_df, list(KEYS))


def _changed_cycle() -> Column:
    return F.when(F.col("faulty") != F.col("healthy"), F.col("cycle"))


def feature_changes(
    labelled: DataFrame,
    catalog: Sequence[FaultClass] = STANDARD_CATALOG,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Summarise differences from the healthy readings per class and feature, flagging non-target changes."""
    abs_delta = F.abs(F.col("value") - F.col("healthy")[F.col("position")])
    targets = [
        f"{fault.label}/{sensor}" for fault in catalog for sensor in fault.sensors
    ]
    return (
        join_healthy_readings(labelled, features)
        .select(
            "fault_label", "healthy", F.posexplode("faulty").alias("position", "value")
        )
        .select("fault_label", "position", abs_delta.alias("change"))
        .groupBy("fault_label", "position")
        .agg(
            element_at_position(features).alias("feature"),
            F.count("*").alias("pair_count"),
            F.count_if(F.col("change") > 0).alias("changed_count"),
            F.avg("change").alias("mean_change"),
            F.max("change").alias("max_change"),
        )
        .drop("position")
        .withColumn(
            "is_target", F.concat_ws("/", "fault_label", "feature").isin(targets)
        )
        .withColumn("stray", (F.col("changed_count") > 0) & ~F.col("is_target"))
    )


def changed_ranges(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the count and share of unchanged rows and the first and last changed cycle, per class and engine."""
    unchanged_count = F.count("*") - F.count("changed_cycle")
    return (
        join_healthy_readings(labelled, features)
        .select(*CLASS_HISTORY_KEYS, _changed_cycle().alias("changed_cycle"))
        .groupBy(*CLASS_HISTORY_KEYS)
        .agg(
            F.count("*").alias("pair_count"),
            unchanged_count.alias("unchanged_count"),
            (unchanged_count / F.count("*")).alias("unchanged_share"),
            F.min("changed_cycle").alias("first_changed_cycle"),
            F.max("changed_cycle").alias("last_changed_cycle"),
        )
    )


def alarm_delays(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the detection delay and the number of alarms before onset, per class and engine.

    The delay is the number of cycles from onset (the first changed reading) to the first alarm at or after it.
    """
    first_change = F.col("first_changed_cycle").alias("onset_cycle")
    onsets = checkpoint_dataframe(
        changed_ranges(labelled, features)
        .select(*CLASS_HISTORY_KEYS, first_change)
        .dropna()
    )
    alarms = compute_max_cycle_scores(labelled.where(is_faulty() & is_alarm())).drop(
        "anomaly_score"
    )

    cycle = F.col("cycle")
    onset = F.col("onset_cycle")
    alarm_cycle = F.min(F.when(cycle >= onset, cycle))
    # Union with the onsets to retain faults that never raised an alarm.
    return (
        lookup_join(alarms, onsets, CLASS_HISTORY_KEYS)
        .unionByName(onsets, allowMissingColumns=True)
        .groupBy(*CLASS_HISTORY_KEYS, "onset_cycle")
        .agg(
            alarm_cycle.alias("alarm_cycle"),
            (alarm_cycle - onset).alias("delay_cycles"),
            F.count_if(cycle < onset).alias("early_alarms"),
        )
    )


def audit_spike_runs(
    labelled: DataFrame,
    fault: FaultClass = SPIKE,
    settings: FaultSettings = STANDARD_SETTINGS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Find each run of consecutive rows changed by a spike fault, and validate its length and spacing.

    Uses gaps-and-islands grouping: the running count of unchanged rows is constant within a run and differs
    between runs. It serves as the run ID, and its increase from one run to the next is the gap between them.
    """
    (sensor,) = fault.sensors
    position = features.index(sensor)
    engine_key = ["engine_id"]
    pairs = join_healthy_readings(
        labelled.where(is_healthy() | (F.col("fault_label") == fault.label)), features
    )
    delta = F.col("faulty")[position] - F.col("healthy")[position]
    deltas = segment_by_counter(
        checkpoint_dataframe(pairs.select(*KEYS, delta.alias("rise"))),
        engine_key,
        ["cycle"],
    )

    is_unchanged = F.col("rise") == 0
    runs = checkpoint_dataframe(
        add_running_total(
            deltas,
            engine_key,
            ["cycle"],
            is_unchanged.cast("long"),
            "clean_rows",
            "all_clean_rows",
        )
        .where(~is_unchanged)
        .groupBy("engine_id", "clean_rows")
        .agg(
            F.min("cycle").alias("start_cycle"),
            F.max("cycle").alias("end_cycle"),
            F.count("*").alias("run_rows"),
            F.max("rise").alias("peak_rise"),
        )
    )
    meets_min_gap = F.coalesce(
        F.col("rows_since_last") >= settings.spike_gap, F.lit(True)
    )
    return (
        add_lag_column(
            segment_by_counter(runs, engine_key, ["clean_rows"]),
            engine_key,
            "clean_rows",
            "clean_before",
        )
        .withColumn("rows_since_last", F.col("clean_rows") - F.col("clean_before"))
        .withColumn(
            "within_rules",
            (F.col("run_rows") <= settings.spike_max_rows) & meets_min_gap,
        )
        .drop("clean_rows", "clean_before")
    )
