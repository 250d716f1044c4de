"""Queries that generate fault plans and inject faults into healthy telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.catalog import (
    BIAS_SHIFT,
    COUPLED_FAULT,
    GRADUAL_DRIFT,
    NOISE_INCREASE,
    SPIKE,
    FaultClass,
)
from faultsmith.functions.values import filter_complete_rows
from faultsmith.operators import faults
from faultsmith.operators.custom_faults import apply_fault_rule, stuck_sensor
from faultsmith.operators.fault_plans import (
    STANDARD_SETTINGS,
    draw_plans,
    draw_spikes,
    get_latest_plans,
)
from faultsmith.operators.histories import Histories, index_histories
from faultsmith.operators.ordering import add_row_index, segment_by_counter
from faultsmith.operators.splits import count_engine_rows
from faultsmith.plans.sweep import sweep_fault_strengths
from faultsmith.queries.sql_parts import (
    HISTORIES_CTE,
    format_columns,
    build_min_gap_ctes,
)
from faultsmith.schema import DEFAULT_SEED
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.tables import load_table, table_path

_RATES_BY_LABEL = {
    GRADUAL_DRIFT.label: STANDARD_SETTINGS.drift_rate,
    BIAS_SHIFT.label: STANDARD_SETTINGS.bias_share,
    COUPLED_FAULT.label: STANDARD_SETTINGS.coupled_rate,
}

_PLANS_CTE = """plans AS (
    SELECT DISTINCT ON (engine_id, fault_label) engine_id, fault_label, onset, rate FROM fault_plans
    WHERE fault_label IN (1, 2, 5) AND onset >= 0 AND isfinite(rate) ORDER BY plan_id DESC)"""
_DRIFT_EXPR = "{0} * (1 + rate * (row_index - onset))"
_CLAMPED_DRIFT_EXPR = (
    "least(greatest(" + _DRIFT_EXPR + ", 0.9 * avg({0}) OVER w), 1.1 * avg({0}) OVER w)"
)


def _build_planned_fault_sql(label: int, sensors: list[str], fault_expr: str) -> str:
    return f"""
    WITH {HISTORIES_CTE}, {_PLANS_CTE}
    SELECT h.* EXCLUDE (n) REPLACE ({format_columns("if(row_index >= onset, " + fault_expr + ", {0}) AS {0}", sensors)})
    FROM histories h LEFT JOIN plans p ON p.engine_id = h.engine_id AND fault_label = {label}
    WINDOW w AS (PARTITION BY h.engine_id)"""


def _load_histories(
    spark: SparkSession,
    data_dir: str,
    *baseline_sensors: str,
    last_column: str | None = None,
) -> Histories:
    return index_histories(
        load_table(spark, data_dir, "telemetry"),
        baseline_sensors,
        last_column=last_column,
    )


def _load_histories_with_plans(
    spark: SparkSession,
    data_dir: str,
    fault: FaultClass,
    last_column: str | None = None,
) -> Histories:
    plans_df = get_latest_plans(load_table(spark, data_dir, "fault_plans"), fault.label)
    return _load_histories(
        spark, data_dir, *fault.sensors, last_column=last_column
    ).join_engines(plans_df)


def inject_gradual_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a clamped linear drift to sensors 2 and 7 from each engine's planned onset."""
    return faults.inject_drift(
        _load_histories_with_plans(spark, data_dir, GRADUAL_DRIFT),
        GRADUAL_DRIFT.sensors,
    ).readings()


INJECT_GRADUAL_DRIFT_SQL = _build_planned_fault_sql(
    1, ["sensor_2", "sensor_7"], _CLAMPED_DRIFT_EXPR
)


def inject_bias_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant offset to sensors 4 and 8 from each engine's planned onset."""
    return faults.inject_bias(
        _load_histories_with_plans(spark, data_dir, BIAS_SHIFT), BIAS_SHIFT.sensors
    ).readings()


INJECT_BIAS_SHIFT_SQL = _build_planned_fault_sql(
    2, ["sensor_4", "sensor_8"], "{0} + rate * avg({0}) OVER w"
)


def inject_coupled_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a shared, clamped drift to sensors 11 and 12 from each engine's planned onset."""
    return faults.inject_drift(
        _load_histories_with_plans(spark, data_dir, COUPLED_FAULT),
        COUPLED_FAULT.sensors,
    ).readings()


INJECT_COUPLED_FAULT_SQL = _build_planned_fault_sql(
    5, ["sensor_11", "sensor_12"], _CLAMPED_DRIFT_EXPR
)


def inject_noise_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add increasing zero-mean Gaussian noise to sensor 3, also returning the original value and noise sample."""
    (sensor,) = NOISE_INCREASE.sensors
    histories = _load_histories(spark, data_dir, sensor).with_columns(
        {"original_value": F.col(sensor)}
    )
    noise_sample = faults.noise_draw(histories, sensor, DEFAULT_SEED)
    return faults.inject_noise(histories, sensor, noise_sample).readings(
        "original_value", noise_sample.alias("z")
    )


def inject_intermittent_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add short spikes to sensor 9 at each engine's planned row indices, enforcing a minimum gap."""
    histories = _load_histories(spark, data_dir, *SPIKE.sensors)
    candidates_df = faults.filter_valid_spikes(
        histories, load_table(spark, data_dir, "spike_plans")
    )
    return faults.inject_spikes(histories, candidates_df, SPIKE.sensors).readings(
        "spike_id"
    )


INJECT_INTERMITTENT_SPIKE_SQL = f"""
    WITH RECURSIVE {HISTORIES_CTE},
    events AS (
        SELECT *, least(start_index + duration, n) AS end_index
        FROM spike_plans
        JOIN (SELECT engine_id, n, stddev_pop(sensor_9) AS spread FROM histories GROUP BY ALL) USING (engine_id)
        WHERE start_index BETWEEN 0 AND n - 1 AND duration >= 1 AND isfinite(magnitude)),
    {build_min_gap_ctes("start_index, spike_id")}
    SELECT h.* EXCLUDE (n) REPLACE (sensor_9 + coalesce(magnitude * spread, 0) AS sensor_9), spike_id
    FROM histories h
    LEFT JOIN kept k ON k.engine_id = h.engine_id AND row_index >= start_index AND row_index < end_index"""


def apply_custom_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fault class from a custom rule that holds sensor 14 constant from the midpoint of each history."""
    return apply_fault_rule(
        _load_histories(spark, data_dir), stuck_sensor("sensor_14"), 6, "stuck_sensor"
    )


APPLY_CUSTOM_FAULT_SQL = f"""
    WITH {HISTORIES_CTE}
    SELECT h.* EXCLUDE (n) REPLACE (source.sensor_14 AS sensor_14),
           6::BIGINT AS fault_label, 'stuck_sensor' AS fault_type, 'sensor_14' AS fault_target
    FROM histories h
    JOIN histories source ON source.engine_id = h.engine_id AND source.row_index = least(h.row_index, h.n // 2)"""


def fault_strength_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned fault's alarm rate and anomaly scores at 0.25x to 2x its planned strength."""
    table_names = ("telemetry", "fault_plans", "spike_plans", "forest_nodes")
    return sweep_fault_strengths(
        spark, *(table_path(data_dir, name) for name in table_names)
    )


def drift_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each planned drift's onset cycle, changed and clamped row counts, and maximum change."""
    sensors = GRADUAL_DRIFT.sensors
    return faults.drift_effects(
        _load_histories_with_plans(
            spark, data_dir, GRADUAL_DRIFT, last_column=sensors[-1]
        ),
        sensors,
    )


DRIFT_EFFECT_SUMMARY_SQL = f"""
    WITH {HISTORIES_CTE}, {_PLANS_CTE},
    outcomes AS (
        SELECT *, {_DRIFT_EXPR.format("x")} AS v, {_CLAMPED_DRIFT_EXPR.format("x")} AS y
        FROM (UNPIVOT histories ON sensor_2, sensor_7 INTO NAME sensor VALUE x) JOIN plans USING (engine_id)
        WHERE fault_label = 1 WINDOW w AS (PARTITION BY engine_id, sensor))
    SELECT engine_id, sensor, min(cycle) AS onset_cycle, count(*) AS affected_rows,
           count(*) FILTER (y <> x) AS changed_rows, count(*) FILTER (y > v) AS raised_rows,
           count(*) FILTER (y < v) AS capped_rows, max(abs(y - x)) AS max_change
    FROM outcomes WHERE row_index >= onset GROUP BY engine_id, sensor"""


def steps_since_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row offset from the onset of each fault planned for its engine."""
    plans_df = get_latest_plans(
        load_table(spark, data_dir, "fault_plans"), *_RATES_BY_LABEL
    )
    histories = _load_histories(spark, data_dir, last_column="cycle").join_engines(
        plans_df, "inner"
    )
    steps = faults.steps_since_onset().alias("steps_since_onset")
    return histories.rows.select(
        "engine_id", "fault_label", "row_index", "cycle", steps
    )


STEPS_SINCE_ONSET_SQL = f"""
    WITH {HISTORIES_CTE}, {_PLANS_CTE}
    SELECT engine_id, fault_label, row_index, cycle,
           if(row_index >= onset, row_index - onset, NULL) AS steps_since_onset
    FROM histories JOIN plans USING (engine_id)"""


def noise_scale_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noise scale, which increases linearly from one to three standard deviations over each history."""
    (sensor,) = NOISE_INCREASE.sensors
    histories = _load_histories(spark, data_dir, sensor, last_column="cycle")
    ramp = faults.noise_ramp()
    scale = (ramp * histories.std(sensor)).alias("noise_scale")
    return histories.rows.select(
        "engine_id", "row_index", "cycle", ramp.alias("ramp"), scale
    )


NOISE_SCALE_RAMP_SQL = f"""
    WITH {HISTORIES_CTE}
    SELECT engine_id, row_index, cycle, 1 + 2 * row_index / greatest(n - 1, 1) AS ramp,
           ramp * stddev_pop(sensor_3) OVER (PARTITION BY engine_id) AS noise_scale
    FROM histories"""


def spaced_spike_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter candidate spikes so that each starts at least ten rows after the previous accepted spike ends."""
    return faults.enforce_spike_spacing(load_table(spark, data_dir, "spike_plans"))


SPACED_SPIKE_INTERVALS_SQL = f"""
    WITH RECURSIVE events AS (
        SELECT *, start_index + duration AS end_index FROM spike_plans WHERE start_index >= 0 AND duration >= 1),
    {build_min_gap_ctes("start_index, spike_id")}
    SELECT engine_id, kept_no AS spike_no, spike_id, start_index, end_index, rejected AS rejected_after FROM kept"""


def draw_fault_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the onset and strength of each engine's drift, bias and coupled faults with a fixed seed."""
    row_counts_df = count_engine_rows(
        filter_complete_rows(load_table(spark, data_dir, "telemetry"))
    )
    return draw_plans(row_counts_df, _RATES_BY_LABEL, DEFAULT_SEED)


def draw_spike_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly five percent of each engine's rows as spike candidates, with duration and magnitude."""
    readings_df = _load_histories(spark, data_dir, last_column="cycle").readings(
        "row_count"
    )
    candidates_df = checkpoint_dataframe(
        draw_spikes(checkpoint_dataframe(readings_df), SPIKE.label, DEFAULT_SEED)
    )
    partition_by = ["engine_id"]
    order_by = ["row_index"]
    indexed_df = add_row_index(
        segment_by_counter(candidates_df, partition_by, order_by),
        partition_by,
        order_by,
        "position",
        "candidates",
    )
    candidate_no = (F.col("position") + 1).alias("candidate_no")
    return indexed_df.select(
        "engine_id",
        candidate_no,
        "row_count",
        "row_index",
        "cycle",
        "duration",
        "magnitude",
    )
