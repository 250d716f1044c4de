"""Queries that compare the faulty rows of a delivered dataset with the matching healthy rows."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.catalog import catalog_from_table
from faultsmith.operators import audits
from faultsmith.queries.sql_parts import IS_COMPLETE, FEATURE_LIST, format_columns
from faultsmith.schema import FEATURES
from faultsmith.sources.tables import load_table

_PAIRS_CTES = f"""
    smallest AS (
        SELECT DISTINCT ON (fault_label, engine_id, cycle) fault_label, engine_id, cycle, [{FEATURE_LIST}] AS v
        FROM labelled_readings WHERE {IS_COMPLETE} ORDER BY {FEATURE_LIST}),
    pairs AS (
        SELECT f.*, h.v AS twin FROM smallest f JOIN smallest h USING (engine_id, cycle)
        WHERE f.fault_label > 0 AND h.fault_label = 0)"""


def fault_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features each fault class changed, flagging changes outside its target sensors."""
    catalog = catalog_from_table(load_table(spark, data_dir, "fault_catalog"))
    return audits.feature_changes(
        load_table(spark, data_dir, "labelled_readings"), catalog
    )


FAULT_FOOTPRINT_SQL = f"""
    WITH {_PAIRS_CTES},
    changes AS (
        SELECT fault_label, unnest([{format_columns("'{0}'", FEATURES)}]) AS feature, abs(unnest(v) - unnest(twin)) AS change
        FROM pairs)
    SELECT fault_label, feature, count(*) AS pair_count, count(*) FILTER (change > 0) AS changed_count,
           avg(change) AS mean_change, max(change) AS max_change,
           coalesce(list_contains(string_split(fault_target, '|'), feature), false) AS is_target,
           changed_count > 0 AND NOT is_target AS stray
    FROM changes LEFT JOIN fault_catalog USING (fault_label) GROUP BY fault_label, feature, fault_target"""


def unchanged_faulty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fault's observed onset and how many of its rows equal the matching healthy row."""
    return audits.changed_ranges(load_table(spark, data_dir, "labelled_readings"))


UNCHANGED_FAULTY_ROWS_SQL = f"""
    WITH {_PAIRS_CTES}
    SELECT fault_label, engine_id, count(*) AS pair_count, count(*) FILTER (v = twin) AS unchanged_count,
           unchanged_count / pair_count AS unchanged_share, min(cycle) FILTER (v <> twin) AS first_changed_cycle,
           max(cycle) FILTER (v <> twin) AS last_changed_cycle
    FROM pairs GROUP BY fault_label, engine_id"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in cycles from the first changed reading to the first alarm, per engine and fault."""
    return audits.alarm_delays(load_table(spark, data_dir, "labelled_readings"))


DETECTION_DELAY_SQL = f"""
    WITH {_PAIRS_CTES},
    onsets AS (SELECT fault_label, engine_id, min(cycle) AS onset_cycle FROM pairs WHERE v <> twin GROUP BY ALL),
    alarms AS (
        SELECT DISTINCT fault_label, engine_id, cycle FROM labelled_readings
        WHERE isfinite(anomaly_score) AND anomaly_score > 0)
    SELECT fault_label, engine_id, onset_cycle, min(cycle) FILTER (cycle >= onset_cycle) AS alarm_cycle,
           alarm_cycle - onset_cycle AS delay_cycles, count(*) FILTER (cycle < onset_cycle) AS early_alarms
    FROM onsets LEFT JOIN alarms USING (fault_label, engine_id) GROUP BY fault_label, engine_id, onset_cycle"""


def spike_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spikes in the dataset and check their length and spacing against the injection rules."""
    return audits.audit_spike_runs(load_table(spark, data_dir, "labelled_readings"))


SPIKE_RUN_AUDIT_SQL = f"""
    WITH {_PAIRS_CTES},
    placed AS (
        SELECT engine_id, cycle, v[12] - twin[12] AS rise,
               row_number() OVER (PARTITION BY engine_id ORDER BY cycle) AS place
        FROM pairs WHERE fault_label = 4),
    altered AS (
        SELECT *, place - row_number() OVER (PARTITION BY engine_id ORDER BY cycle) AS run
        FROM placed WHERE rise <> 0)
    SELECT engine_id, min(cycle) AS start_cycle, max(cycle) AS end_cycle, count(*) AS run_rows,
           max(rise) AS peak_rise,
           min(place) - lag(max(place)) OVER (PARTITION BY engine_id ORDER BY run) - 1 AS rows_since_last,
           run_rows <= 3 AND coalesce(rows_since_last >= 10, true) AS within_rules
    FROM altered GROUP BY engine_id, run"""
