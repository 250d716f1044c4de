"""Test that every query with a ``*_SQL`` reference statement matches that statement's result in DuckDB."""

import sys

import pytest

from faultsmith.operators import histories, joins, ordering, spacing
from faultsmith.queries import get_all_queries
from tests.comparison import assert_same_rows, run_sql
from tests.settings import session_settings

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

SEGMENTED_OR_SALTED_QUERIES = (
    "inject_gradual_drift",
    "inject_intermittent_spike",
    "apply_custom_fault",
    "noise_scale_ramp",
    "steps_since_onset",
    "engine_inventory",
    "center_by_engine",
    "select_listed_engines",
    "upsert_telemetry",
    "infer_csv_schema",
    "score_by_life_stage",
    "score_box_outliers",
    "score_auc_by_class",
    "anomaly_episodes",
    "detection_delay",
    "spike_run_audit",
    "repair_fault_dataset_job",
)

# These queries return one row per column, check or dataset, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 26,
    "trimmed_sensor_baselines": 21,
    "sensor_correlations": 276,
    "approx_feature_profile": 24,
    "fit_scaler": 24,
    "calibrate_fault_probability": 1,
    "verify_dataset_job": 4,
    "inspect_split_job": 3,
    "train_test_feature_shift": 24,
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(SQL_STATEMENTS[name], awkward_dir),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_small_fleet(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(SQL_STATEMENTS[name], data_dir),
        tolerance=1e-9,
    )


@pytest.mark.parametrize("name", SEGMENTED_OR_SALTED_QUERIES)
def test_matches_sql_on_large_table_code_paths(spark, awkward_dir, monkeypatch, name):
    """Lower the thresholds so that series are range-partitioned into 16-row segments and no table is broadcast."""
    monkeypatch.setattr(ordering, "MAX_BLOCK_ROWS", 1)
    monkeypatch.setattr(ordering, "RANGE_SEGMENT_ROWS_PER_PARTITION", 2)
    monkeypatch.setattr(histories, "STRETCH_BITS", 3)
    monkeypatch.setattr(spacing, "BLOCK_BITS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir),
            run_sql(SQL_STATEMENTS[name], awkward_dir),
            tolerance=1e-9,
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_zero_counts_and_null_statistics(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    arrow_table = result_df.toArrow()
    assert len(arrow_table) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in SQL_STATEMENTS:
        assert_same_rows(arrow_table, run_sql(SQL_STATEMENTS[name], empty_dir))
    for column, dtype in result_df.dtypes:
        if column.endswith(("_count", "_rows")) and column != "column_count":
            assert set(arrow_table[column].to_pylist()) <= {0}
        if dtype == "double" and name != "verify_dataset_job":
            assert arrow_table[column].null_count == len(arrow_table)
