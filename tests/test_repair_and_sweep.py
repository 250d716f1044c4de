"""Test the dataset repair invariants and compare the fault strength sweep with individual injections."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsmith import cli
from faultsmith.plans import repair
from faultsmith.plans.sweep import sweep_fault_strengths
from faultsmith.queries import faults
from faultsmith.queries.sql_parts import HISTORIES_CTE, build_forest_score_ctes
from faultsmith.sources.tables import load_table, table_path
from tests.comparison import assert_same_rows, run_sql, run_sql_to_pandas
from tests.made_up import write_tables

FAULT_INJECTION_SQL = {
    1: faults.INJECT_GRADUAL_DRIFT_SQL,
    2: faults.INJECT_BIAS_SHIFT_SQL,
    4: faults.INJECT_INTERMITTENT_SPIKE_SQL,
    5: faults.INJECT_COUPLED_FAULT_SQL,
}


def test_repair_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "COPIES_PER_LOT", 1)
    labelled_path, source_path = (
        table_path(awkward_dir, name)
        for name in ("labelled_readings", "baseline_readings")
    )
    repaired_df = repair.repair_fault_dataset(
        spark, labelled_path, source_path, f"{tmp_path}/first", str(tmp_path)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    string_columns = ("fault_type", "fault_target", "reason")
    labelled_df = load_table(spark, awkward_dir, "labelled_readings")
    assert_same_rows(
        repaired_df.drop(*string_columns).union(quarantine_df.drop(*string_columns)),
        labelled_df.drop(*string_columns),
    )
    reasons = {
        "incomplete",
        "unknown_label",
        "not_in_source",
        "no_healthy_twin",
        "changed_off_target",
        "class_missing",
    }
    assert set(quarantine_df.agg(F.collect_set("reason")).first()[0]) == {
        *reasons,
        "surplus",
    }

    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(["repair", f"{tmp_path}/first", source_path, f"{tmp_path}/second"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/second/repaired"), repaired_df)
    assert (
        not repaired_df.isEmpty()
        and spark.read.parquet(f"{tmp_path}/second/quarantine").isEmpty()
    )


def compute_anomaly_scores(readings_sql: str, data_dir: str) -> np.ndarray:
    scoring_sql = f"WITH RECURSIVE {build_forest_score_ctes(f'({readings_sql})')} FROM scored ORDER BY engine_id, row_index"
    return run_sql_to_pandas(scoring_sql, data_dir).anomaly_score.to_numpy()


def test_sweep_matches_individual_injections_with_scaled_plans(
    spark, data_root, tmp_path, caplog
):
    data_dir = str(data_root / "sf0.001")
    table_names = ("telemetry", "fault_plans", "spike_plans", "forest_nodes")
    healthy_scores = compute_anomaly_scores(
        f"WITH {HISTORIES_CTE} FROM histories", data_dir
    )
    expected = []
    for strength in (0.25, 3):
        tables = {name: run_sql(f"FROM {name}", data_dir) for name in table_names}
        for name, column in (("fault_plans", "rate"), ("spike_plans", "magnitude")):
            tables[name] = run_sql(
                f"SELECT * REPLACE ({column} * {strength} AS {column}) FROM {name}",
                data_dir,
            )
        scaled_dir = write_tables(tables, tmp_path / str(strength))
        for label, injection_sql in FAULT_INJECTION_SQL.items():
            scores = compute_anomaly_scores(injection_sql, scaled_dir)
            alarm_counts = (scores > 0).sum(), (
                (scores > 0) & (healthy_scores <= 0)
            ).sum()
            expected.append(
                (
                    label,
                    strength,
                    len(scores),
                    *alarm_counts,
                    np.median(scores),
                    np.median(healthy_scores),
                )
            )

    with caplog.at_level(logging.WARNING, "faultsmith"):
        report = sweep_fault_strengths(
            spark, *(table_path(data_dir, name) for name in table_names), [3, 0.25]
        ).collect()
    assert np.array(report) == pytest.approx(np.array(sorted(expected)), abs=1e-9)
    assert len(caplog.records) == sum(
        row.median_score <= row.healthy_median for row in report
    )
