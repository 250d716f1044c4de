"""Test the batch jobs, from synthetic raw logs to train and test tables."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from faultsmith.plans import class_folders
from faultsmith.plans.inspection import export_sample, inspect_dataset
from faultsmith.schema import READING_COLUMNS
from faultsmith.sources.tables import load_table
from tests.comparison import assert_same_rows, read_report, to_pandas
from tests.made_up import make_fleet_readings

READINGS = make_fleet_readings(engines=6, cycles=150)


def test_inspection_reports(spark, fleet_dir, tmp_path):
    labelled_df = load_table(spark, fleet_dir, "labelled_readings")
    inspect_dataset(labelled_df, str(tmp_path))
    labelled_pdf = to_pandas(labelled_df, "engine_id")
    assert tuple(read_report(tmp_path / "shape").iloc[0]) == labelled_pdf.shape
    assert (
        read_report(tmp_path / "classes").row_count.tolist()
        == labelled_pdf.fault_label.value_counts().tolist()
    )
    assert (
        read_report(tmp_path / "columns").missing_count.tolist()
        == labelled_pdf.isna().sum().tolist()
    )
    assert read_report(tmp_path / "preview").shape == (200, 30)


def test_export_sample_writes_single_sorted_csv(spark, shuffled_dir, tmp_path):
    sample = to_pandas(
        export_sample(load_table(spark, shuffled_dir, "telemetry"), str(tmp_path), 300),
        "row_no",
    )
    assert len(list(tmp_path.glob("*.csv"))) == 1 and len(sample) == 300
    pd.testing.assert_frame_equal(read_report(tmp_path), sample[list(READING_COLUMNS)])


@pytest.mark.parametrize("keep", [True, False], ids=["full source", "empty source"])
def test_restore_healthy_leaves_other_partitions_unchanged(
    spark, awkward_dir, tmp_path, keep
):
    def get_other_partition_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/*")
            if path.parent.name != "fault_label=0"
        }

    class_folders.write_classes(
        load_table(spark, awkward_dir, "labelled_readings"), str(tmp_path)
    )
    mtimes_before = get_other_partition_mtimes()
    source_df = load_table(spark, awkward_dir, "baseline_readings").where(F.lit(keep))
    for _ in range(2):
        class_folders.restore_healthy(source_df, str(tmp_path))
    healthy_df = class_folders.read_classes(spark, str(tmp_path)).where(
        "fault_label = 0"
    )
    assert_same_rows(healthy_df.select(*READING_COLUMNS), source_df)
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before
