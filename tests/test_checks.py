"""Test that each data quality check passes on a valid dataset and detects the defect it targets."""

import math

import pytest

from faultsmith.models.anomaly import AnomalyModel
from faultsmith.plans.verify import fingerprint_versions, verify_dataset
from faultsmith.schema import FEATURES, LABELLED_SCHEMA
from tests.comparison import read_report
from tests.made_up import make_dataframe, make_reading

SOURCE_READINGS = [make_reading(1, 1), make_reading(1, 2)]


def make_labelled_rows(faulty_score: float = 0.1) -> list[dict]:
    classes = [(0, "healthy", "none", -0.1), (4, "spike", "sensor_9", faulty_score)]
    columns = ("fault_label", "fault_type", "fault_target", "anomaly_score")
    return [
        row | dict(zip(columns, values))
        for values in classes
        for row in SOURCE_READINGS
    ]


def verify(spark, rows: list[dict], strict: bool) -> list[str]:
    results_df = verify_dataset(
        make_dataframe(spark, rows, LABELLED_SCHEMA),
        make_dataframe(spark, SOURCE_READINGS),
        strict,
    )
    return [row.check_name for row in results_df.collect() if not row.passed]


def test_valid_dataset_passes_all_checks(spark):
    assert verify(spark, make_labelled_rows(), strict=True) == []


def test_null_score_triggers_full_missing_value_count(spark):
    rows = make_labelled_rows()
    rows[-1].update(sensor_5=math.nan, sensor_6=None)
    model = AnomalyModel.fit(make_dataframe(spark, SOURCE_READINGS), trees=2)
    scored_df = make_dataframe(spark, rows, LABELLED_SCHEMA).withColumn(
        "anomaly_score", model.score()
    )
    result = (
        verify_dataset(
            scored_df, make_dataframe(spark, SOURCE_READINGS), scored=FEATURES
        )
        .where("check_name = 'no_missing'")
        .first()
    )
    assert (result.passed, result.value_a, result.value_b) == (False, 1, 3)


def test_equal_medians_only_warn(spark, caplog):
    assert verify(spark, make_labelled_rows(faulty_score=-0.1), strict=True) == [
        "score_separation"
    ]
    assert any(
        record.levelname == "WARNING" and "score_separation" in record.message
        for record in caplog.records
    )


def test_fingerprints_differ_if_and_only_if_rows_differ(spark, tmp_path):
    a, b = {"sensor_1": 2.0}, {"sensor_2": 2.0}
    cases = [
        ([a, b], [b, a], False),
        ([{"sensor_1": None}], [{"sensor_1": math.nan}], False),
        ([{"sensor_1": 0.0}], [{"sensor_1": -0.0}], False),
        ([a], [b], True),
        ([a], [a, a, a], True),
        ([a, a, b], [a, b, b], True),
        ([{"sensor_1": None}], [{"sensor_2": None}], True),
        ([{"cycle": None}], [{"cycle": 0}], True),
        ([a], [], True),
    ]
    versions = {
        name: [
            make_reading(engine_id, 1) | values
            for engine_id, case in enumerate(cases)
            for values in case[version_index]
        ]
        for version_index, name in enumerate(["old", "new"])
    }
    versions["new"].append(make_reading(None, 1))
    results = fingerprint_versions(
        {name: make_dataframe(spark, rows) for name, rows in versions.items()},
        str(tmp_path),
    ).collect()

    fingerprints = {(row.dataset, row.engine_id): row.fingerprint for row in results}
    assert all(row.changed == cases[row.engine_id][2] for row in results)
    assert [
        fingerprints["old", engine_id] != fingerprints.get(("new", engine_id))
        for engine_id in range(9)
    ] == [case[2] for case in cases]
    version_summary = read_report(tmp_path / "versions").set_index("dataset")
    assert version_summary.row_count.to_dict() == {
        name: len(rows) for name, rows in versions.items()
    }
    assert version_summary.fingerprint.is_unique
