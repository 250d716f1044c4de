"""Test that results involving random draws are deterministic regardless of input order and partitioning."""

import pytest

from faultsmith.operators import ordering
from faultsmith.operators.labelling import generate_fault_classes
from faultsmith.queries import get_all_queries
from faultsmith.schema import FEATURES
from faultsmith.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.settings import session_settings

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "129",
}

# Standardised values inherit floating-point error from the scaler's sums. All other values are bitwise reproducible.
TOLERANCES = {
    "draw_fault_parameters": 0,
    "draw_spike_candidates": 0,
    "inject_noise_increase": 0,
    "assign_engine_split": 0,
    "extend_engine_split": 0,
    "dataset_fingerprint": 0,
    "score_anomalies": 0,
    "rescore_from_train_job": 0,
    "classify_faulty_rows": 0,
    "fit_isolation_forest": 1e-9,
    "operating_regimes": 1e-9,
}


@pytest.mark.parametrize("name", TOLERANCES)
def test_query_is_independent_of_input_order_and_partitioning(
    spark, awkward_dir, shuffled_dir, name
):
    query = get_all_queries()[name]
    expected = query(spark, awkward_dir).toArrow()
    assert len(expected)
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(query(spark, shuffled_dir), expected, TOLERANCES[name])


def test_fault_classes_depend_only_on_seed(spark, awkward_dir, shuffled_dir):
    expected = generate_fault_classes(
        load_table(spark, awkward_dir, "telemetry")
    ).toArrow()
    shuffled_df = load_table(spark, shuffled_dir, "telemetry")
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(generate_fault_classes(shuffled_df), expected)
    with pytest.raises(AssertionError):
        assert_same_rows(generate_fault_classes(shuffled_df, seed=43), expected)


def test_range_segmentation_applies_only_to_skewed_engine_and_is_deterministic(
    spark, awkward_dir, monkeypatch
):
    feature_exprs = [
        f"double(xxhash64(id, '{name}') % 100000) / 7 AS {name}" for name in FEATURES
    ]
    skewed_df = spark.range(ordering.MAX_BLOCK_ROWS + 1).selectExpr(
        "77L AS engine_id", "5L AS cycle", *feature_exprs
    )
    telemetry_df = load_table(spark, awkward_dir, "telemetry")
    range_segmented_engines = set()

    def segment_by_range_spy(df, *args, original=ordering.segment_by_range, **kwargs):
        range_segmented_engines.update(
            row.engine_id for row in df.select("engine_id").distinct().collect()
        )
        return original(df, *args, **kwargs)

    monkeypatch.setattr(ordering, "segment_by_range", segment_by_range_spy)
    expected = generate_fault_classes(telemetry_df.union(skewed_df)).toArrow()
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(
            generate_fault_classes(skewed_df.union(telemetry_df).repartition(5)),
            expected,
        )
    assert range_segmented_engines == {77}
