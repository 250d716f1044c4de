"""Test each fault type against worked examples and check the statistical properties of the random draws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsmith.catalog import HEALTHY, FaultClass
from faultsmith.operators import faults
from faultsmith.operators.fault_plans import FaultSettings, sample_per_engine
from faultsmith.operators.histories import index_histories
from faultsmith.operators.labelling import generate_fault_classes
from faultsmith.operators.reshape import union_by_name
from faultsmith.queries import faults as queries
from faultsmith.queries.sql_parts import HISTORIES_CTE
from faultsmith.schema import READING_COLUMNS
from faultsmith.session import checkpoint_dataframe, create_small_dataframe
from faultsmith.sources.tables import load_table
from tests.comparison import assert_same_rows, run_sql, run_sql_to_pandas, to_pandas
from tests.made_up import awkward_tables, write_tables


def make_pump_df(spark, series_by_pump: dict[str, list[float]]):
    """Build a DataFrame with a custom schema and a non-consecutive counter column."""
    rows = [
        (pump, 10**step, x)
        for pump, series in series_by_pump.items()
        for step, x in enumerate(series)
    ]
    return create_small_dataframe(spark, rows[::-1], "pump string, hour long, x double")


def make_pump_histories(spark, series_by_pump: dict[str, list[float]]):
    return index_histories(
        make_pump_df(spark, series_by_pump), ["x"], entity="pump", counter="hour"
    )


def collect_series_by_pump(histories) -> dict[str, list[float]]:
    readings_pdf = to_pandas(histories.readings(), "pump", "row_index")
    return {
        pump: series.round(9).tolist()
        for pump, series in readings_pdf.groupby("pump").x
    }


def make_fault_plans(spark, *plans):
    return create_small_dataframe(spark, plans, "pump string, onset long, rate double")


def test_drift_increases_per_row_and_is_clamped(spark):
    series_by_pump = {
        "inside": [100] * 4,
        "outside": [80, 120, 80, 120],
        "reversed": [-100, -100],
        "no plan": [1, 9],
    }
    plans_df = make_fault_plans(
        spark, ("inside", 1, 0.002), ("outside", 1, 0.002), ("reversed", 0, 0.002)
    )
    assert collect_series_by_pump(
        faults.inject_drift(
            make_pump_histories(spark, series_by_pump).join_engines(plans_df), ["x"]
        )
    ) == {
        "inside": [100, 100, 100.2, 100.4],
        "outside": [80, 110, 90, 110],
        "reversed": [-110, -110],
        "no plan": [1, 9],
    }


def test_bias_is_fraction_of_full_history_mean(spark):
    histories = make_pump_histories(spark, {"a": [10, 20, 30, 40]}).join_engines(
        make_fault_plans(spark, ("a", 2, 0.02))
    )
    assert collect_series_by_pump(faults.inject_bias(histories, ["x"])) == {
        "a": [10, 20, 30.5, 40.5]
    }


def test_noise_increases_and_is_mean_centred(spark):
    histories = make_pump_histories(
        spark, {"pair": [1, 3], "single": [7], "stuck": [0.1] * 3}
    )
    noisy = faults.inject_noise(histories, "x", F.lit(1.0))
    assert collect_series_by_pump(noisy) == {
        "pair": [0, 4],
        "single": [7],
        "stuck": [0.1] * 3,
    }


def test_spike_is_truncated_at_end_of_history(spark):
    histories = make_pump_histories(spark, {"a": [1, 3, 1, 3]})
    schema = (
        "pump string, spike_id long, start_index long, duration long, magnitude double"
    )
    candidates_df = create_small_dataframe(
        spark,
        [("a", 1, 2, 2**63 - 1, 4.0), ("a", 2, 2, 1, 9.0), ("a", 3, 4, 1, 9.0)],
        schema,
    )
    spiked = faults.inject_spikes(
        histories, faults.filter_valid_spikes(histories, candidates_df), ["x"]
    )
    assert collect_series_by_pump(spiked) == {"a": [1, 3, 5, 7]}


def test_classes_targeting_same_sensor_are_injected_independently(spark):
    catalog = [
        FaultClass(7, "bias_shift", ("x",)),
        FaultClass(8, "bias_shift", ("x",)),
        HEALTHY,
    ]
    settings = FaultSettings(bias_share=(0.5, 0.5))
    classes_df = generate_fault_classes(
        make_pump_df(spark, {"a": [10]}),
        catalog,
        settings=settings,
        entity="pump",
        counter="hour",
    )
    assert {row.fault_label: row.x for row in classes_df.collect()} == {
        0: 10,
        7: 15,
        8: 15,
    }


def test_unknown_fault_type_raises(spark):
    with pytest.raises(ValueError, match="rust"):
        generate_fault_classes(
            make_pump_df(spark, {"a": [1]}),
            [FaultClass(1, "rust", ("x",))],
            entity="pump",
            counter="hour",
        )


def test_union_aligns_columns_by_name(spark):
    union_df = union_by_name(
        create_small_dataframe(spark, [(1, 2)], "a int, b int"),
        create_small_dataframe(spark, [(4, 3)], "b int, a int"),
    )
    assert sorted(map(tuple, union_df.collect())) == [(1, 2), (3, 4)]


def test_injected_noise_is_derived_from_standard_normal_draws(spark, awkward_dir):
    noisy_pdf = to_pandas(
        queries.inject_noise_increase(spark, awkward_dir), "engine_id", "row_index"
    )
    source_pdf = run_sql_to_pandas(
        f"WITH {HISTORIES_CTE} FROM histories ORDER BY engine_id, row_index",
        awkward_dir,
    )
    unchanged_columns = source_pdf.columns.drop(["sensor_3", "n"])
    assert noisy_pdf[unchanged_columns].equals(
        source_pdf[unchanged_columns]
    ) and noisy_pdf.original_value.equals(source_pdf.sensor_3)

    engine_std = source_pdf.groupby("engine_id").sensor_3.transform("std", ddof=0)
    noise = (
        noisy_pdf.z
        * engine_std
        * (1 + 2 * source_pdf.row_index / np.maximum(source_pdf.n - 1, 1))
    )
    expected = (
        source_pdf.sensor_3
        + noise
        - noise.groupby(source_pdf.engine_id).transform("mean")
    )
    np.testing.assert_allclose(noisy_pdf.sensor_3, expected, rtol=1e-9)


def test_noise_draws_are_independent_and_normal(spark, fleet_dir):
    z = to_pandas(
        queries.inject_noise_increase(spark, fleet_dir), "engine_id", "row_index"
    ).z
    std_error = 1 / math.sqrt(len(z))
    assert (
        z.is_unique
        and abs(z.mean()) < 4 * std_error
        and abs(z.var() - 1) < 6 * std_error
    )
    assert abs(z.autocorr()) < 4 * std_error and abs(z.kurt()) < 20 * std_error


def test_fault_parameters_are_uniformly_distributed(spark, data_root):
    plans = to_pandas(
        queries.draw_fault_parameters(spark, str(data_root / "sf0.1")), "engine_id"
    )
    normalised_draws = []
    for label, (low, high) in {
        1: (0.001, 0.003),
        2: (0.01, 0.02),
        5: (0.001, 0.0025),
    }.items():
        class_plans = plans[plans.fault_label == label]
        assert class_plans.engine_id.tolist() == sorted(set(plans.engine_id))
        normalised_draws += [
            (class_plans.onset + 0.5) / class_plans.row_count,
            (class_plans.rate - low) / (high - low),
        ]
    margin = 1 / math.sqrt(len(normalised_draws[0]))
    assert all(
        draws.between(0, 1).all() and abs(draws.mean() - 0.5) < 1.2 * margin
        for draws in normalised_draws
    )
    assert (
        np.abs(np.corrcoef(normalised_draws) - np.eye(len(normalised_draws))).max()
        < 4 * margin
    )


def test_samples_exactly_five_percent_per_engine(spark):
    lengths_df = create_small_dataframe(
        spark,
        [(n, n) for n in (1, 39, 40, 100, 30_019)],
        "engine_id long, row_count long",
    )
    df = lengths_df.withColumn(
        "row_index", F.explode(F.sequence(F.lit(0), F.col("row_count") - 1))
    )
    sample = to_pandas(sample_per_engine(df, 0.05, 1, "test"), "engine_id")
    assert sample.groupby("engine_id").row_index.nunique().to_dict() == {
        1: 1,
        39: 1,
        40: 2,
        100: 5,
        30_019: 1500,
    }
    decile_counts = np.bincount(
        sample[sample.engine_id == 30_019].row_index * 10 // 30_019
    )
    assert decile_counts.min() > 110 and decile_counts.max() < 190


def test_spike_candidates_reference_existing_rows_in_order(spark, fleet_dir):
    candidates = to_pandas(
        queries.draw_spike_candidates(spark, fleet_dir), "engine_id", "row_index"
    )
    source_pdf = run_sql_to_pandas(
        f"WITH {HISTORIES_CTE} SELECT engine_id, row_index, cycle, n AS row_count FROM histories",
        fleet_dir,
    )
    assert len(
        candidates.merge(source_pdf).drop_duplicates(["engine_id", "row_index"])
    ) == len(candidates)
    assert (
        candidates.groupby("engine_id")
        .size()
        .equals((source_pdf.groupby("engine_id").size() // 20).clip(lower=1))
    )
    assert (
        candidates.candidate_no == candidates.groupby("engine_id").cumcount() + 1
    ).all()
    assert (
        set(candidates.duration) == {1, 2, 3}
        and candidates.magnitude.between(3, 5, inclusive="left").all()
    )


def test_fault_classes_match_sql_with_same_parameters(spark, awkward_dir, tmp_path):
    plans_df = queries.draw_fault_parameters(spark, awkward_dir).withColumn(
        "plan_id", F.lit(1)
    )
    spikes_df = queries.draw_spike_candidates(spark, awkward_dir)
    tables = {
        "telemetry": awkward_tables()["telemetry"],
        "fault_plans": plans_df.toArrow(),
        "spike_plans": spikes_df.withColumnsRenamed(
            {"candidate_no": "spike_id", "row_index": "start_index"}
        ).toArrow(),
    }
    sql_input_dir = write_tables(tables, tmp_path)
    classes_df = checkpoint_dataframe(
        generate_fault_classes(load_table(spark, awkward_dir, "telemetry"))
    )
    statements = {
        1: queries.INJECT_GRADUAL_DRIFT_SQL,
        2: queries.INJECT_BIAS_SHIFT_SQL,
        4: queries.INJECT_INTERMITTENT_SPIKE_SQL,
        5: queries.INJECT_COUPLED_FAULT_SQL,
    }
    for label, statement in statements.items():
        actual_df = classes_df.where(F.col("fault_label") == label).select(
            *READING_COLUMNS
        )
        assert_same_rows(
            actual_df,
            run_sql(statement, sql_input_dir).select(READING_COLUMNS),
            tolerance=1e-9,
        )
    noisy_df = queries.inject_noise_increase(spark, awkward_dir)
    assert_same_rows(
        classes_df.where("fault_label = 3").select(*READING_COLUMNS),
        noisy_df.select(*READING_COLUMNS),
    )


def freeze_halfway(history, engine_id):
    assert (history.engine_id == engine_id).all()
    history.loc[len(history) // 2 :, "sensor_14"] = history.sensor_14[len(history) // 2]
    return history, "sensor_14"
