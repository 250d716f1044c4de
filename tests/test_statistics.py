"""Tests for exact quantiles, outlier trimming and sketch-based estimates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsmith.operators import profile, quantiles
from faultsmith.operators.baselines import (
    sensor_statistics,
    subtract_engine_means,
    trimmed_baselines,
)
from faultsmith.operators.quantiles import compute_exact_quantiles
from faultsmith.operators.scores import find_box_outliers, compute_box_statistics
from faultsmith.queries import profiles as queries
from faultsmith.session import create_small_dataframe
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql_to_pandas, to_pandas


@pytest.mark.parametrize("few_groups", [False, True])
@pytest.mark.parametrize(
    "value",
    [
        "if(id % 5 = 0, 0.25, sin(id))",
        "1e9 + sin(id) / 1000",
        "sign(sin(id)) * pow(10, 307 * sin(7 * id))",
        "(id - 20000) / 2",
    ],
    ids=["many ties", "all in one bin", "all magnitudes", "on the edges of bins"],
)
def test_exact_quantiles_with_skewed_group_sizes(spark, value, few_groups):
    df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 0, floor(sqrt(id))) AS key", f"{value} AS value"
    )
    probabilities = {
        "low": 0.0,
        "tenth": 0.1,
        "middle": 0.5,
        "most": 0.999,
        "high": 1.0,
    }
    result = to_pandas(
        compute_exact_quantiles(df, ["key"], "value", probabilities, few_groups), "key"
    )
    expected = (
        to_pandas(df, "key")
        .groupby("key")
        .value.quantile(list(probabilities.values()))
        .unstack()
    )
    np.testing.assert_allclose(
        result[list(probabilities)], expected, rtol=1e-14, atol=1e-15
    )


def test_box_plot_whiskers_are_never_inside_iqr(spark):
    scores = create_small_dataframe(
        spark,
        [("a", value) for value in (1, 2, 3, 10)],
        "fault_type string, anomaly_score double",
    )
    assert compute_box_statistics(scores).collect() == [
        ("a", 4, 4, 1, 1.75, 2.5, 4.75, 4.75, 1)
    ]
    assert find_box_outliers(scores).collect() == [("a", 10, "high", 9.25)]


def test_constant_sensor_has_exactly_zero_variance(spark):
    constant_df = spark.range(1000, numPartitions=7).selectExpr(
        "1L AS engine_id", "id AS cycle", "0.1D AS x"
    )
    assert sensor_statistics(constant_df, ["x"]).select(
        "mean_value", "std_value"
    ).collect() == [(0.1, 0.0)]
    assert subtract_engine_means(constant_df, ["x"]).select(
        "x"
    ).distinct().collect() == [(0.0,)]


def test_trimming_iterates_until_convergence(spark):
    rng = np.random.default_rng(5)
    columns = {
        "layered": np.concatenate([rng.normal(size=188), 30.0 ** np.arange(1, 13)]),
        "heavy_tails": rng.standard_cauchy(200),
        "stuck": np.array([0.1] * 199 + [5.0]),
        "even": np.linspace(0, 1, 200),
    }
    df = create_small_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    for sensor, count, *stats in trimmed_baselines(df, list(columns)).collect():
        assert count == 200 and stats == pytest.approx(
            brute_force.compute_trimmed_stats(columns[sensor])
        )


def test_trimming_uses_finite_values_per_sensor(spark, awkward_dir):
    source = run_sql_to_pandas("FROM telemetry", awkward_dir)
    for sensor, count, *stats in queries.trimmed_sensor_baselines(
        spark, awkward_dir
    ).collect():
        values = source[sensor][np.isfinite(source[sensor])].to_numpy()
        assert count == len(values) and stats == pytest.approx(
            brute_force.compute_trimmed_stats(values)
        )


def assert_rank_is_close(values, estimate: float, probability: float):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_feature_profile_is_within_tolerance(spark, data_dir):
    source = run_sql_to_pandas("FROM telemetry", data_dir)
    for row in queries.approx_feature_profile(spark, data_dir).collect():
        values = source[row.feature][np.isfinite(source[row.feature])]
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        for name, probability in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            assert_rank_is_close(values, row[name], probability)


def test_approx_score_quartiles_are_within_tolerance(spark, data_dir):
    source = run_sql_to_pandas(
        "FROM labelled_readings WHERE isfinite(anomaly_score)", data_dir
    )
    rows = queries.approx_score_quartiles(spark, data_dir).collect()
    assert len(rows) == source.fault_type.nunique()
    for row in rows:
        scores = source.anomaly_score[source.fault_type == row.fault_type]
        assert (row.score_count, row.min_score, row.max_score) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for name, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_rank_is_close(scores, row[name], probability)


def test_approx_engine_counts_are_within_tolerance_and_ignore_duplicates(spark):
    """Each of three days has 100,000 engines, with a 50% overlap between consecutive days."""
    feed = spark.range(300_000).selectExpr(
        "id - 50000 * (id div 100000) AS engine_id",
        "timestamp_seconds(86400 * (id div 100000) - 1) AS recorded_at",
    )
    estimates = profile.estimate_reporting_engines(feed)
    daily_counts = to_pandas(estimates, "recorded_day")
    assert [str(day) for day in daily_counts.recorded_day] == [
        "1969-12-31",
        "1970-01-01",
        "1970-01-02",
    ]
    assert daily_counts.engines_that_day.tolist() == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert daily_counts.engines_so_far.tolist() == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )

    duplicated_feed = feed.union(feed.where(F.col("engine_id") % 3 == 0)).repartition(5)
    assert_same_rows(
        profile.estimate_reporting_engines(duplicated_feed).drop("row_count"),
        estimates.drop("row_count"),
    )


def test_only_groups_within_size_limit_use_sort_based_quantiles(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS key", "if(id % 50 = 1, NULL, sin(id)) AS value"
    )
    probabilities = {"low": 0.0, "middle": 0.5, "high": 1.0}
    sorted_row_counts = []

    def spy_pick_by_sorting(values, *args, original=quantiles._pick_by_sorting):
        sorted_row_counts.append(values.count())
        return original(values, *args)

    monkeypatch.setattr(quantiles, "MAX_GATHERED_VALUES", 100)
    monkeypatch.setattr(quantiles, "_pick_by_sorting", spy_pick_by_sorting)
    assert_same_rows(
        *(
            compute_exact_quantiles(df, ["key"], "value", probabilities, few_groups)
            for few_groups in (False, True)
        )
    )
    assert sorted_row_counts == [1000]
