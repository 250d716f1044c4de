import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsmith.functions.values import filter_complete_rows
from faultsmith.models import forest, forest_fit
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.models.correlations import correlate
from faultsmith.models.forest_fit import fit_forest
from faultsmith.models.scaler import Scaler
from faultsmith.models.tuning import search_forest_sizes
from faultsmith.operators.histories import index_histories
from faultsmith.operators.labelling import generate_fault_classes
from faultsmith.plans import modelling
from faultsmith.queries import models as queries
from faultsmith.schema import FEATURES, KEYS, LABELLED_SCHEMA
from faultsmith.session import create_small_dataframe
from faultsmith.sources.tables import load_table
from tests import brute_force
from tests.comparison import assert_same_rows, to_pandas
from tests.made_up import make_fleet_readings, make_dataframe, make_reading


@pytest.fixture(scope="module")
def healthy(spark, data_root):
    return filter_complete_rows(
        load_table(spark, str(data_root / "sf0.001"), "telemetry")
    )


@pytest.fixture(scope="module")
def model(healthy):
    return AnomalyModel.fit(healthy)


def test_scaler_centres_constant_feature_without_scaling(spark):
    scaler = Scaler.fit(
        create_small_dataframe(
            spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a double, b double"
        ),
        ["a", "b"],
    )
    scaled = scaler.transform(
        create_small_dataframe(
            spark, [(3, 2.1), (math.nan, math.inf)], "a double, b double"
        )
    ).collect()
    assert scaled[0] == pytest.approx((1.224745, 2.0)) and scaled[1] == (None, None)


def test_average_path_lengths():
    lengths = forest.average_path_length(np.array([0, 1, 2, 3, 4, 256]))
    assert lengths == pytest.approx([0, 0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6)


@pytest.mark.parametrize("seed", [0, 42])
def test_first_split_isolates_single_outlier(spark, seed):
    df = create_small_dataframe(spark, [(0,), (0,), (0,), (10,)], "x double")
    scores = df.select(
        AnomalyModel.fit(df, ["x"], trees=7, seed=seed).score()
    ).collect()
    assert [score for (score,) in scores] == pytest.approx(
        [-0.062340] * 3 + [0.187744], abs=1e-6
    )


def test_single_row_produces_empty_forest_and_null_scores(spark):
    df = create_small_dataframe(spark, [(1,)], "x double")
    model = AnomalyModel.fit(df, ["x"])
    assert len(model.forest.nodes) == 0 and df.select(model.score()).first()[0] is None


def test_trees_are_well_formed(spark, fleet_dir):
    nodes = to_pandas(
        queries.fit_isolation_forest(spark, fleet_dir), "tree_id", "node_no"
    )
    sizes = nodes.set_index(["tree_id", "node_no"]).sample_rows.to_dict()
    splits = nodes.dropna()
    assert [sizes[tree, 1] for tree in range(1, 101)] == [256] * 100
    assert (
        len(sizes) == len(nodes) == 100 + 2 * len(splits)
        and nodes.sample_rows.min() == 1
    )
    assert (
        nodes.depth == np.floor(np.log2(nodes.node_no))
    ).all() and splits.depth.max() == 7
    for tree, node, size in splits[["tree_id", "node_no", "sample_rows"]].itertuples(
        index=False
    ):
        assert sizes[tree, 2 * node] + sizes[tree, 2 * node + 1] == size
    assert set(splits.feature) == set(FEATURES) - {"sensor_16"}


def test_duplicate_rows_are_sampled_proportionally(spark):
    """30% of the rows are duplicates of one extreme value, so each root split isolates exactly those rows."""
    df = spark.range(200_000).selectExpr("if(id % 10 < 3, -1e15, double(id)) AS x")
    nodes = to_pandas(fit_forest(df, Scaler.fit(df, ["x"])), "tree_id")
    duplicate_counts = nodes[nodes.node_no == 2].sample_rows
    assert duplicate_counts.mean() == pytest.approx(0.3 * 256, abs=3)
    assert duplicate_counts.std() == pytest.approx(math.sqrt(256 * 0.3 * 0.7), rel=0.3)


def test_trees_sample_from_full_table_regardless_of_partitioning(spark):
    def collect_samples(num_partitions: int) -> set[tuple]:
        keyed_df = spark.range(1_200_000, numPartitions=num_partitions).selectExpr(
            "xxhash64(id) AS _key"
        )
        return set(
            forest_fit._sample_rows_per_tree(
                keyed_df, 1_200_000, trees=100, sample_size=256, seed=42
            ).collect()
        )

    samples = collect_samples(3)
    assert len(samples) == 25_600 and len({key for _, key in samples}) == pytest.approx(
        25_330, abs=80
    )
    assert collect_samples(8) == samples


def test_extreme_reading_does_not_overflow_statistics(spark):
    readings = make_fleet_readings(engines=1, cycles=50)
    readings[7]["sensor_3"] = 1e160
    df = make_dataframe(spark, readings)
    rescaled = np.array(
        [(row["sensor_3"] / 1e160, row["sensor_4"]) for row in readings]
    )
    model = AnomalyModel.fit(df, trees=10)
    histories = index_histories(df, ["sensor_3"])
    expected_std = pytest.approx(rescaled[:, 0].std() * 1e160)
    assert model.scaler.scales[FEATURES.index("sensor_3")] == expected_std
    assert histories.rows.select(histories.std("sensor_3")).first()[0] == expected_std
    assert all(-0.5 < score <= 0.5 for (score,) in df.select(model.score()).collect())
    assert correlate(df, ["sensor_3", "sensor_4"]).first().correlation == pytest.approx(
        np.corrcoef(rescaled.T)[0, 1]
    )


def test_tuning_fits_on_healthy_train_rows_and_evaluates_on_test_rows(
    spark, monkeypatch
):
    rows = [
        make_reading(marker // 10, 1, fault_label=marker % 10, sensor_1=marker)
        for marker in (10, 13, 20, 23)
    ]
    split_df = create_small_dataframe(
        spark, [(1, "train"), (2, "test")], "engine_id long, list_name string"
    )
    monkeypatch.setattr(modelling, "search_forest_sizes", lambda *dfs, seed: dfs)
    train_df, test_df = modelling.tune_forest(
        make_dataframe(spark, rows, LABELLED_SCHEMA), split_df
    )
    assert [
        sorted(row.sensor_1 for row in df.collect()) for df in (train_df, test_df)
    ] == [[10], [20, 23]]


def test_scores_match_brute_force_tree_traversal(healthy, model):
    scored_pdf = to_pandas(healthy.withColumn("score", model.score()), *KEYS)[::100]
    points = (
        scored_pdf[list(FEATURES)].to_numpy() - model.scaler.means
    ) / model.scaler.scales
    nodes = model.forest.nodes.to_pandas()
    assert scored_pdf.score.tolist() == pytest.approx(
        [brute_force.walk_forest(nodes, point, 256) for point in points]
    )


def test_scores_approximate_larger_reference_forest(healthy, model):
    scored_pdf = to_pandas(healthy.withColumn("score", model.score()), *KEYS)
    errors = np.abs(
        scored_pdf.score
        - brute_force.compute_isolation_scores(
            scored_pdf[list(FEATURES)].to_numpy(), trees=600
        )
    )
    assert errors.mean() < 0.015 and errors.max() < 0.08


def test_box_plot_stats_match_injected_class_scores(spark, data_root, healthy, model):
    box_stats = to_pandas(
        queries.injected_fault_score_boxes(spark, str(data_root / "sf0.001")),
        "fault_type",
    )
    scored_pdf = to_pandas(
        generate_fault_classes(healthy).withColumn("score", model.score()), "fault_type"
    )
    expected = scored_pdf.groupby("fault_type").score.describe()[
        ["count", "25%", "50%", "75%"]
    ]
    np.testing.assert_allclose(box_stats[["row_count", "q1", "median", "q3"]], expected)


def test_save_and_load_preserves_scores(spark, healthy, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = AnomalyModel.load(spark, str(tmp_path))
    assert_same_rows(
        healthy.withColumn("score", loaded.score()),
        healthy.withColumn("score", model.score()),
    )


def test_value_equal_to_threshold_goes_to_left_child(spark):
    nodes = [(1, 1, "x", 5.0, 3), (1, 2, None, None, 1), (1, 3, None, None, 2)]
    nodes_df = create_small_dataframe(
        spark,
        nodes,
        "tree_id long, node_no long, feature string, threshold double, sample_rows long",
    )
    path_length = forest.Forest.from_table(nodes_df, ["x"]).mean_path()
    df = create_small_dataframe(
        spark, [(5.0,), (math.nextafter(5.0, 6.0),), (math.inf,), (None,)], "x double"
    )
    assert [row[0] for row in df.select(path_length).collect()] == [1, 2, None, None]


def test_oversized_forest_is_not_broadcast(spark, fleet_dir, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 1000)
    with pytest.raises(ValueError, match="at most 1000 nodes"):
        forest.Forest.from_table(load_table(spark, fleet_dir, "forest_nodes"))


def test_tuning_selects_forest_that_detects_obvious_faults(spark, healthy):
    faulty_df = healthy.withColumns({name: F.col(name) * 2 for name in FEATURES[::2]})
    holdout_df = healthy.withColumn("fault_label", F.lit(0)).union(
        faulty_df.withColumn("fault_label", F.lit(3))
    )
    ranking = to_pandas(
        search_forest_sizes(
            healthy, holdout_df, tree_counts=[1, 40], sample_sizes=[2, 256]
        ),
        "auc_rank",
    )
    assert len(ranking) == 4 and ranking.auc.is_monotonic_decreasing
    assert ranking.is_best.tolist() == [True, False, False, False]
    assert (ranking.tree_count[0], ranking.sample_size[0]) == (40, 256) and ranking.auc[
        0
    ] > 0.95
    assert ranking[ranking.sample_size == 2].auc.tolist() == [0.5, 0.5]


@pytest.mark.parametrize(
    "kept", ["true", "node_no % 7 != 5"], ids=["whole trees", "missing children"]
)
def test_variant_scores_match_individually_scored_variants(
    spark, fleet_dir, healthy, kept
):
    stored_forest = forest.Forest.from_table(
        load_table(spark, fleet_dir, "forest_nodes").where(kept)
    )
    sensor_col = F.col("sensor_2")
    variants = [
        {},
        {"sensor_2": sensor_col * 1.1, "sensor_7": sensor_col / 4},
        {"sensor_2": F.when(F.col("cycle") > 9, sensor_col)},
    ]
    individual_scores = [
        stored_forest.score(F.array(*[variant.get(name, name) for name in FEATURES]))
        for variant in variants
    ]
    actual, expected = zip(
        *healthy.select(
            stored_forest.variant_scores(variants), F.array(*individual_scores)
        ).collect()
    )
    assert actual == expected
