"""Test the physical plan properties that the design relies on at scale."""

import re
from unittest.mock import MagicMock

import pytest

from faultsmith import session
from faultsmith.models.forest import Forest
from faultsmith.operators.labelling import generate_fault_classes
from faultsmith.queries import get_all_queries
from faultsmith.sources.raw_logs import accepted_readings
from faultsmith.sources.tables import load_table
from tests.settings import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Disable auto-broadcast to simulate large tables and yield a function that returns a plan's text per operator."""

    def explain(df) -> list[str]:
        df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def find_operators(plan: list[str], name: str) -> list[str]:
    return [operator for operator in plan if operator.split()[0] == name]


def assert_one_shuffle_of_readings(plan: list[str]):
    (exchange,) = [
        operator
        for operator in find_operators(plan, "Exchange")
        if "sensor_21" in operator
    ]
    assert re.search(r"hashpartitioning\(engine_id#\w+, _segment#\w+,", exchange)
    assert not any(
        "sensor_21" in operator
        for operator in plan
        if re.match(r"\w*(Python|Arrow|Pandas)", operator)
    )


def test_fault_class_generation_scans_once_and_shuffles_once_by_segment(
    spark, fleet_dir, plan_of
):
    plan = plan_of(generate_fault_classes(load_table(spark, fleet_dir, "telemetry")))
    assert_one_shuffle_of_readings(plan)
    assert sum(operator.startswith("Scan parquet") for operator in plan) == 1


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name.startswith("inject_")]
)
def test_injector_shuffles_readings_once_by_segment(spark, fleet_dir, plan_of, name):
    assert_one_shuffle_of_readings(plan_of(get_all_queries()[name](spark, fleet_dir)))


def test_scoring_and_log_parsing_do_not_shuffle(spark, fleet_dir, plan_of):
    score = Forest.from_table(load_table(spark, fleet_dir, "forest_nodes")).score()
    scoring_plan = plan_of(load_table(spark, fleet_dir, "telemetry").select(score))
    assert len(
        find_operators(scoring_plan, "ArrowEvalPython")
    ) == 1 and not find_operators(scoring_plan, "Exchange")
    assert not find_operators(
        plan_of(accepted_readings(load_table(spark, fleet_dir, "raw_lines"))),
        "Exchange",
    )


def test_forest_udf_runs_once_for_path_length_and_score(spark, fleet_dir, plan_of):
    plan = plan_of(get_all_queries()["score_with_stored_forest"](spark, fleet_dir))
    assert "".join(find_operators(plan, "ArrowEvalPython")).count("walk_forest(") == 1


def test_top_anomalies_prunes_columns_and_pushes_down_window_limit(
    spark, fleet_dir, plan_of
):
    plan = plan_of(get_all_queries()["top_anomalies_per_engine"](spark, fleet_dir))
    assert "Output [4]" in plan[0] and "IsNotNull(anomaly_score)" in plan[0]
    assert any(
        "Partial" in operator for operator in find_operators(plan, "WindowGroupLimit")
    )


def mock_cluster_session(settings: dict[str, str]) -> MagicMock:
    spark = MagicMock(conf=settings)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert session.make_unique_work_path(spark, "build").startswith(
        "hdfs:///scratch/build-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_cluster_session({}))
