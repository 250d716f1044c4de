"""Queries that create and validate engine-level train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.functions.values import filter_complete_rows
from faultsmith.operators import splits
from faultsmith.operators.labelling import is_healthy
from faultsmith.plans.inspection import inspect_split
from faultsmith.plans.split import extend_assignment
from faultsmith.queries.sql_parts import (
    IS_COMPLETE,
    build_unpivot_sql,
    build_null_padded_sql,
)
from faultsmith.schema import FEATURES, READING_COLUMNS
from faultsmith.session import make_unique_work_path
from faultsmith.sources.tables import load_table

_IN_ENGINE_LIST = "engine_id IN (SELECT engine_id FROM engine_lists WHERE list_name = '{0}' AND engine_id IS NOT NULL)"


def _load_labelled_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "labelled_readings"), load_table(
        spark, data_dir, "engine_lists"
    )


def assign_engine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign engines to a reproducible random train/test split with exact proportions."""
    return splits.assign_split(load_table(spark, data_dir, "labelled_readings"))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a train/test split and count engines and rows per split and class to check class balance."""
    labelled_df = load_table(spark, data_dir, "labelled_readings")
    return splits.count_classes_by_split(labelled_df, splits.assign_split(labelled_df))


def extend_engine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new engines to train or test while preserving existing assignments."""
    return extend_assignment(
        *_load_labelled_and_lists(spark, data_dir),
        make_unique_work_path(spark, "engine-lists"),
    )


def inspect_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the train, test and full datasets, with a preview of each."""
    labelled_df, engine_lists_df = _load_labelled_and_lists(spark, data_dir)
    split_dfs = {
        split: splits.filter_listed_engines(labelled_df, engine_lists_df, split)
        for split in (splits.TRAIN, splits.TEST)
    }
    return inspect_split(
        labelled_df, split_dfs, make_unique_work_path(spark, "split-inspection")
    )


_SHAPE_FRAGMENT = """count(*) AS row_count, 30::BIGINT AS column_count, count(DISTINCT engine_id) AS engine_count,
    count(DISTINCT fault_label) AS class_count,
    count(*) / (SELECT nullif(count(*), 0) FROM labelled_readings) AS row_share FROM labelled_readings"""

INSPECT_SPLIT_JOB_SQL = f"""
    SELECT 'full' AS dataset, {_SHAPE_FRAGMENT}
    UNION ALL SELECT 'train', {_SHAPE_FRAGMENT} WHERE {_IN_ENGINE_LIST.format("train")}
    UNION ALL SELECT 'test', {_SHAPE_FRAGMENT} WHERE {_IN_ENGINE_LIST.format("test")}"""


def check_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a saved assignment for engines that are in both splits, unassigned or missing from the data."""
    return splits.find_leaks(*_load_labelled_and_lists(spark, data_dir))


CHECK_SPLIT_LEAKAGE_SQL = f"""
    SELECT *, CASE WHEN in_train AND in_test THEN 'leak' WHEN row_count = 0 THEN 'no_data'
                   WHEN NOT (in_train OR in_test) THEN 'unassigned' ELSE 'ok' END AS status
    FROM (SELECT engine_id, bool_or(source = 'train') AS in_train, bool_or(source = 'test') AS in_test,
                 count(*) FILTER (source = 'data') AS row_count
          FROM (SELECT engine_id, 'data' AS source FROM labelled_readings
                UNION ALL SELECT engine_id, list_name FROM engine_lists WHERE list_name IN ('train', 'test'))
          WHERE engine_id IS NOT NULL GROUP BY engine_id)"""


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's standardised mean shift between healthy train and test readings."""
    labelled_df, engine_lists_df = _load_labelled_and_lists(spark, data_dir)
    healthy_df = filter_complete_rows(labelled_df.where(is_healthy()), READING_COLUMNS)
    return splits.compute_feature_shift(
        splits.add_split_from_lists(healthy_df, engine_lists_df)
    )


TRAIN_TEST_FEATURE_SHIFT_SQL = f"""
    WITH healthy AS (
        SELECT *, {_IN_ENGINE_LIST.format("test")} AS held_out FROM labelled_readings WHERE fault_label = 0 AND {IS_COMPLETE})
    SELECT name AS feature, count(train) AS train_rows, count(test) AS test_rows, avg(train) AS train_mean,
           avg(test) AS test_mean, if(min(train) = max(train), 1, stddev_pop(train)) AS train_scale,
           (test_mean - train_mean) / train_scale AS mean_shift
    FROM (SELECT name, if(held_out, NULL, x) AS train, if(held_out, x, NULL) AS test
          FROM {build_unpivot_sql(build_null_padded_sql("healthy"), "held_out", FEATURES)})
    GROUP BY name"""
