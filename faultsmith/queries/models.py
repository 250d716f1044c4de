"""Queries that fit and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.catalog import catalog_from_table
from faultsmith.config import Recipe
from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.models.calibration import calibrate
from faultsmith.models.explanation import explain_alarms
from faultsmith.models.forest import Forest, score_from_path
from faultsmith.models.forest_fit import fit_forest
from faultsmith.models.regimes import Regimes
from faultsmith.models.scaler import Scaler
from faultsmith.operators.labelling import generate_fault_classes
from faultsmith.operators.messages import deduplicate_messages
from faultsmith.operators.scores import compute_box_statistics
from faultsmith.parallelism import repartition_small_scan
from faultsmith.plans import modelling
from faultsmith.plans.outputs import write_reports
from faultsmith.queries.sql_parts import (
    COMPLETE_TELEMETRY_SUBQUERY,
    DISTINCT_MESSAGES_SUBQUERY,
    SCALE_EXPR,
    build_average_path_length_sql,
    format_columns,
    build_forest_score_ctes,
    build_unpivot_sql,
    build_null_padded_sql,
)
from faultsmith.schema import FEATURES, KEYS, LABELLED_ORDER, READING_COLUMNS, SETTINGS
from faultsmith.session import checkpoint_dataframe, make_unique_work_path
from faultsmith.sources.staging import staged
from faultsmith.sources.tables import load_table


def _load_healthy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(load_table(spark, data_dir, "telemetry"))


def _load_labelled_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labelled_df = repartition_small_scan(
        load_table(spark, data_dir, "labelled_readings")
    )
    return labelled_df, load_table(spark, data_dir, "engine_lists")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the healthy readings and return the mean and scale of each of the 24 features."""
    return Scaler.fit(_load_healthy_readings(spark, data_dir)).to_table(spark)


FIT_SCALER_SQL = f"""
    SELECT name AS feature, feature_no, count(x) AS row_count, avg(x) AS mean_value, {SCALE_EXPR} AS scale_value,
           min(x) = max(x) AS is_constant
    FROM {build_unpivot_sql(build_null_padded_sql(COMPLETE_TELEMETRY_SUBQUERY), "unnest(range(1, 25)) AS feature_no", FEATURES)}
    GROUP BY name, feature_no"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the deduplicated feed with a scaler fitted on the healthy readings."""
    messages_df = deduplicate_messages(load_table(spark, data_dir, "telemetry_feed"))
    return Scaler.fit(_load_healthy_readings(spark, data_dir)).transform(
        messages_df.select("message_id", *READING_COLUMNS)
    )


SCALE_FEATURES_SQL = f"""
    SELECT message_id, engine_id, cycle,
           {format_columns("max((x - mean_value) / scale_value) FILTER (name = '{0}') AS {0}", FEATURES)}
    FROM {build_unpivot_sql(DISTINCT_MESSAGES_SUBQUERY, "message_id, engine_id, cycle", FEATURES)}
    LEFT JOIN ({FIT_SCALER_SQL}) ON feature = name GROUP BY ALL"""


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-tree isolation forest on the scaled healthy readings and return its node table."""
    healthy_df = _load_healthy_readings(spark, data_dir)
    return fit_forest(healthy_df, Scaler.fit(healthy_df))


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler and isolation forest on the healthy readings, then score those readings."""
    healthy_df = _load_healthy_readings(spark, data_dir)
    return repartition_small_scan(healthy_df).select(
        *KEYS, AnomalyModel.fit(healthy_df).score().alias("anomaly_score")
    )


def injected_fault_score_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults and return score box plot statistics per fault type, to check magnitudes before a build."""
    readings_df = load_table(spark, data_dir, "telemetry")
    labelled_df = generate_fault_classes(
        readings_df,
        scorer=AnomalyModel.fit(filter_complete_rows(readings_df)).variant_scores,
    )
    return compute_box_statistics(
        staged(labelled_df.select("fault_type", "anomaly_score"))
    )


def score_with_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete readings with a previously fitted isolation forest."""
    forest = Forest.from_table(load_table(spark, data_dir, "forest_nodes"))
    path_lengths_df = repartition_small_scan(
        _load_healthy_readings(spark, data_dir)
    ).select(*KEYS, forest.mean_path().alias("mean_path"))
    return path_lengths_df.withColumn(
        "anomaly_score", score_from_path(F.col("mean_path"), forest.sample_size)
    )


SCORE_WITH_STORED_FOREST_SQL = f"""
    WITH RECURSIVE {build_forest_score_ctes(COMPLETE_TELEMETRY_SUBQUERY)}
    SELECT engine_id, cycle, mean_path, anomaly_score FROM scored"""


def explain_engine_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each engine's alarms using the stored isolation forest."""
    forest = Forest.from_table(load_table(spark, data_dir, "forest_nodes"))
    return explain_alarms(
        repartition_small_scan(_load_healthy_readings(spark, data_dir)), forest
    )


EXPLAIN_ENGINE_ALARMS_SQL = f"""
    WITH RECURSIVE {build_forest_score_ctes(COMPLETE_TELEMETRY_SUBQUERY)},
    alarms AS (SELECT point, engine_id FROM scored WHERE anomaly_score > 0),
    steps AS (
        SELECT engine_id, axis, expected - lead(expected) OVER (PARTITION BY point, tree_id ORDER BY steps) - 1 AS saved
        FROM (SELECT *, {build_average_path_length_sql("sample_rows")} AS expected FROM walk) JOIN alarms USING (point)),
    credits AS (SELECT engine_id, axis, sum(saved) AS saved FROM steps GROUP BY ALL),
    cases AS (
        SELECT *, unnest([{format_columns("'{0}'", FEATURES)}]) AS feature, unnest(range(1, 25)) AS axis
        FROM (SELECT engine_id, count(*) AS alarm_count FROM alarms GROUP BY ALL))
    SELECT engine_id, feature, alarm_count,
           coalesce(saved, 0) / alarm_count / (SELECT count(DISTINCT tree_id) FROM nodes) AS mean_contribution
    FROM cases LEFT JOIN credits USING (engine_id, axis)"""


def rescore_from_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all classes with a model fitted only on the training engines' healthy rows to avoid data leakage."""
    output_path = make_unique_work_path(spark, "rescored")
    rescored_df = modelling.rescore_from_train(
        *_load_labelled_and_lists(spark, data_dir), output_path
    )
    return rescored_df.select(*LABELLED_ORDER, "split", "fitted", "new_score")


def tune_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tree count and sample size combinations by fault detection performance on held-out engines."""
    return modelling.tune_forest(*_load_labelled_and_lists(spark, data_dir))


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings into six operating regimes by their settings and write a centroid report."""
    settings_df = checkpoint_dataframe(
        _load_healthy_readings(spark, data_dir).select(*KEYS, *SETTINGS)
    )
    regimes = Regimes.fit(settings_df)
    write_reports(
        make_unique_work_path(spark, "regimes"),
        centres=regimes.to_table(spark).coalesce(1),
    )
    return regimes.assign(settings_df)


def calibrate_fault_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve that maps anomaly scores to fault probabilities."""
    return calibrate(load_table(spark, data_dir, "labelled_readings"))


def classify_faulty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary classifier (faulty or healthy) on the training engines and predict for all engines."""
    work_path = make_unique_work_path(spark, "binary-classifier")
    return modelling.predict_faulty(
        *_load_labelled_and_lists(spark, data_dir), work_path
    )


def classify_fault_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fault type classifier on the training engines and predict for all engines."""
    recipe = Recipe(
        catalog=catalog_from_table(load_table(spark, data_dir, "fault_catalog"))
    )
    work_path = make_unique_work_path(spark, "type-classifier")
    return modelling.predict_fault_type(
        *_load_labelled_and_lists(spark, data_dir), work_path, recipe
    )
