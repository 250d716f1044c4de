"""Queries that store, update, sort and extract datasets."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.catalog import catalog_from_table
from faultsmith.config import Recipe
from faultsmith.operators.labelling import prepare_model_inputs
from faultsmith.operators.ordering import add_global_row_number, get_total_order_columns
from faultsmith.operators.splits import filter_listed_engines
from faultsmith.plans.class_folders import read_classes, restore_healthy, write_classes
from faultsmith.plans.inspection import export_sample
from faultsmith.plans.refresh import DatasetStore
from faultsmith.plans.repair import repair_fault_dataset
from faultsmith.plans.upsert import ReadingStore
from faultsmith.queries.sql_parts import (
    IS_COMPLETE,
    FEATURE_LIST,
    HAS_KEY,
    LATEST_MESSAGES_SUBQUERY,
    READING_LIST,
    format_columns,
)
from faultsmith.schema import FEATURES, LABELLED_ORDER
from faultsmith.session import make_unique_work_path
from faultsmith.sources.tables import load_table, table_path


def upsert_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the telemetry and upsert new and corrected readings from the feed."""
    store = ReadingStore(spark, make_unique_work_path(spark, "readings"))
    store.create(load_table(spark, data_dir, "telemetry"))
    store.merge(load_table(spark, data_dir, "telemetry_feed"))
    return store.read()


UPSERT_TELEMETRY_SQL = f"""
    WITH winners AS {LATEST_MESSAGES_SUBQUERY}
    SELECT *, 'kept' AS origin FROM telemetry ANTI JOIN winners USING (engine_id, cycle) WHERE {HAS_KEY}
    UNION ALL SELECT {READING_LIST}, 'updated' FROM winners SEMI JOIN telemetry USING (engine_id, cycle)
    UNION ALL SELECT {READING_LIST}, 'inserted' FROM winners ANTI JOIN telemetry USING (engine_id, cycle)"""


def refresh_fault_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a labelled dataset, then refresh it incrementally by rebuilding only the engines in the feed."""
    recipe = Recipe(
        catalog=catalog_from_table(load_table(spark, data_dir, "fault_catalog"))
    )
    store = DatasetStore(spark, make_unique_work_path(spark, "dataset"), recipe)
    store.create(load_table(spark, data_dir, "telemetry"))
    return store.summary(store.refresh(load_table(spark, data_dir, "telemetry_feed")))


def repair_fault_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the readings of a delivered dataset that are valid in all classes, and quarantine the rest."""
    base_path = make_unique_work_path(spark, "repair")
    catalog = catalog_from_table(load_table(spark, data_dir, "fault_catalog"))
    input_paths = (
        table_path(data_dir, name)
        for name in ("labelled_readings", "baseline_readings")
    )
    return repair_fault_dataset(
        spark, *input_paths, f"{base_path}/repaired", f"{base_path}/work", catalog
    )


REPAIR_FAULT_DATASET_JOB_SQL = f"""
    WITH candidates AS (
        SELECT {READING_LIST}, anomaly_score, fault_label, c.fault_type, c.fault_target
        FROM labelled_readings JOIN fault_catalog c USING (fault_label) WHERE {IS_COMPLETE} AND isfinite(anomaly_score)),
    healthy AS (
        SELECT DISTINCT ON (engine_id, cycle) * FROM candidates SEMI JOIN baseline_readings USING ({READING_LIST})
        WHERE fault_label = 0 ORDER BY {FEATURE_LIST}, anomaly_score),
    sound AS (
        SELECT c.* FROM candidates c JOIN healthy h USING (engine_id, cycle)
        WHERE c.fault_label <> 0
          AND {format_columns("(c.{0} = h.{0} OR list_contains(split(c.fault_target, '|'), '{0}'))", FEATURES, " AND ")}),
    faulty AS (SELECT DISTINCT ON (engine_id, cycle, fault_label) * FROM sound ORDER BY {FEATURE_LIST}, anomaly_score)
    SELECT * FROM (FROM healthy UNION ALL FROM faulty) QUALIFY count(*) OVER (PARTITION BY engine_id, cycle) = 6"""


def restore_healthy_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled table by class and rebuild its healthy class from the source readings."""
    path = make_unique_work_path(spark, "classes")
    write_classes(load_table(spark, data_dir, "labelled_readings"), path)
    restore_healthy(load_table(spark, data_dir, "baseline_readings"), path)
    return read_classes(spark, path)


RESTORE_HEALTHY_CLASS_SQL = """
    SELECT * FROM labelled_readings WHERE fault_label IS DISTINCT FROM 0
    UNION ALL SELECT *, NULL, 0, 'healthy', 'none' FROM baseline_readings"""


def export_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 3,000 readings, ordered by engine and cycle, to a sample file."""
    return export_sample(
        load_table(spark, data_dir, "telemetry"), make_unique_work_path(spark, "sample")
    )


EXPORT_HEAD_SAMPLE_SQL = f"""
    SELECT row_number() OVER (ORDER BY {READING_LIST}) AS row_no, * FROM telemetry QUALIFY row_no <= 3000"""


def sort_labelled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row number ordered by engine and cycle, keeping all classes of a reading adjacent."""
    labelled = load_table(spark, data_dir, "labelled_readings")
    numbered, _ = add_global_row_number(
        labelled, get_total_order_columns(labelled, LABELLED_ORDER), "row_no"
    )
    return numbered


SORT_LABELLED_SERIES_SQL = f"""
    SELECT row_number() OVER (
               ORDER BY engine_id, cycle, fault_label, {FEATURE_LIST}, anomaly_score, fault_type, fault_target
           ) AS row_no, *
    FROM labelled_readings"""


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the IDs, feature vector, and binary and multiclass targets from the labelled rows."""
    return prepare_model_inputs(load_table(spark, data_dir, "labelled_readings"))


SELECT_MODEL_INPUTS_SQL = f"""
    SELECT engine_id, cycle, [{FEATURE_LIST}] AS features, fault_label > 0 AS is_faulty, fault_type
    FROM labelled_readings WHERE {IS_COMPLETE} AND fault_label >= 0"""


def select_listed_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings for the engines on the watch list."""
    telemetry = load_table(spark, data_dir, "telemetry")
    engine_lists = load_table(spark, data_dir, "engine_lists")
    return filter_listed_engines(telemetry, engine_lists, "watch")


SELECT_LISTED_ENGINES_SQL = """
    SELECT * FROM telemetry WHERE engine_id IN (SELECT engine_id FROM engine_lists WHERE list_name = 'watch')"""
