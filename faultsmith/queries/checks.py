"""Queries that validate a delivered labelled dataset and diagnose failed checks."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.catalog import catalog_from_table
from faultsmith.operators import checks
from faultsmith.operators.labelling import is_healthy
from faultsmith.plans.verify import fingerprint_versions, verify_dataset
from faultsmith.queries.sql_parts import NAN_AS_NULL, READING_LIST, format_columns
from faultsmith.schema import FEATURES, KEYS, LABELLED_ORDER, READING_COLUMNS
from faultsmith.session import make_unique_work_path
from faultsmith.sources.tables import load_table


def _load_labelled_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "labelled_readings"), load_table(
        spark, data_dir, "baseline_readings"
    )


def unbalanced_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engines whose row counts differ across the six classes."""
    return checks.class_imbalances(load_table(spark, data_dir, "labelled_readings"))


UNBALANCED_ENGINES_SQL = f"""
    SELECT engine_id, {format_columns("count(*) FILTER (fault_label = {0}) AS rows_{0}", "012345")},
           greatest({format_columns("rows_{0}", "012345")}) - least({format_columns("rows_{0}", "012345")}) AS spread,
           {format_columns("(rows_{0} = 0)::BIGINT", "012345", " + ")} AS absent_classes
    FROM labelled_readings WHERE engine_id IS NOT NULL GROUP BY engine_id HAVING spread > 0"""


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows that contain null or NaN values, with the affected column names."""
    return checks.missing_cells(
        load_table(spark, data_dir, "labelled_readings"), LABELLED_ORDER
    )


ROWS_WITH_MISSING_VALUES_SQL = f"""
    SELECT engine_id, cycle, fault_label, len(string_split(missing_columns, '|')) AS missing_count, missing_columns
    FROM (SELECT *, concat_ws('|',
                    {format_columns("if({0} IS NULL, '{0}', NULL)", KEYS)},
                    {format_columns("if({0} IS NULL OR isnan({0}), '{0}', NULL)", [*FEATURES, "anomaly_score"])},
                    {format_columns("if({0} IS NULL, '{0}', NULL)", ["fault_label", "fault_type", "fault_target"])}
                 ) AS missing_columns
          FROM labelled_readings)
    WHERE missing_columns <> ''"""


def healthy_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that differ between the healthy class and the source, which should be identical."""
    return checks.healthy_differences(*_load_labelled_and_source(spark, data_dir))


HEALTHY_COPY_DIFFERENCES_SQL = f"""
    SELECT {READING_LIST}, count(*) FILTER (side = 1) AS labelled_count, count(*) FILTER (side = 2) AS baseline_count
    FROM (SELECT {NAN_AS_NULL}, 1 AS side FROM labelled_readings WHERE fault_label = 0
          UNION ALL SELECT {NAN_AS_NULL}, 2 FROM baseline_readings)
    GROUP BY {READING_LIST} HAVING labelled_count <> baseline_count"""


def verify_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check class balance, missing values, that healthy rows match the source, and that faulty rows score higher."""
    return verify_dataset(*_load_labelled_and_source(spark, data_dir))


VERIFY_DATASET_JOB_SQL = f"""
    SELECT check_name, coalesce(passed, false) AS passed, check_name <> 'score_separation' AS fatal,
           a::DOUBLE AS value_a, b::DOUBLE AS value_b
    FROM (
        SELECT 'class_balance' AS check_name, min(n) AS a, max(n) AS b, a = b AS passed
        FROM (SELECT count(*) AS n FROM labelled_readings WHERE fault_label IS NOT NULL GROUP BY fault_label)
        UNION ALL
        SELECT 'no_missing', count(*), coalesce(sum(missing_count), 0), count(*) = 0
        FROM ({ROWS_WITH_MISSING_VALUES_SQL})
        UNION ALL
        SELECT 'healthy_unchanged', coalesce(sum(greatest(labelled_count - baseline_count, 0)), 0),
               coalesce(sum(greatest(baseline_count - labelled_count, 0)), 0), count(*) = 0
        FROM ({HEALTHY_COPY_DIFFERENCES_SQL})
        UNION ALL
        SELECT 'score_separation', median(anomaly_score) FILTER (fault_label = 0) AS a,
               median(anomaly_score) FILTER (fault_label > 0) AS b, b > a
        FROM labelled_readings WHERE isfinite(anomaly_score))"""


def check_labels_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the label, type and target of the labelled rows against the fault catalog."""
    catalog = catalog_from_table(load_table(spark, data_dir, "fault_catalog"))
    return checks.compare_with_catalog(
        load_table(spark, data_dir, "labelled_readings"), catalog
    )


CHECK_LABELS_AGAINST_CATALOG_SQL = """
    SELECT r.fault_label, r.fault_type, r.fault_target, count(*) AS row_count,
           CASE WHEN r.fault_label IS NULL OR r.fault_type IS NULL OR r.fault_target IS NULL THEN 'missing'
                WHEN c.fault_label IS NULL THEN 'unknown_label'
                WHEN c.fault_type <> r.fault_type THEN 'wrong_type'
                WHEN c.fault_target <> r.fault_target THEN 'wrong_target'
                ELSE 'ok' END AS status
    FROM labelled_readings r LEFT JOIN fault_catalog c ON c.fault_label = r.fault_label GROUP BY ALL"""


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the source and the healthy class per engine to detect which histories changed."""
    labelled, source = _load_labelled_and_source(spark, data_dir)
    versions = {
        "baseline": source,
        "healthy": labelled.where(is_healthy()).select(*READING_COLUMNS),
    }
    return fingerprint_versions(versions, make_unique_work_path(spark, "fingerprints"))
