"""Queries over the lines of raw logs and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.operators.reshape import union_by_name
from faultsmith.plans.verify import record_manifest
from faultsmith.queries.sql_parts import IS_DECIMAL, IS_INTEGER, IS_MISSING
from faultsmith.session import make_unique_work_path
from faultsmith.sources.csv_exports import infer_columns
from faultsmith.sources.file_hashes import hash_line_files
from faultsmith.sources.raw_logs import rejected_lines
from faultsmith.sources.tables import load_table
from faultsmith.sources.text_files import first_lines

VALIDATED_LOG_LINES_CTES = rf"""
    tokenised AS (SELECT *, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS tokens FROM raw_lines),
    judged AS (
        SELECT *, list_filter(tokens[1:2], lambda t: NOT {IS_INTEGER.format("t")})[1] AS bad_key,
               list_filter(tokens[3:], lambda t: NOT ({IS_MISSING.format("t")} OR {IS_DECIMAL.format("t")}))[1]
                   AS bad_number,
               CASE WHEN len(tokens) = 0 THEN 'blank'
                    WHEN len(tokens) > 26 THEN 'too_many_fields'
                    WHEN len(tokens) < 2 OR bad_key IS NOT NULL THEN 'bad_key'
                    WHEN bad_number IS NOT NULL THEN 'bad_number'
                    ELSE 'accepted' END AS verdict
        FROM tokenised)"""

CSV_RECORDS_CTES = """
    split_lines AS (
        SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                 lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM {lines}),
    headers AS (
        SELECT DISTINCT ON (file_name) file_name, line_text AS header, fields AS names
        FROM split_lines ORDER BY line_no),
    records AS (
        SELECT file_name, names, fields FROM split_lines JOIN headers USING (file_name)
        WHERE line_text NOT IN ('', header) AND len(fields) <= len(names))"""


def raw_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of each invalid log line, so the source can be fixed."""
    return rejected_lines(load_table(spark, data_dir, "raw_lines")).drop("line_text")


RAW_TEXT_REJECTS_SQL = f"""
    WITH {VALIDATED_LOG_LINES_CTES}
    SELECT file_name, line_no, verdict AS reason, len(tokens) AS token_count,
           CASE verdict WHEN 'bad_key' THEN bad_key WHEN 'bad_number' THEN bad_number END AS bad_token
    FROM judged WHERE verdict NOT IN ('blank', 'accepted')"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's schema from all its records, with value and missing counts per column."""
    lines = load_table(spark, data_dir, "csv_lines")
    return infer_columns(lines, first_lines(lines))


INFER_CSV_SCHEMA_SQL = f"""
    WITH {CSV_RECORDS_CTES.format(lines="csv_lines")},
    declared AS (
        SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
    cells AS (
        SELECT d.*, fields IS NOT NULL AS is_record, fields[column_no] AS v, {IS_MISSING.format("v")} AS missing
        FROM declared d LEFT JOIN records USING (file_name))
    SELECT file_name, column_no, column_name,
           CASE WHEN bool_and(missing) THEN 'double'
                WHEN bool_and(missing OR {IS_INTEGER.format("v")}) THEN 'bigint'
                WHEN bool_and(missing OR {IS_DECIMAL.format("v")}) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (NOT missing) AS value_count, count(*) FILTER (missing AND is_record) AS missing_count
    FROM cells GROUP BY file_name, column_no, column_name"""


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the MD5 and size of every raw log and CSV export, so later runs can detect changes."""
    manifest_dir = make_unique_work_path(spark, "manifests")

    def record_dataset_manifest(dataset: str) -> DataFrame:
        file_hashes = hash_line_files(load_table(spark, data_dir, dataset))
        return record_manifest(file_hashes, f"{manifest_dir}/{dataset}").select(
            F.lit(dataset).alias("dataset"), "*"
        )

    return union_by_name(
        record_dataset_manifest("raw_lines"), record_dataset_manifest("csv_lines")
    )


DATASET_MANIFEST_JOB_SQL = """
    WITH files AS (
        SELECT dataset, file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
        FROM (SELECT 'raw_lines' AS dataset, * FROM raw_lines UNION ALL SELECT 'csv_lines', * FROM csv_lines)
        GROUP BY dataset, file_name)
    SELECT dataset, file_name, md5(content) AS md5, strlen(content) AS size_bytes,
           count(*) OVER w AS dataset_files, (sum(strlen(content)) OVER w)::BIGINT AS dataset_bytes
    FROM files WINDOW w AS (PARTITION BY dataset)"""
