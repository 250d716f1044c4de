"""Ingestion jobs that parse external text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultsmith.operators.profile import profile_columns
from faultsmith.parallelism import run_concurrently
from faultsmith.plans.outputs import write_quarantine, write_reports
from faultsmith.schema import LABELLED_SCHEMA, READING_SCHEMA
from faultsmith.session import checkpoint_dataframe, create_small_dataframe
from faultsmith.sources.csv_exports import parse_by_header
from faultsmith.sources.csv_tables import read_written_csv, write_csv
from faultsmith.sources.raw_logs import LOG_LINE_END, accepted_readings, rejected_lines
from faultsmith.sources.storage import warn_of_skipped_files
from faultsmith.sources.text_files import read_first_lines, read_lines


def convert_raw_text(
    spark: SparkSession, logs_path: str, readings_path: str, work_path: str
) -> DataFrame:
    """Convert a directory of raw logs to a CSV readings table and return the written table.

    Rejected lines are written to ``work_path/quarantine`` with their file name and rejection reason. Column types
    and completeness are reported in ``work_path/columns``, and files that Spark skips in ``work_path/skipped_files``.
    """
    skipped = create_small_dataframe(
        spark, zip(warn_of_skipped_files(spark, logs_path)), "file_name string"
    )
    lines = read_lines(spark, logs_path, LOG_LINE_END)
    run_concurrently(
        spark,
        lambda: write_csv(accepted_readings(lines), readings_path),
        lambda: write_quarantine(rejected_lines(lines), work_path),
    )
    readings = read_written_csv(spark, readings_path, READING_SCHEMA)
    write_reports(
        work_path, columns=profile_columns(readings), skipped_files=skipped.coalesce(1)
    )
    return readings


def load_csv_exports(
    spark: SparkSession,
    exports_path: str,
    work_path: str,
    schema: StructType = LABELLED_SCHEMA,
    line_sep: str | None = None,
) -> DataFrame:
    """Load a directory of CSV files into one typed table, parsing each file by its own header.

    Malformed lines are written to ``work_path/quarantine`` with their file name.
    """
    warn_of_skipped_files(spark, exports_path)
    lines = read_lines(spark, exports_path, line_sep)
    headers = read_first_lines(spark, exports_path, line_sep)
    records = checkpoint_dataframe(parse_by_header(lines, headers, schema))
    write_quarantine(
        records.select(
            "file_name", F.col("malformed_line").alias("line_text")
        ).dropna(),
        work_path,
    )
    return records.where(F.isnull("malformed_line")).select(*schema.names)
