"""CSV tables with headers, the interchange format for datasets.

A table is a directory of part files, each with its own header. Values round-trip exactly, except
that NaN and empty strings are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faultsmith.functions.tokens import csv_fields
from faultsmith.functions.values import nan_as_null, quoted
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.csv_exports import (
    FURTHER,
    TABLES,
    Dialect,
    further_names,
    parse_by_header,
    parse_fields,
)
from faultsmith.sources.storage import require_replaceable, warn_of_skipped_files
from faultsmith.sources.text_files import (
    read_first_lines,
    read_lines,
    relative_file_name,
)

MAX_ROWS_PER_FILE = 500_000
MAX_UNCOMPRESSED_ROWS = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_CORRUPT_RECORD_COLUMN = "_record_with_wrong_field_count"


def write_csv(
    rows: DataFrame,
    path: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    row_count: int = 0,
) -> None:
    """Write ``rows`` to ``path``, creating directories as needed and overwriting any existing table.

    Pass ``row_count`` if known. If it exceeds ``MAX_UNCOMPRESSED_ROWS``, the files are compressed as ``.csv.gz``.
    """
    require_replaceable(rows.sparkSession, path)
    writer = nan_as_null(rows).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_rows_per_file
    )
    writer.options(**(_GZIP_OPTIONS if row_count > MAX_UNCOMPRESSED_ROWS else {})).csv(
        path, mode="overwrite"
    )


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, positiveInf="inf", negativeInf="-inf", enforceSchema=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing on malformed records or a header that does not match ``schema``.

    Without a schema, types are inferred at the cost of an extra pass. ``multiline`` allows line breaks
    in quoted fields, but makes files non-splittable.
    """
    return _create_csv_reader(spark).csv(
        path, schema, inferSchema=schema is None, multiLine=multiline, mode="FAILFAST"
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = TABLES,
    multiline: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Read a CSV file or directory, matching columns to ``schema`` by name and allowing extra columns.

    Return the records, as ``parse_by_header`` does, and the extra column names. Headers may differ between files
    unless ``multiline`` is set. That option allows line breaks in quoted fields, but makes files non-splittable.
    """
    warn_of_skipped_files(spark, path)
    if multiline:
        return _read_multiline(spark, path, schema, dialect)
    headers = checkpoint_dataframe(read_first_lines(spark, path))
    extra_names = further_names(headers, schema)
    return (
        parse_by_header(read_lines(spark, path), headers, schema, dialect, extra_names),
        extra_names,
    )


def _read_multiline(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect
) -> tuple[DataFrame, list]:
    column_names = _read_header(spark, path) or schema.names
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    raw_df = _create_csv_reader(spark).csv(
        path,
        raw_schema,
        multiLine=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    fields = F.array(*map(quoted, column_names))
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    records = raw_df.select(
        relative_file_name(spark, path).alias("file_name"),
        F.coalesce(corrupt_record, F.array_join(fields, ",", "")).alias("line_text"),
        F.when(corrupt_record.isNull(), fields)
        .otherwise(csv_fields(F.rtrim(corrupt_record, F.lit("\r\n"))))
        .alias("fields"),
    )
    extra_names = sorted(set(column_names) - set(schema.names))
    return (
        parse_fields(records, column_names, schema, dialect, extra_names),
        extra_names,
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a table's first line, or an empty list if it has no lines."""
    first_row = spark.read.text(path).select(csv_fields(F.col("value"))).first()
    return first_row[0] if first_row else []


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Drop malformed records from the output of ``read_csv_by_name``."""
    return records.where("malformed_line IS NULL").drop("file_name", "malformed_line")


def expand_extra_columns(rows: DataFrame, extra_names: Sequence[str]) -> DataFrame:
    """Expand the ``FURTHER`` array into trailing columns.

    Spark column names are case-insensitive, so empty or duplicate names are suffixed with underscores.
    """
    base_names = rows.drop(FURTHER).columns
    used_names = {"", *map(str.lower, base_names)}
    extra_columns = []
    for index, name in enumerate(extra_names):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        extra_columns.append(F.col(FURTHER)[index].alias(name))
    return rows.select(*base_names, *extra_columns)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the leading columns listed in ``schema`` from a table written by ``write_csv``.

    File sizes are bounded, so multiline parsing is safe even though it makes files non-splittable.
    """
    file_schema = StructType(
        [
            *schema,
            *(
                StructField(name, StringType())
                for name in _read_header(spark, path)[len(schema) :]
            ),
        ]
    )
    has_string_columns = any(field.dataType == StringType() for field in file_schema)
    return read_csv(spark, path, file_schema, multiline=has_string_columns).select(
        *map(quoted, schema.names)
    )
