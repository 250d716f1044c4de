"""Readers and writers for plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.sources.storage import require_replaceable


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to ``path``, overwriting all partitions of any existing table."""
    require_replaceable(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
