"""Streaming ingestion of raw log files."""

from pyspark.sql import DataFrame, SparkSession

from faultsmith.session import create_small_dataframe
from faultsmith.sources.raw_logs import (
    accepted_readings,
    build_load_report,
    rejected_lines,
    tally_lines,
)
from faultsmith.sources.storage import exists
from faultsmith.sources.tables import write_parquet
from faultsmith.streaming.runner import StreamJob, start


def convert_logs(lines: DataFrame, path: str, interval: str | None = None) -> StreamJob:
    """Ingest each new log file into the ``readings`` and ``quarantine`` Parquet tables under ``path``.

    The job's result is the per-file load report. Writes are idempotent: each micro-batch writes one partition
    per table, so a batch replayed after a restart overwrites its own rows instead of duplicating them.
    """
    spark = lines.sparkSession
    transforms = {
        "readings": accepted_readings,
        "quarantine": rejected_lines,
        "tallies": tally_lines,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table_name, transform in transforms.items():
            write_parquet(transform(batch_df), f"{path}/{table_name}/batch={batch_id}")

    query = start(spark, lines.writeStream.foreachBatch(write_batch), path, interval)
    return StreamJob(query, lambda: build_load_report(read_line_counts(spark, path)))


def read_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the line counts per file and engine for all batches ingested so far."""
    if exists(spark, f"{path}/tallies"):
        return spark.read.parquet(f"{path}/tallies")
    return tally_lines(
        create_small_dataframe(spark, [], "file_name string, line_text string")
    )
