"""Parquet staging tables for intermediate results, stored in the checkpoint directory.

Like a checkpoint, a staging table survives executor loss. Unlike a checkpoint, it supports column pruning
and row group skipping, and gives the optimiser accurate size statistics.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from faultsmith.session import make_unique_work_path
from faultsmith.sources.storage import resolve_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 4


class Stage(Protocol):
    """A callable that materialises ``rows`` as a table, optionally partitioned by one column, and reads it back."""

    def __call__(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame: ...


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a staging table that remains until the checkpoint directory is cleaned up."""
    return _write_and_read(rows, make_unique_work_path(rows.sparkSession, "staged"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = make_unique_work_path(spark, "scratch")
    fs, hadoop_path = resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield lambda rows, partition_by=None: _write_and_read(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", partition_by
        )
    finally:
        fs.delete(hadoop_path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block finishes, instead of at garbage collection.

    Peak disk usage for a chain of staged steps is then that of the largest step, not the sum of all steps.
    """
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    # Concurrent writers let a task write a few partitions without first sorting, and so spilling, all its rows.
    with (
        _override_setting(rows.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
        if partition_by
        else nullcontext()
    ):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
