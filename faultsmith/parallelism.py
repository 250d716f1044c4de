"""Helpers for job concurrency and partition counts."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from faultsmith.session import is_local, get_checkpoint_dir

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_TASKS_PER_MERGE = 4096


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently to keep the cluster busy, and return their results in order."""
    # Resolve the checkpoint directory up front to avoid a race between the steps.
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count for aggregations where each task sends a sketch or short list to one merge task."""
    return df.coalesce(MAX_TASKS_PER_MERGE)
