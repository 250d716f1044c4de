"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
