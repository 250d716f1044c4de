"""Predefined queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Queries that can be expressed in SQL are followed by an equivalent ``*_SQL`` constant in DuckDB's dialect.
The tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "text",
    "datasets",
    "profiles",
    "faults",
    "models",
    "scores",
    "checks",
    "audits",
    "splits",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a module in ``TOPICS``, keyed by name."""
    module = importlib.import_module(f"{__name__}.{topic}")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
