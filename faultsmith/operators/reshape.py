"""Helpers to union DataFrames and unpivot columns for per-column statistics.

Hundreds of aggregates in one operator disable whole-stage code generation. A few aggregates grouped
by column position keep it enabled and still benefit from partial aggregation before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.values import finite_or_null
from faultsmith.session import create_small_dataframe


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, in the column order of the first. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame, ids: Sequence[str | Column], columns: Sequence[str | Column]
) -> DataFrame:
    """Unpivot ``columns`` into rows of the ids, the column ``position`` and its ``value`` (null if not finite)."""
    unpivoted = df.select(
        *ids, F.posexplode(F.array(*columns)).alias("position", "value")
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def element_at_position(values: Sequence) -> Column:
    """Return the element of ``values`` at each row's ``position``."""
    return F.lit(list(values))[F.col("position")]


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    *aggregates: Column,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column with its name, ``position`` and aggregates of ``value``, even for empty input."""
    names = create_small_dataframe(
        df.sparkSession, enumerate(columns), f"position int, {name_col} string"
    )
    aggregated = melt(df, ids, columns).groupBy("position").agg(*aggregates)
    return names.join(F.broadcast(aggregated), "position", "left")
