"""Test that segmented windows match a single window per series and that segments stay small for any input."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultsmith.operators import ordering
from faultsmith.operators.ordering import SEGMENT
from tests.comparison import assert_same_rows
from tests.settings import session_settings

ROW_COUNT = 3000
COUNTER_EXPRESSIONS = {
    "dense": "id",
    "negative": "id - 2000",
    "sparse": "id * 1000000007",
    "stuck": "if(id % 10 = 0, id, 5L)",
}


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    monkeypatch.setattr(ordering, "MAX_BLOCK_ROWS", 64)
    monkeypatch.setattr(ordering, "MAX_SEGMENTS_PER_SERIES", 32)


def make_skewed_series(spark, counter_expr: str):
    """Build a skewed DataFrame in which series 0 holds two thirds of the rows."""
    columns = [
        "if(id % 3 = 0, id % 40 + 1, 0) AS series",
        f"{counter_expr} AS step",
        "id * 7919 % 10007 AS value",
    ]
    return spark.range(ROW_COUNT, numPartitions=6).selectExpr(*columns)


@pytest.mark.parametrize(
    "counter", COUNTER_EXPRESSIONS.values(), ids=COUNTER_EXPRESSIONS
)
def test_row_index_matches_unsegmented_window(spark, small_segments, counter):
    df = make_skewed_series(spark, counter)
    keys = ["series"]
    order_by = ["step", "value"]
    segmented_df = ordering.segment_by_counter(df, keys, order_by)
    window = Window.partitionBy(*keys)
    expected_df = df.withColumns(
        {
            "row_index": F.row_number().over(window.orderBy(*order_by)).cast("long")
            - 1,
            "row_count": F.count("*").over(window),
        }
    )
    assert_same_rows(ordering.add_row_index(segmented_df, keys, order_by), expected_df)

    segment_sizes = [
        row["count"]
        for row in segmented_df.where("series = 0").groupBy(SEGMENT).count().collect()
    ]
    assert len(segment_sizes) <= 33 and max(segment_sizes) < ROW_COUNT / 5


def test_running_total_and_lag_span_segment_boundaries(spark, small_segments):
    df = make_skewed_series(spark, "id")
    keys = ["series"]
    segmented_df = ordering.segment_by_counter(df, keys, ["step"])
    window = Window.partitionBy(*keys)
    assert_same_rows(
        ordering.add_running_total(
            segmented_df, keys, ["step"], F.col("value"), "so_far", "total"
        ),
        df.withColumns(
            {
                "so_far": F.sum("value").over(window.orderBy("step")),
                "total": F.sum("value").over(window),
            }
        ),
    )
    assert_same_rows(
        ordering.add_lag_column(segmented_df, keys, "step", "before"),
        df.withColumn("before", F.lag("step").over(window.orderBy("step"))),
    )


def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark):
    df = spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "if(id % 10 = 0, id, 1500L) AS value"
    )
    # AQE would otherwise coalesce these partitions, since each holds only a few hundred bytes.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, count = ordering.add_global_row_number(df, ["value"], "row_no")
    result = sorted(numbered_df.withColumn("task", F.spark_partition_id()).collect())
    assert count == ROW_COUNT
    assert [row.row_no for row in result] == list(range(1, ROW_COUNT + 1))
    assert [row.value for row in result] == sorted(row.value for row in df.collect())
    assert len({row.task for row in result if row.value == 1500}) >= 4
    # Duplicates from one input partition stay together, so a task may exceed the average by that partition's size.
    assert (
        max(Counter(row.task for row in result).values())
        < ROW_COUNT / 8 + ROW_COUNT / 12
    )
