import pytest
from pyspark.sql import functions as F

from faultsmith.operators import joins
from tests.comparison import assert_same_rows
from tests.settings import session_settings


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        yield


def make_skewed_join_inputs(spark):
    """Return a skewed DataFrame (50% key 1, 25% null keys) and a lookup table."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN id % 300 END AS key"
    lookup_df = spark.range(200).selectExpr("id AS key", "-id AS value")
    return spark.range(8000, numPartitions=16).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, too_large_to_broadcast, how):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    assert_same_rows(
        joins.lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, too_large_to_broadcast
):
    joined_df = joins.lookup_join(
        *make_skewed_join_inputs(spark), ["key"], "left"
    ).withColumn("task", F.spark_partition_id())
    row_counts = (
        joined_df.toArrow()
        .to_pandas()
        .fillna({"key": -1})
        .groupby(["key", "task"])
        .size()
    )
    assert row_counts[1].max() <= row_counts[1].sum() / 2
    assert row_counts[-1].max() <= row_counts[-1].sum() / 2
    assert len(row_counts[5]) == 1


def test_string_length_counts_towards_broadcast_limit(spark, too_large_to_broadcast):
    skewed_df, _ = make_skewed_join_inputs(spark)

    def count_partitions_after_join(text_length: int) -> int:
        lookup_df = spark.range(1).select(
            F.col("id").alias("key"), F.lit("x" * text_length).alias("text")
        )
        return joins.lookup_join(skewed_df, lookup_df, ["key"]).rdd.getNumPartitions()

    assert count_partitions_after_join(10) == 16
    assert count_partitions_after_join(2000) == 8
