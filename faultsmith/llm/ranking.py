"""Rank rows within arbitrarily large groups, ordered by a seeded hash."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.parallelism import get_shuffle_partitions


def rank_by_hash(
    df: DataFrame, key: str, group_metadata: DataFrame | None = None
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``key`` group, ordered by the hash in the ``draw`` column.

    Each group is sharded by the high bits of the hash. Rows are ranked within their shard, so only row counts are
    combined across shards. ``group_metadata`` has one row per group; its columns are added to ``df`` in the same
    join as the shard offsets.
    """
    shard_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    sharded = df.withColumn("shard", F.shiftright("draw", 64 - shard_bits))
    cum_count = F.sum("count").over(Window.partitionBy(key).orderBy("shard"))
    offsets = (
        sharded.groupBy(key, "shard")
        .count()
        .select(key, "shard", (cum_count - F.col("count")).alias("before"))
    )
    if group_metadata is not None:
        offsets = offsets.join(group_metadata, key)
    rank_in_shard = (
        F.row_number().over(Window.partitionBy(key, "shard").orderBy("draw")) - 1
    )
    ranked = sharded.withColumn("rank", rank_in_shard).join(offsets, [key, "shard"])
    return ranked.withColumn("rank", F.col("before") + F.col("rank")).drop(
        "shard", "before"
    )
