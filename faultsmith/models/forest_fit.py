"""Isolation forest training (Liu, Ting and Zhou, ICDM 2008).

Each tree needs only a few hundred rows, so the main cost at scale is sampling them uniformly from a table of
any size, independently of row order and partitioning. The trees are then fitted in parallel.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultsmith.functions.hashes import row_hash
from faultsmith.models.scaler import Scaler
from faultsmith.schema import DEFAULT_SEED
from faultsmith.session import checkpoint_dataframe

DEFAULT_TREES = 100
DEFAULT_SAMPLE_SIZE = 256
MAX_SAMPLED_ROWS = 1_000_000
ROWS_PER_BUCKET = 64
MAX_BUCKET_BITS = 18

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "node_no": pa.int64(),
        "depth": pa.int64(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "sample_rows": pa.int64(),
    }
)


def fit_forest(
    df: DataFrame,
    scaler: Scaler,
    trees: int = DEFAULT_TREES,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit an isolation forest and return one row per node.

    ``df`` must hold the complete rows that ``scaler`` was fitted on. The root is node 1 and node k has children
    2k and 2k + 1. Thresholds are in scaled units. The result is empty if there are fewer than two rows.
    """
    if trees < 1 or sample_size < 2 or trees * sample_size > MAX_SAMPLED_ROWS:
        raise ValueError(
            f"a forest needs a tree, two rows per tree, and at most {MAX_SAMPLED_ROWS} rows in all"
        )
    spark, features = df.sparkSession, scaler.features
    if scaler.row_count < 2:
        return spark.createDataFrame(NODE_SCHEMA.empty_table())

    keyed_df = df.select(*features, row_hash(df, features).alias("_key"))
    # Both broadcasts below hold at most trees * sample_size keys.
    sampled_keys = _sample_rows_per_tree(
        keyed_df, scaler.row_count, trees, min(sample_size, scaler.row_count), seed
    )
    points = (
        keyed_df.join(F.broadcast(sampled_keys), "_key", "left_semi")
        .groupBy("_key")
        .agg(*[F.min(feature).alias(feature) for feature in features])
        .select("_key", scaler.vector().alias("point"))
    )

    def fit_tree_udf(key: tuple, sample: pa.Table) -> pa.Table:
        matrix = (
            sample["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        return _fit_tree(key[0].as_py(), matrix, features, seed)

    return (
        points.join(F.broadcast(sampled_keys), "_key")
        .repartition(min(trees, spark.sparkContext.defaultParallelism), "tree_id")
        .groupBy("tree_id")
        .applyInArrow(fit_tree_udf, from_arrow_schema(NODE_SCHEMA))
    )


def _sample_rows_per_tree(
    keyed_df: DataFrame, row_count: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, independently per ``tree_id``, and return their keys.

    Each tree samples ranks, which are row positions in key order; duplicate rows have consecutive ranks.
    Row counts per key-range bucket locate each rank, so only buckets containing a sampled rank are shuffled.
    """
    rng = np.random.default_rng(seed)
    spark = keyed_df.sparkSession
    ranks = np.concatenate(
        [rng.choice(row_count, sample_size, replace=False) for _ in range(trees)]
    )
    bucket_bits = min((row_count // ROWS_PER_BUCKET + 1).bit_length(), MAX_BUCKET_BITS)
    keys = checkpoint_dataframe(keyed_df.select("_key")).withColumn(
        "bucket", F.shiftright("_key", 64 - bucket_bits)
    )
    buckets, sizes = (
        column.to_numpy()
        for column in keys.groupBy("bucket").count().toArrow().sort_by("bucket")
    )
    bucket_ends = np.cumsum(sizes)
    bucket_indices = np.searchsorted(bucket_ends, ranks, "right")
    tree_ids = np.repeat(np.arange(1, trees + 1), sample_size)
    offsets = ranks - (bucket_ends - sizes)[bucket_indices]
    draws = spark.createDataFrame(
        pa.table(
            {"tree_id": tree_ids, "bucket": buckets[bucket_indices], "offset": offsets}
        )
    )

    key_counts = (
        keys.join(F.broadcast(draws), "bucket", "left_semi")
        .groupBy("bucket", "_key")
        .count()
    )
    rank_ranges = key_counts.withColumn(
        "end", F.sum("count").over(Window.partitionBy("bucket").orderBy("_key"))
    )
    contains_rank = F.col("offset").between(
        F.col("end") - F.col("count"), F.col("end") - 1
    )
    sampled_keys = (
        rank_ranges.join(F.broadcast(draws), "bucket")
        .where(contains_rank)
        .select("tree_id", "_key")
    )
    return spark.createDataFrame(sampled_keys.toArrow())


def _fit_tree(
    tree_id: int, sample: np.ndarray, features: Sequence[str], seed: int
) -> pa.Table:
    """Fit one tree with random splits on non-constant features, until rows are isolated or max depth is reached."""
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, stack = [], [(1, sample)]
    while stack:
        node_no, points = stack.pop()
        depth = node_no.bit_length() - 1
        feature = None
        threshold = None
        if (
            depth < max_depth
            and (
                varying_columns := np.flatnonzero((points != points[0]).any(axis=0))
            ).size
        ):
            column = varying_columns[rng.integers(varying_columns.size)]
            values = points[:, column]
            low, high = values.min(), values.max()
            feature = features[column]
            threshold = min(rng.uniform(low, high), np.nextafter(high, low))
            stack += [
                (2 * node_no + 1, points[values > threshold]),
                (2 * node_no, points[values <= threshold]),
            ]
        nodes.append((tree_id, node_no, depth, feature, threshold, len(points)))
    return pa.table(list(zip(*nodes)), schema=NODE_SCHEMA)
