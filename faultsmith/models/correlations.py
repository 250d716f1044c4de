"""Pearson correlations between all features."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.models.scaler import Scaler
from faultsmith.schema import FEATURES
from faultsmith.session import create_small_dataframe


def correlate(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature pair with its correlation, which is null if either feature is constant.

    ``df`` must have no missing features. A correlation is the mean product of two standardised features.
    Each task sums these products using matrix multiplication and emits one partial sum per pair.
    """
    scaler = Scaler.fit(df, features)
    non_constant = {
        feature
        for feature, is_constant in zip(features, scaler.constant)
        if is_constant is False
    }
    pairs = create_small_dataframe(
        df.sparkSession,
        [
            (
                pair_id,
                feature_a,
                feature_b,
                scaler.row_count,
                {feature_a, feature_b} <= non_constant,
            )
            for pair_id, (feature_a, feature_b) in enumerate(
                itertools.combinations(features, 2)
            )
        ],
        "pair long, feature_a string, feature_b string, row_count long, both_vary boolean",
    )
    sums = (
        df.select(scaler.vector().alias("point"))
        .mapInArrow(_sum_products, "pair long, products double")
        .groupBy("pair")
        .agg(F.sum("products").alias("products"))
    )
    # Rounding can push the magnitude slightly above 1. Dividing corrects this and, unlike clamping, propagates NaN.
    mean_product = F.try_divide("products", "row_count")
    correlation = mean_product / F.greatest(F.abs(mean_product), F.lit(1.0))
    return pairs.join(F.broadcast(sums), "pair", "left").select(
        "feature_a",
        "feature_b",
        "row_count",
        F.when(F.col("both_vary"), correlation).alias("correlation"),
    )


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
        for batch in batches
        if len(batch)
    )
    gram_matrix = sum(matrix.T @ matrix for matrix in matrices)
    if np.ndim(gram_matrix):
        upper_triangle = gram_matrix[np.triu_indices_from(gram_matrix, 1)]
        yield pa.record_batch(
            {"pair": np.arange(len(upper_triangle)), "products": upper_triangle}
        )
