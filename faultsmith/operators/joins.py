"""Lookup joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.session import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 250_000
MAX_HOT_KEYS = 100_000

_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per join key and may grow with the data.

    The lookup table is checkpointed and its size estimated. If it is small, it is broadcast to avoid shuffling
    ``rows``. Otherwise both sides are shuffled, with hot keys salted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    if _size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(rows, lookup_df, list(keys), how)


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count; other keys use a single salt value.

    Any key excluded by the hot key limit accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    salt_count = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(get_shuffle_partitions(rows.sparkSession)),
    )
    frequent_keys = rows.groupBy(*keys).count().where(F.col("count") > ROWS_PER_SALT)
    top_keys = frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    # Struct equality treats null fields as equal, so skewed null keys are salted too.
    hot_keys = F.broadcast(
        checkpoint_dataframe(
            top_keys.select(F.struct(*keys).alias("_key"), salt_count.alias("_salts"))
        )
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.join(hot_keys, F.struct(*keys) == F.col("_key"), "left")
            .fillna({"_salts": 1})
            .drop("_key")
        )

    # Salt by source partition ID, which is stable across task retries and also distributes duplicate rows.
    salted_df = add_salt_count(rows).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), "_salts")
    )
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
