"""Row hashes and order-independent fingerprints for groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.values import float_columns, quoted

CHECKSUM_COLUMNS = ("row_count", "_hash_sum_1", "_hash_sum_2")


def row_hash(df: DataFrame, columns: Sequence[str], salt: int = 0) -> Column:
    """Return a 64-bit hash of ``columns`` for each row, treating null and NaN as equal."""
    float_cols = set(float_columns(df))
    # xxhash64 skips nulls, so encode them explicitly to keep (null, 1) and (1, null) from colliding.
    hash_inputs = [
        (
            f"coalesce({quoted(name)}, double('nan'))"
            if name in float_cols
            else f"isnull({quoted(name)}), {quoted(name)}"
        )
        for name in columns
    ]
    return F.expr(f"xxhash64({salt}, {', '.join(hash_inputs)})")


def checksum_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the ``CHECKSUM_COLUMNS`` aggregates: a row count and two exact sums of independent row hashes.

    Sums can be merged in any order, including across groups, and unlike XOR they do not cancel out duplicate rows.
    """
    count_col, *sum_cols = CHECKSUM_COLUMNS
    return [F.count("*").alias(count_col)] + [
        F.sum(row_hash(df, columns, salt).cast("decimal(28, 0)")).alias(name)
        for salt, name in enumerate(sum_cols)
    ]


def fingerprint() -> Column:
    """Return the SHA-256 digest of ``CHECKSUM_COLUMNS`` as 64 hex digits."""
    return F.sha2(F.concat_ws("/", *CHECKSUM_COLUMNS), 256)
