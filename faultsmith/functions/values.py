"""Predicates and scalar column expressions.

A value is *missing* if it is null or NaN, and *finite* if it is neither missing nor infinite. A row is
*complete* if none of its values is missing or infinite.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def _finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"({quoted(name)} IS NOT NULL AND abs({quoted(name)}) < double('inf'))"


def is_finite(name: str) -> Column:
    """Return whether the value is finite. The result is never null, so it is safe to negate."""
    return F.expr(_finite_sql(name))


def finite_or_null(name: str) -> Column:
    return F.expr(f"if({_finite_sql(name)}, {quoted(name)}, NULL)")


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether a row is complete in ``columns`` (default: all). Never null, so it is safe to negate."""
    float_cols = set(float_columns(df))
    # Use one predicate per column. Given a single predicate over many rewritten columns, Spark's optimizer
    # infers a constraint for every subset of them and runs out of memory.
    predicates = [
        _finite_sql(name) if name in float_cols else f"{quoted(name)} IS NOT NULL"
        for name in columns or df.columns
    ]
    return F.expr(" AND ".join(predicates))


def filter_complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    return df.where(is_complete(df, columns))


def _missing_sql(df: DataFrame, columns: Sequence[str] | None) -> dict[str, str]:
    float_cols = set(float_columns(df))
    return {
        name: (
            f"isnull(nanvl({quoted(name)}, NULL))"
            if name in float_cols
            else f"isnull({quoted(name)})"
        )
        for name in columns or df.columns
    }


def missing_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Count the null or NaN values in ``columns`` (default: all) for each row."""
    return F.expr(
        " + ".join(
            f"bigint({predicate})" for predicate in _missing_sql(df, columns).values()
        )
    )


def missing_column_names(df: DataFrame, separator: str) -> Column:
    """Return the names of each row's null or NaN columns, in schema order, joined by ``separator``."""
    return F.concat_ws(
        separator,
        *[
            F.when(F.expr(predicate), name)
            for name, predicate in _missing_sql(df, None).items()
        ],
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = set(float_columns(df))
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def clamp_to_band(value: Column, centre: Column, band: tuple[float, float]) -> Column:
    """Clamp ``value`` between ``band[0] * centre`` and ``band[1] * centre``, preserving nulls.

    The upper bound is applied last, so it takes precedence when a negative centre inverts the bounds.
    """
    low, high = band
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, centre * low), centre * high)
    )


def linear_ramp(
    index: Column, length: Column, endpoints: tuple[float, float]
) -> Column:
    """Interpolate linearly between ``endpoints`` (inclusive) over positions ``0 .. length - 1``."""
    first, last = endpoints
    return first + (last - first) * index / F.greatest(length - 1, F.lit(1))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({quoted(timestamp_col)})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({days}))")
