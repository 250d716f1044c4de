"""Helpers for comparing tables regardless of row order and querying a data directory with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str | Path) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def read_report(report_dir: str | Path) -> pd.DataFrame:
    """Read and concatenate a CSV table's part files in filename order, without Spark."""
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in sorted(Path(report_dir).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats at reduced precision so rounding errors do not reorder rows."""
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_list(column.type):
            exact_keys.append(pc.binary_join(column.cast(pa.list_(pa.string())), ","))
        elif pa.types.is_floating(column.type):
            float_keys.append(pc.add(column, np.pi).cast(pa.float32(), safe=False))
        else:
            exact_keys.append(column)
    sort_keys = pa.table({str(i): key for i, key in enumerate(exact_keys + float_keys)})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name}: {len(differences)} values differ, such as {differences[:5]}"
