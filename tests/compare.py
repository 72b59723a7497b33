"""Compare Spark results with DuckDB SQL and with expected rows."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import create_small_dataframe


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_same_table(actual: pa.Table, expected: pa.Table, rtol: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Rows are aligned by sorting on the non-float, non-list columns. Null and NaN are treated as distinct.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending") for field in schema if not _is_inexact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(schema).sort_by(
        sort_keys
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        actual_col = actual_col.drop_null().to_numpy(False)
        expected_col = expected_col.drop_null().to_numpy(False)
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str | Path, rtol: float = 1e-9
) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(df.toArrow(), connection.sql(query).to_arrow_table(), rtol)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a test DataFrame with its rows spread across multiple partitions."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def run_duckdb_query(data_dir: str | Path, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def read_csv_parts(csv_dir: str | Path) -> pd.DataFrame:
    """Read a directory of CSV part files with headers into pandas, in filename order."""
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in sorted(Path(csv_dir).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
