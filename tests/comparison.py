"""Helpers for comparing a query result with reference SQL run in DuckDB on the same data."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in `data_dir`."""
    connection = duckdb.connect()
    for dataset in Path(data_dir).glob("*.parquet"):
        files = dataset / "*.parquet" if dataset.is_dir() else dataset
        connection.read_parquet(str(files)).create_view(dataset.stem)
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: Path | str
) -> None:
    """Assert that schema and rows match the SQL result, in any row order and within float tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    connection = connect(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", actual)
    schemas = [
        [row[:2] for row in connection.sql(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    ]
    assert schemas[0] == schemas[1]
    extra_rows, missing_rows = (
        sorted(
            connection.sql(f"FROM {left} EXCEPT ALL FROM {right}").fetchall(),
            key=_sort_key,
        )
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, missing {missing_rows[:3]}"
    for got, wanted in zip(extra_rows, missing_rows):
        assert all(map(_is_close, got, wanted)), f"got {got}, expected {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
