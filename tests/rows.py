"""Helpers for building and inspecting small test datasets."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.columns import TRIP_SCHEMA

day = date.fromisoformat
at = datetime.fromisoformat


def make_trip(**overrides) -> dict:
    """Return a default trip record with the given field overrides."""
    defaults = {
        "source_date": day("2024-01-10"),
        "source_file": "a.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": at("2024-01-10 08:00"),
        "tpep_dropoff_datetime": at("2024-01-10 08:15"),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    return defaults | overrides


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, TRIP_SCHEMA, rows)


def write_parquet(
    path: Path, rows: Iterable[dict | tuple], schema: str = TRIP_SCHEMA
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return path


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
