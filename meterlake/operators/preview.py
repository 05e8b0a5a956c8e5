"""Helpers for previewing tables and smoke testing a new cluster."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col


def preview(df: DataFrame, limit: int = 100, order_by: Iterable[str] = ()) -> DataFrame:
    """Return up to `limit` rows. Ordering makes the result repeatable but requires a full scan."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return (df.orderBy(*sort_cols) if sort_cols else df).limit(limit)


def with_offsets(
    df: DataFrame, column: str, offsets: Iterable[int] = (10, 20)
) -> DataFrame:
    """Add a plus_N column, equal to `column` + N, for each offset N."""
    return df.withColumns(
        {f"plus_{offset}": col(column) + offset for offset in offsets}
    )


def generate_smoke_test_rows(
    spark: SparkSession, num_rows: int = 1_000_000
) -> DataFrame:
    """Generate rows that exercise a cluster's executors without accessing storage."""
    return with_offsets(spark.range(num_rows), "id")
