"""Top-N row selection that scales to any number of partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number


def get_top_rows(
    df: DataFrame, value_col: str, tie_breakers: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows by `value_col` (must be non-null), with a 1-based `position`.

    A plain sort and limit sends each partition's top rows to one task, which can mean billions of
    rows for a high limit on a large table. Instead, count the values first to find the cutoff, then
    sort only the rows at or above it. Both windows process at most `limit` rows.
    """
    top_values = df.groupBy(value_col).count().orderBy(desc(value_col)).limit(limit)
    rows_above = F.sum("count").over(Window.orderBy(desc(value_col))) - col("count")
    cutoff = (
        top_values.withColumn("above", rows_above)
        .filter(col("above") < limit)
        .agg(F.min(value_col))
    )
    sort_cols = [desc(value_col), *tie_breakers]
    top_rows = (
        df.filter(col(value_col) >= cutoff.scalar()).orderBy(*sort_cols).limit(limit)
    )
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )
