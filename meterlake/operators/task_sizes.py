"""Limit partition sizes for operations that hold all of a task's rows in memory.

Spark sizes scan partitions by compressed bytes, so a single task can receive millions of rows.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 300_000


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition to at most about ROWS_PER_TASK rows per task. Smaller inputs are left unchanged.

    If `keys` are given, rows are hash partitioned by them, so they must not be heavily skewed.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
