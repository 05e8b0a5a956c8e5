"""Merge overlapping or nearly adjacent time intervals into continuous periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from meterlake.functions.clock import micros_between


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap_micros: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals up to `max_gap_micros` apart into one aggregated row per period.

    Each key's intervals are sorted in a single task. Pre-aggregate events to one interval per time
    slot, so that the row count depends on the time range rather than the key's event volume.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", micros_between(prev_max_end, start_col) > max_gap_micros
        )
        .withColumn("_period", count_if("_opens").over(window))
        .groupBy(key, "_period")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates
        )
        .drop("_period")
    )
