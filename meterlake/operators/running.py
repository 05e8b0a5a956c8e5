"""Running totals over a series that is too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterlake.operators.joins import join_groups


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: str,
    segment: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value` per key, including rows tied with the current row.

    `segment` partitions the series and must be non-decreasing in `order`, e.g. a timestamp's date.
    Segments are summed in parallel, and only their totals pass through a single task per key.
    The input is read twice.
    """
    df = df.withColumn("_segment", segment)
    segment_keys = [*keys, "_segment"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_offsets = (
        df.groupBy(*segment_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *segment_keys,
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias("_carried")
        )
    )
    running_sum = F.sum(value).over(Window.partitionBy(*segment_keys).orderBy(order))
    result = join_groups(df, segment_offsets, segment_keys).withColumn(
        output_col, col("_carried") + running_sum
    )
    return result.drop("_segment", "_carried")
