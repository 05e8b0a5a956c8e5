"""As-of joins: match each left row to the nearest earlier or later timestamp on the right.

Both sides are bucketed by time, unioned and sorted within each join key and bucket. This spreads a
skewed key over as many tasks as it has buckets and avoids the row explosion of a range join. Each
bucket is seeded with the latest preceding timestamp, computed from one aggregate row per bucket.

Timestamps are integers, and `slot` is the bucket size in the same unit. Both inputs are read twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, coalesce, col, isnull

from meterlake.functions.numbers import floor_div
from meterlake.operators.layouts import union_by_name


def asof_join_backward(
    left_df: DataFrame, right_df: DataFrame, key: str, time: str, name: str, slot: int
) -> DataFrame:
    """Add the latest `right_df` time at or before each left row's time, by key, or null."""
    return _asof_join(left_df, col(time), right_df, col(time), key, name, slot)


def asof_join_forward(
    left_df: DataFrame, right_df: DataFrame, key: str, time: str, name: str, slot: int
) -> DataFrame:
    """Add the earliest `right_df` time strictly after each left row's time, by key, or null."""
    # Negate the timestamps to reuse the backward join; subtracting 1 excludes exact matches.
    matched_df = _asof_join(
        left_df, -col(time) - 1, right_df, -col(time), key, name, slot
    )
    return matched_df.withColumn(name, -col(name))


def _asof_join(
    left_df: DataFrame,
    left_time: Column,
    right_df: DataFrame,
    right_time: Column,
    key: str,
    name: str,
    slot: int,
) -> DataFrame:
    left = left_df.withColumns({"_at": left_time, "_slot": floor_div(left_time, slot)})
    right = right_df.select(key, right_time.alias("_moment")).dropna()
    right = right.withColumn("_slot", floor_div("_moment", slot))

    # Seed each left bucket with the latest right timestamp from any earlier bucket.
    left_buckets = left.select(key, "_slot").distinct()
    right_max_times = right.groupBy(key, "_slot").agg(F.max("_moment").alias("_moment"))
    bucket_order = ["_slot", asc_nulls_first("_moment")]
    seeds = _answer(union_by_name([left_buckets, right_max_times]), [key], bucket_order)
    seeds = seeds.dropna().withColumnRenamed("_answer", "_moment")

    # Match within each bucket. Right rows sort first on ties, so exact matches are included.
    time_order = [coalesce("_moment", "_at"), asc_nulls_last("_moment")]
    matched_df = _answer(
        union_by_name([left, right.distinct(), seeds]), [key, "_slot"], time_order
    )
    return matched_df.drop("_at", "_slot").withColumnRenamed("_answer", name)


def _answer(union_df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Forward-fill the latest right timestamp in each partition and return only the left rows."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = union_df.withColumn("_answer", F.max("_moment").over(window))
    return filled_df.filter(isnull("_moment")).drop("_moment")
