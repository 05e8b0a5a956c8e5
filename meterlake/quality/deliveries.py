"""Completeness, timeliness and duplication checks on the publisher's deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    least,
    length,
    lit,
    median,
    sha2,
    struct,
    to_date,
    when,
)

from meterlake.columns import FILE_KEY, PICKUP
from meterlake.functions.dates import each_day
from meterlake.functions.money import from_cents, to_cents
from meterlake.functions.numbers import sum_where
from meterlake.operators.editions import ResentFileVersions
from meterlake.scratch import materialize


def lateness_by_day(trips: DataFrame) -> DataFrame:
    """Count the rows per source date whose pickup date falls on, before or after that date."""
    lag = col("lag")
    days_late = datediff("source_date", to_date(PICKUP))
    lag_counts = trips.groupBy("source_date", days_late.alias("lag")).count()
    return lag_counts.groupBy("source_date").agg(
        F.sum("count").alias("row_count"),
        sum_where(lag == 0, "count").alias("on_time"),
        sum_where(lag > 0, "count").alias("late"),
        sum_where(lag < 0, "count").alias("early"),
        sum_where(lag.isNull(), "count").alias("undated"),
        F.max(when(lag > 0, lag)).alias("max_days_late"),
        count_if(lag > 0).alias("earlier_days_touched"),
    )


def daily_volumes(trips: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Compare each day's row count with the trailing median, from the first delivery to the last.

    The status is absent, unknown (no baseline), low (under half), high (over twice) or normal.
    """
    per_file = trips.groupBy(*FILE_KEY).count()
    daily_counts = materialize(
        per_file.groupBy("source_date").agg(
            F.sum("count").alias("row_count"), count("*").alias("file_count")
        )
    )
    bounds = daily_counts.agg(
        F.min("source_date").alias("first"), F.max("source_date").alias("last")
    )
    following_days = each_day(
        date_add("source_date", 1), date_add("source_date", baseline_days)
    )
    baselines = (
        daily_counts.select(following_days.alias("source_date"), "row_count")
        .groupBy("source_date")
        .agg(median("row_count").alias("baseline"))
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "absent")
        .when(baseline.isNull(), "unknown")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        bounds.select(each_day("first", "last").alias("source_date"))
        .join(daily_counts, "source_date", "left")
        .join(baselines, "source_date", "left")
        .fillna(0, ["row_count", "file_count"])
        .withColumn("status", status)
    )


def compare_resends(
    first_delivery: DataFrame, resends: ResentFileVersions
) -> DataFrame:
    """Count the rows kept, added and removed by the latest version of each resent file.

    Duplicate rows are counted individually.
    """
    columns = first_delivery.columns
    old_rows = resends.superseded(first_delivery).select(
        *columns, lit(False).alias("is_new")
    )
    new_rows = resends.latest().select(*columns, lit(True).alias("is_new"))
    record_counts = (
        old_rows.union(new_rows)
        .groupBy(*columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    old_count = col("old")
    new_count = col("new")
    cents = to_cents("total_amount")
    unchanged_count = least(old_count, new_count)
    return record_counts.groupBy(*FILE_KEY).agg(
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(new_count - unchanged_count).alias("added_rows"),
        F.sum(old_count - unchanged_count).alias("removed_rows"),
        from_cents(F.sum(cents * old_count)).alias("old_revenue"),
        from_cents(F.sum(cents * new_count)).alias("new_revenue"),
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return non-empty objects with duplicate content, each with the key of the earliest copy.

    Bodies are hashed map-side, so only their digests are shuffled.
    """
    content_key = ["size_bytes", "sha256"]
    digests = materialize(
        objects.select(
            "object_key",
            "stored_at",
            length("body").cast("long").alias("size_bytes"),
            sha2("body", 256).alias("sha256"),
        ).filter(col("size_bytes") > 0)
    )
    groups = digests.groupBy(*content_key).agg(
        count("*").alias("copies"),
        F.min(struct("stored_at", "object_key"))["object_key"].alias("original_key"),
    )
    duplicates = materialize(groups.filter(col("copies") > 1))
    return digests.join(duplicates, content_key).select(
        "object_key", *content_key, "copies", "original_key"
    )
