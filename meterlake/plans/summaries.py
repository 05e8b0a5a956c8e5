"""Maintain a summary by pickup day and zone, refreshed incrementally when source files are resent.

A second table stores partial aggregates per source file. A refresh replaces the partials of the
resent files and re-aggregates the affected days, so it reads only the resent trips.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from meterlake.columns import FILE_KEY, PICKUP, PICKUP_ZONE
from meterlake.functions.measures import (
    TRIP_COUNT,
    rollup_aggregates,
    revenue,
    trip_aggregates,
)
from meterlake.functions.numbers import finite
from meterlake.operators.editions import PUBLISHED_AT, ResentFileVersions
from meterlake.scratch import materialized
from meterlake.sources.catalog import (
    Warehouse,
    collect_distinct_days,
    rebalance_by,
    day_partition_filter,
)

ZONE_DAY_SUMMARY = "zone_day_summary"
_DAY = "pickup_day"
SUMMARY_COLUMNS = (_DAY, PICKUP_ZONE, TRIP_COUNT, "revenue", "max_total")


def partials_table_name(table: str) -> str:
    """Return the name of the table that stores a summary's per-file partial aggregates."""
    return f"{table}_parts"


def build_summary(
    warehouse: Warehouse, trips: DataFrame, table: str = ZONE_DAY_SUMMARY
) -> None:
    """Fully rebuild the summary of trip count, revenue and max total, partitioned by pickup day."""
    initial_versions = trips.withColumn(PUBLISHED_AT, lit(None).cast("timestamp_ntz"))
    with materialized(_parts(initial_versions)) as partials:
        for name, df in _build_summary_tables(table, partials):
            warehouse.overwrite(name, rebalance_by(df, _DAY), [_DAY])


def refresh_summary(
    warehouse: Warehouse, resends: ResentFileVersions, table: str = ZONE_DAY_SUMMARY
) -> set[date | None]:
    """Recompute and return the pickup days affected by old or new rows of the resent files.

    File versions older than the stored one are ignored. Days are re-aggregated from their partials
    because a maximum cannot be retracted. The partials table is written last, so an interrupted
    refresh is safe to retry.
    """
    file_key = list(FILE_KEY)
    existing = warehouse.read(partials_table_name(table))
    incoming = resends.files.withColumnRenamed(PUBLISHED_AT, "offered_at")
    stale = existing.join(incoming, file_key).filter(
        col(PUBLISHED_AT) > col("offered_at")
    )
    with materialized(
        _parts(resends.latest()).join(stale, file_key, "left_anti")
    ) as updates:
        replaced = updates.select(*file_key).distinct()
        affected_days = collect_distinct_days(
            existing.join(replaced, file_key, "left_semi").unionByName(updates), _DAY
        )
        unchanged = existing.filter(day_partition_filter(_DAY, affected_days)).join(
            replaced, file_key, "left_anti"
        )
        with materialized(unchanged.unionByName(updates)) as partials:
            empty_days = affected_days - collect_distinct_days(partials, _DAY)
            for name, df in _build_summary_tables(table, partials):
                warehouse.replace_partitions(name, rebalance_by(df, _DAY), [_DAY])
                warehouse.clear_days(name, _DAY, empty_days)
    return affected_days


def _parts(trips: DataFrame) -> DataFrame:
    grouped = trips.groupBy(
        *FILE_KEY, PUBLISHED_AT, to_date(PICKUP).alias(_DAY), PICKUP_ZONE
    )
    return grouped.agg(
        *trip_aggregates(), F.max(finite("total_amount")).alias("max_total")
    )


def _build_summary_tables(
    table: str, partials: DataFrame
) -> list[tuple[str, DataFrame]]:
    totals = partials.groupBy(_DAY, PICKUP_ZONE).agg(
        *rollup_aggregates(), F.max("max_total").alias("max_total")
    )
    summary = totals.select("*", revenue()).select(*SUMMARY_COLUMNS)
    return [(table, summary), (partials_table_name(table), partials)]
