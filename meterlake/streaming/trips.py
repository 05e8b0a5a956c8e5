"""Streaming jobs that incrementally maintain tables from the trip stream.

No job uses a watermark, because it would drop backfilled rows that arrive after later days. Each
job merges a batch into the affected day partitions, so data may arrive out of order. To limit the
number of affected partitions, most jobs accept only timely rows: those picked up on their source
date or in the preceding week. All other rows go to a quarantine table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, timestamp_micros, to_date, unix_micros

from meterlake.columns import FILE_KEY, LOAD_DATE, PICKUP, PICKUP_ZONE
from meterlake.functions.clock import MICROS_PER_MINUTE, from_micros, to_micros
from meterlake.functions.measures import (
    REVENUE_CENTS,
    TRIP_COUNT,
    rollup_aggregates,
    revenue,
    trip_aggregates,
)
from meterlake.functions.numbers import floor_div
from meterlake.operators.periods import merge_intervals
from meterlake.operators.row_ids import without_origin
from meterlake.reports.labels import with_borough
from meterlake.scratch import materialized
from meterlake.sources.catalog import collect_distinct_days, rebalance_by
from meterlake.streaming.job import Sink, StreamJob
from meterlake.streaming.sinks import (
    BatchJournal,
    append_deduplicated,
    merge_by_day,
    upsert_by_day,
)

DAILY_SUMMARY = "daily_summary"
ZONE_WINDOWS = "zone_windows"
UNIQUE_TRIPS = "unique_trips"
BUSY_PERIODS = "busy_periods"

MAX_DAYS_LATE = 7


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected by a table's job."""
    return f"{table}_untimely"


def keep_daily_summary(job: StreamJob, trips: DataFrame, zones: DataFrame) -> None:
    """Maintain trip counts and revenue per pickup day, borough and payment type, including late data.

    There is no watermark: the state has one small row per group, and any day may still be updated.
    """
    keys = ("pickup_day", "borough", "payment_type")
    summary_df = (
        with_borough(trips.withColumn("pickup_day", to_date(PICKUP)), zones)
        .groupBy(*keys)
        .agg(*trip_aggregates(), F.max("source_date").alias("last_source_date"))
        .select(*keys, TRIP_COUNT, revenue(), "last_source_date")
    )
    job.run(upsert_by_day(job, DAILY_SUMMARY, summary_df, "pickup_day", keys))


def keep_zone_windows(
    job: StreamJob,
    trips: DataFrame,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> None:
    """Maintain pickup counts and revenue per zone and sliding window, including open windows."""
    keys = ("window_start", "window_end", PICKUP_ZONE)
    window = F.window(timestamp_micros(to_micros(PICKUP)), length, slide)
    window_bounds = [
        from_micros(unix_micros(f"window.{bound}")) for bound in ("start", "end")
    ]

    def select_output_columns(totals_df: DataFrame) -> DataFrame:
        window_day = to_date("window_start").alias("window_day")
        return totals_df.select(*keys, TRIP_COUNT, revenue(), REVENUE_CENTS, window_day)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals_df = batch_df.groupBy(window, PICKUP_ZONE).agg(*trip_aggregates())
        return select_output_columns(
            totals_df.withColumns(dict(zip(keys, window_bounds)))
        )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return select_output_columns(
            existing_df.unionByName(updates_df).groupBy(*keys).agg(*rollup_aggregates())
        )

    timely_df, quarantine_sink = _split_by_timeliness(trips, ZONE_WINDOWS)
    pickups_df = timely_df.select(PICKUP_ZONE, PICKUP, "total_amount")
    job.run(
        quarantine_sink,
        merge_by_day(
            job, ZONE_WINDOWS, pickups_df, "window_day", aggregate_batch, merge_totals
        ),
    )


def keep_unique_trips(job: StreamJob, trips: DataFrame) -> None:
    """Deduplicate trips across batches, appending only the first occurrence of each record."""
    timely_df, quarantine_sink = _split_by_timeliness(trips, UNIQUE_TRIPS)
    records_df = timely_df.drop(*FILE_KEY, LOAD_DATE).withColumn(
        "pickup_day", to_date(PICKUP)
    )
    job.run(
        quarantine_sink,
        append_deduplicated(job, UNIQUE_TRIPS, records_df, "pickup_day"),
    )


def keep_busy_periods(
    job: StreamJob, trips: DataFrame, max_gap_minutes: int = 10
) -> None:
    """Sessionize each zone's pickups into busy periods. A late trip may extend one or merge two.

    A session window would send all of a zone's trips through one task, and would not emit open
    periods. Instead, each batch is pre-aggregated into time slots shorter than the gap, which cannot
    span a session boundary. These are merged with the stored periods recent enough to be affected.
    """
    warehouse = job.warehouse
    journal = BatchJournal(job, BUSY_PERIODS)
    gap_micros = max_gap_minutes * MICROS_PER_MINUTE
    earliest_affected = to_date(
        from_micros(to_micros(F.min("first_pickup")) - gap_micros)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            _aggregate_pickup_slots(batch_df, gap_micros), reader=warehouse.spark
        ) as slots_df:
            start_day = slots_df.agg(earliest_affected).first()[0]
            if start_day is None:
                return
            recent_df = warehouse.read(BUSY_PERIODS).filter(
                col("last_day") >= start_day
            )
            intervals_df = recent_df.select(slots_df.columns).union(slots_df)
            periods_df = journal.settle(
                batch_id, _merge_busy_periods(intervals_df, gap_micros)
            )
        warehouse.replace_partitions(
            BUSY_PERIODS, rebalance_by(periods_df, "last_day"), ["last_day"]
        )
        # Periods that now end on a later day may leave a stale partition that was not overwritten.
        affected_days = {
            day for day in warehouse.days(BUSY_PERIODS, "last_day") if day >= start_day
        }
        stale_days = affected_days - collect_distinct_days(periods_df, "last_day")
        warehouse.clear_days(BUSY_PERIODS, "last_day", stale_days)

    timely_df, quarantine_sink = _split_by_timeliness(trips, BUSY_PERIODS)
    pickups_df = timely_df.dropna(subset=PICKUP_ZONE).select(
        PICKUP_ZONE, PICKUP, "total_amount"
    )
    warehouse.ensure_table(
        BUSY_PERIODS,
        _merge_busy_periods(
            _aggregate_pickup_slots(pickups_df, gap_micros), gap_micros
        ).schema,
        ["last_day"],
    )
    job.run(quarantine_sink, Sink(BUSY_PERIODS, pickups_df, write_batch))


def _aggregate_pickup_slots(pickups_df: DataFrame, gap_micros: int) -> DataFrame:
    return (
        pickups_df.groupBy(
            PICKUP_ZONE, floor_div(to_micros(PICKUP), gap_micros).alias("slot")
        )
        .agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            *trip_aggregates(),
        )
        .drop("slot")
    )


def _merge_busy_periods(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    periods_df = merge_intervals(
        intervals_df,
        PICKUP_ZONE,
        "first_pickup",
        "last_pickup",
        gap_micros,
        rollup_aggregates(),
    )
    return periods_df.select("*", revenue(), to_date("last_pickup").alias("last_day"))


def _split_by_timeliness(trips: DataFrame, table: str) -> tuple[DataFrame, Sink]:
    """Return the timely rows and a sink that writes all other rows to the quarantine table."""
    trips = without_origin(trips)
    days_late = datediff("source_date", to_date(PICKUP))
    is_timely = days_late.isNotNull() & days_late.between(0, MAX_DAYS_LATE)
    return trips.filter(is_timely), Sink(
        quarantine_table_name(table), trips.filter(~is_timely)
    )
