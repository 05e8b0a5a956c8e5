"""Taxi demand reports by time and location. All timestamps are local wall-clock time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    hour,
    lit,
    map_from_entries,
    rank,
    stack,
    struct,
    to_date,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from meterlake.columns import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ZONE_ID
from meterlake.days import DayRange
from meterlake.functions import clock
from meterlake.functions.dates import iso_year, week_start
from meterlake.functions.measures import TRIP_COUNT
from meterlake.functions.numbers import explode_range, floor_div, sum_where
from meterlake.operators.asof import asof_join_forward
from meterlake.operators.peaks import find_peak_windows
from meterlake.operators.running import with_running_total
from meterlake.reports.labels import with_borough
from meterlake.scratch import materialize


def weekly_growth(trips: DataFrame) -> DataFrame:
    """Return each zone's trip count, week-over-week growth and rank per ISO week."""
    weekly_counts = (
        trips.dropna(subset=[PICKUP, PICKUP_ZONE])
        .groupBy(PICKUP_ZONE, week_start(PICKUP).alias("week_start"))
        .agg(count("*").alias(TRIP_COUNT))
    )
    zone_window = Window.partitionBy(PICKUP_ZONE).orderBy(unix_date("week_start"))
    previous_count = F.sum(TRIP_COUNT).over(zone_window.rangeBetween(-7, -7))
    rank_window = Window.partitionBy("week_start").orderBy(desc(TRIP_COUNT))
    return weekly_counts.select(
        PICKUP_ZONE,
        "week_start",
        iso_year("week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        TRIP_COUNT,
        coalesce(previous_count, lit(0)).alias("previous_count"),
        ((col(TRIP_COUNT) - previous_count) / previous_count).alias("growth"),
        rank().over(rank_window).alias("week_rank"),
    )


def trips_under_way(trips: DataFrame, days: DayRange) -> DataFrame:
    """Count the trips in progress at the start of each minute, and those starting or ending in it.

    Each trip emits two events, +1 and -1, regardless of duration. Their running total is the number
    of concurrent trips. All events before the first day are bucketed into minute -1.
    """
    start_time = clock.start_of_day(lit(days.first))
    valid_trips = trips.filter(col(DROPOFF) > col(PICKUP))
    per_minute = materialize(
        _count_trip_events_per_minute(
            valid_trips, start_time, len(days) * clock.MINUTES_PER_DAY
        )
    )
    net_change = col("started") - col("ended")
    day = floor_div("minute", clock.MINUTES_PER_DAY)
    cumulative = with_running_total(
        per_minute, "at_end", net_change, order="minute", segment=day
    )
    return cumulative.filter(col("minute") >= 0).select(
        clock.minute_key(clock.add_minutes(start_time, "minute")).alias("timeid"),
        (col("at_end") - net_change + col("on_the_minute")).alias("in_progress"),
        "started",
        "ended",
    )


def _count_trip_events_per_minute(
    trips: DataFrame, start_time: Column, minutes: int
) -> DataFrame:
    """Count trip starts and ends per minute from `start_time`.

    on_the_minute is the net change from events that fall exactly on the start of the minute.
    """
    delta, elapsed = col("step"), col("elapsed")
    events = _explode_trip_events(trips).select(
        when(col("is_arrival"), -1).otherwise(1).alias("step"),
        clock.micros_between(start_time, "time").alias("elapsed"),
    )
    minute_spine = trips.sparkSession.range(minutes).select(
        lit(0).alias("step"), (col("id") * clock.MICROS_PER_MINUTE).alias("elapsed")
    )
    return (
        events.unionByName(minute_spine)
        .groupBy(
            greatest(floor_div(elapsed, clock.MICROS_PER_MINUTE), lit(-1)).alias(
                "minute"
            )
        )
        .agg(
            count_if(delta > 0).alias("started"),
            count_if(delta < 0).alias("ended"),
            sum_where(elapsed % clock.MICROS_PER_MINUTE == 0, delta).alias(
                "on_the_minute"
            ),
        )
        .filter(col("minute") < minutes)
    )


def weekly_heatmap(trips: DataFrame, zones: DataFrame, days: DayRange) -> DataFrame:
    """Aggregate pickups by borough, weekday and hour over whole weeks, zero-filling empty hours."""
    weeks, remaining_days = divmod(len(days), 7)
    if remaining_days:
        raise ValueError(f"a heatmap needs whole weeks, not {len(days)} days")
    per_zone = (
        trips.filter(days.covers_time(col(PICKUP)))
        .groupBy(PICKUP_ZONE, to_date(PICKUP).alias("day"), hour(PICKUP).alias("hour"))
        .count()
    )
    hourly_counts = (
        with_borough(per_zone, zones)
        .groupBy("borough", "day", "hour")
        .agg(F.sum("count").alias("trips"))
    )
    min_trips = when(count("*") == weeks, F.min("trips")).otherwise(0)
    metrics = struct(
        F.sum("trips").alias("total"),
        F.max("trips").alias("most"),
        min_trips.alias("fewest"),
    )
    # A borough has at most 168 cells, so collect them into one map and look up each hour in it.
    grid = (
        hourly_counts.groupBy(
            "borough", (weekday("day") * 24 + col("hour")).alias("cell")
        )
        .agg(metrics.alias("figures"))
        .groupBy("borough")
        .agg(map_from_entries(collect_list(struct("cell", "figures"))).alias("cells"))
        .withColumn("cell", explode_range(clock.HOURS_PER_WEEK))
    )

    def get_metric(name: str) -> Column:
        return coalesce(try_element_at("cells", "cell")[name], lit(0))

    return grid.select(
        "borough",
        (floor_div("cell", 24) + 1).cast("int").alias("weekday"),
        (col("cell") % 24).alias("pickup_hour"),
        get_metric("total").alias(TRIP_COUNT),
        (get_metric("total") / weeks).alias("mean_trips"),
        get_metric("most").alias("max_trips"),
        get_metric("fewest").alias("min_trips"),
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per zone and hour, with a running total reset at midnight."""
    daily_window = Window.partitionBy(ZONE_ID, to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        _explode_trip_events(trips)
        .dropna()
        .groupBy(ZONE_ID, clock.hour_start("time").alias("hour_start"))
        .agg(
            count_if(~col("is_arrival")).alias("departures"),
            count_if("is_arrival").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(daily_window))
    )


def peak_hours(trips: DataFrame) -> DataFrame:
    """Find each zone's busiest 60-minute sliding window, starting at any of its pickups."""
    pickups = trips.select(PICKUP_ZONE, clock.to_micros(PICKUP).alias("at"))
    peaks = find_peak_windows(
        pickups, PICKUP_ZONE, "at", slot=clock.MICROS_PER_MINUTE, slots_per_span=60
    )
    return peaks.select(
        PICKUP_ZONE,
        clock.from_micros("peak_start").alias("peak_start"),
        col("peak_count").alias("peak_trips"),
        col("event_count").alias(TRIP_COUNT),
    )


def waits_for_next_fare(trips: DataFrame, patience_seconds: int = 3600) -> DataFrame:
    """Summarize the wait from each dropoff to the zone's next pickup, per zone and hour of day.

    Only waits of at most `patience_seconds` count as served and contribute to the wait statistics.
    """
    stacked = stack(lit(2), DROPOFF_ZONE, DROPOFF, lit(1), PICKUP_ZONE, PICKUP, lit(0))
    events = trips.select(stacked.alias(DROPOFF_ZONE, "time", "is_arrival")).dropna()
    per_timestamp = materialize(
        events.groupBy(DROPOFF_ZONE, "time").agg(
            F.sum("is_arrival").alias("count"),
            (F.min("is_arrival") == 0).alias("has_pickup"),
        )
    ).withColumn("at", clock.to_micros("time"))
    matched = asof_join_forward(
        per_timestamp.filter("count > 0").drop("has_pickup"),
        per_timestamp.filter("has_pickup"),
        key=DROPOFF_ZONE,
        time="at",
        name="next_pickup",
        slot=clock.MICROS_PER_MINUTE,
    )
    wait_seconds = (col("next_pickup") - col("at")) / clock.MICROS_PER_SECOND
    served_wait = when(wait_seconds <= patience_seconds, wait_seconds)
    served_count = sum_where(served_wait.isNotNull(), "count")
    return matched.groupBy(DROPOFF_ZONE, hour("time").alias("dropoff_hour")).agg(
        F.sum("count").alias("arrivals"),
        served_count.alias("served"),
        try_divide(F.sum(served_wait * col("count")), served_count).alias(
            "mean_wait_seconds"
        ),
        F.max(served_wait).alias("max_wait_seconds"),
    )


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a departure and an arrival event, each with a zone and timestamp."""
    departure = (lit(False), PICKUP_ZONE, PICKUP)
    arrival = (lit(True), DROPOFF_ZONE, DROPOFF)
    stacked = stack(lit(2), *departure, *arrival)
    return trips.select(stacked.alias("is_arrival", ZONE_ID, "time"))
