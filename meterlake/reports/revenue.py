"""Revenue reports by location, time period and payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    grouping_id,
    least,
    lit,
    month,
    to_date,
    trunc,
    when,
    year,
)

from meterlake.columns import DROPOFF, PICKUP, PICKUP_ZONE, ROUTE, ZONE_ID
from meterlake.days import DayRange
from meterlake.functions.clock import MICROS_PER_MINUTE, start_of_day, to_micros
from meterlake.functions.dates import each_day
from meterlake.functions.measures import (
    REVENUE_CENTS,
    TRIP_COUNT,
    rollup_aggregates,
    revenue,
    trip_aggregates,
)
from meterlake.functions.money import from_cents
from meterlake.functions.numbers import finite, is_finite, whole_code
from meterlake.operators.asof import asof_join_backward
from meterlake.operators.joins import join_groups, with_label
from meterlake.operators.top import get_top_rows
from meterlake.plans.dimensions import CREDIT_CARD
from meterlake.reports.labels import with_borough, with_zone_names
from meterlake.reports.star import DASHBOARD_ROWS
from meterlake.scratch import materialize

_PAYMENT_COLUMNS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown_payment",
    6: "voided_trip",
}


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips and revenue by pickup day, month, year and total. `grain` gives the level."""
    date_parts = {
        "pickup_year": year("day"),
        "pickup_month": month("day"),
        "pickup_day": dayofmonth("day"),
    }
    grains = lit(["day", "month", "year", "total"])
    return (
        trips.groupBy(to_date(PICKUP).alias("day"))
        .agg(*trip_aggregates())
        .withColumns(date_parts)
        .rollup(*date_parts)
        .agg(grains[bit_count(grouping_id())].alias("grain"), *rollup_aggregates())
        .select("grain", *date_parts, TRIP_COUNT, revenue())
    )


def payment_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute all subtotals by pickup borough, payment type and rate code.

    `rolled_up` is the grouping ID bitmask of the aggregated dimensions (borough = 4, payment
    type = 2, rate code = 1). It distinguishes a subtotal from a null in the data.
    """
    dimension_cols = ("borough", "payment_type", "ratecodeid")
    normalized_trips = trips.withColumn("ratecodeid", whole_code("ratecodeid"))
    preaggregated = normalized_trips.groupBy(*ROUTE, "payment_type", "ratecodeid").agg(
        *trip_aggregates()
    )
    return (
        with_borough(preaggregated, zones)
        .cube(*dimension_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct(*ROUTE).alias("route_count"),
            *rollup_aggregates(),
        )
        .select("rolled_up", *dimension_cols, TRIP_COUNT, "route_count", revenue())
    )


def payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each pickup zone's trips by payment type and compute the share paid by card."""
    payment_type = col("payment_type")
    counts = trips.groupBy(PICKUP_ZONE).agg(
        *(
            count_if(payment_type == code).alias(name)
            for code, name in _PAYMENT_COLUMNS.items()
        ),
        count_if(payment_type.isNull() | ~payment_type.isin(*_PAYMENT_COLUMNS)).alias(
            "unlisted"
        ),
        count("*").alias(TRIP_COUNT),
        (count_if(payment_type == CREDIT_CARD) / count("*")).alias("card_share"),
    )
    labeled_counts = with_label(
        counts, PICKUP_ZONE, zones.select(ZONE_ID, "zone_name"), "zone_name"
    )
    return labeled_counts.select(PICKUP_ZONE, "zone_name", *counts.columns[1:])


def tips_by_distance(
    trips: DataFrame, zones: DataFrame, last_band: int = 20
) -> DataFrame:
    """Aggregate card tips by pickup borough and one-mile band. The last band is open-ended."""
    tip, fare, miles = map(finite, ("tip_amount", "fare_amount", "trip_distance"))
    zone_totals = (
        trips.filter(
            (col("payment_type") == CREDIT_CARD)
            & (fare > 0)
            & (tip >= 0)
            & (miles >= 0)
        )
        .groupBy(
            PICKUP_ZONE, least(miles, lit(last_band)).cast("int").alias("mile_band")
        )
        .agg(
            count("*").alias("trips"),
            count_if(tip > 0).alias("tipped"),
            F.sum(tip).alias("tips"),
            F.sum(fare).alias("fares"),
        )
    )
    return (
        with_borough(zone_totals, zones)
        .groupBy("borough", "mile_band")
        .agg(
            F.sum("trips").alias(TRIP_COUNT),
            F.sum("tipped").alias("tipped_count"),
            (F.sum("tips") / F.sum("trips")).alias("mean_tip"),
            (F.sum("tips") / F.sum("fares")).alias("tip_rate"),
        )
    )


def dearest_trips(
    trips: DataFrame, zones: DataFrame, limit: int = DASHBOARD_ROWS
) -> DataFrame:
    """Return the top trips by total_amount, ranked from 1, with their zone names."""
    detail_cols = (PICKUP, DROPOFF, *ROUTE)
    valid_trips = trips.filter(is_finite("total_amount")).select(
        "total_amount", *detail_cols
    )
    tie_breakers = [asc_nulls_last(name) for name in detail_cols]
    return with_zone_names(
        get_top_rows(valid_trips, "total_amount", tie_breakers, limit), zones
    )


def rolling_revenue(trips: DataFrame, zones: DataFrame, days: DayRange) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue per zone for every date in `days`."""
    daily_totals = (
        trips.filter(days.covers_time(col(PICKUP)))
        .groupBy(col(PICKUP_ZONE).alias(ZONE_ID), to_date(PICKUP).alias("pickup_day"))
        .agg(*trip_aggregates())
    )
    date_spine = zones.select(
        ZONE_ID, each_day(lit(days.first), lit(days.last)).alias("pickup_day")
    )
    rolling_window = (
        Window.partitionBy(ZONE_ID).orderBy("pickup_day").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy(ZONE_ID, trunc("pickup_day", "month")).orderBy(
        "pickup_day"
    )
    return date_spine.join(daily_totals, [ZONE_ID, "pickup_day"], "left").select(
        ZONE_ID,
        "pickup_day",
        coalesce(TRIP_COUNT, lit(0)).alias(TRIP_COUNT),
        revenue(),
        from_cents(F.sum(REVENUE_CENTS).over(rolling_window)).alias("revenue_7d"),
        from_cents(F.sum(REVENUE_CENTS).over(mtd_window)).alias(
            "revenue_month_to_date"
        ),
    )


def revenue_as_of(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the borough and service zone in effect at pickup time.

    The exact pickup time matters only on days when the zone changed. All other trips are
    pre-aggregated by zone and day, which keeps the input to the as-of join small.
    """
    zone_versions = zone_history.select(
        col(ZONE_ID).alias(PICKUP_ZONE),
        to_micros("valid_from").alias("since"),
        to_date("valid_from").alias("day"),
        "borough",
        "service_zone",
    )
    change_flag = lit(True).alias("changed")
    change_days = materialize(
        zone_versions.select(PICKUP_ZONE, "day", change_flag).distinct()
    )
    asof_time = when(col("changed"), col(PICKUP)).otherwise(start_of_day("day"))
    preaggregated = materialize(
        trips.withColumn("day", to_date(PICKUP))
        .join(change_days, [PICKUP_ZONE, "day"], "left")
        .groupBy(PICKUP_ZONE, asof_time.alias("moment"))
        .agg(*trip_aggregates())
        .withColumn("at", to_micros("moment"))
    )
    zone_changes = zone_versions.withColumnRenamed("since", "at")
    versioned_totals = asof_join_backward(
        preaggregated, zone_changes, PICKUP_ZONE, "at", "since", MICROS_PER_MINUTE
    )
    # Rows before the first change have a null `since`, which matches the zone's initial version.
    return (
        join_groups(versioned_totals, zone_versions, [PICKUP_ZONE, "since"], "left")
        .groupBy(
            trunc("moment", "month").alias("pickup_month"), "borough", "service_zone"
        )
        .agg(*rollup_aggregates())
        .select("pickup_month", "borough", "service_zone", TRIP_COUNT, revenue())
    )
