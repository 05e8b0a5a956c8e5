"""Route-level reports. A route is a (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, row_number, when

from meterlake.columns import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE, ZONE_ID
from meterlake.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between
from meterlake.functions.measures import TRIP_COUNT, revenue, trip_aggregates
from meterlake.functions.money import AMOUNT_LIMIT, whole_cents
from meterlake.functions.numbers import finite
from meterlake.operators.order_statistics import (
    count_value_frequencies,
    ceil_fraction_position,
    compute_percentiles,
    select_values_at_positions,
)
from meterlake.scratch import materialize


def busiest_routes(
    trips: DataFrame, zones: DataFrame, per_borough: int = 10
) -> DataFrame:
    """Return each pickup borough's top routes between known zones and their share of its trips."""
    pickup_zones = zones.select(
        col(ZONE_ID).alias(PICKUP_ZONE),
        col("zone_name").alias("pickup_zone"),
        "borough",
    )
    dropoff_zones = zones.select(
        col(ZONE_ID).alias(DROPOFF_ZONE), col("zone_name").alias("dropoff_zone")
    )
    route_totals = (
        trips.groupBy(*ROUTE)
        .agg(*trip_aggregates())
        .join(pickup_zones, PICKUP_ZONE)
        .join(dropoff_zones, DROPOFF_ZONE)
    )
    borough_window = Window.partitionBy("borough")
    ranked_routes = route_totals.select(
        "borough",
        row_number()
        .over(borough_window.orderBy(desc(TRIP_COUNT), *ROUTE))
        .alias("position"),
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        TRIP_COUNT,
        (col(TRIP_COUNT) / F.sum(TRIP_COUNT).over(borough_window)).alias("share"),
        revenue(),
    )
    return ranked_routes.filter(col("position") <= per_borough)


def travel_times(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles per route, and mean speed where distances are valid."""
    valid_trips = trips.dropna(subset=list(ROUTE)).filter(col(DROPOFF) > col(PICKUP))
    duration_micros = micros_between(PICKUP, DROPOFF)
    miles = finite("trip_distance")
    percentiles = {f"p{percent}_seconds": percent for percent in percents}
    speed_aggregates = (
        F.sum(when(miles > 0, measure)).alias(name)
        for name, measure in (
            ("miles", miles),
            ("hours", duration_micros / MICROS_PER_HOUR),
        )
    )
    frequencies = count_value_frequencies(
        valid_trips, ROUTE, duration_micros, *speed_aggregates
    )
    return compute_percentiles(frequencies, ROUTE, percentiles).select(
        *ROUTE,
        col("group_size").alias(TRIP_COUNT),
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
        (col("miles") / col("hours")).alias("mean_mph"),
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 10, spreads: int = 3, min_spread_cents: int = 100
) -> DataFrame:
    """Return the trips whose fare is more than `spreads` IQRs outside their route's quartiles.

    The interquartile range (IQR) has a floor, or every deviation from a flat fare would be flagged.
    Routes with fewer than `min_trips` trips have no reliable baseline and are skipped.
    """
    fare = col("fare_amount")
    valid_trips = trips.dropna(subset=list(ROUTE)).filter(
        (fare > 0) & (fare < AMOUNT_LIMIT)
    )
    fares = valid_trips.select(*ROUTE, PICKUP, whole_cents(fare).alias("fare_cents"))
    fare_cents = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    positions = {
        "q1_cents": ceil_fraction_position(1, 4),
        "q3_cents": ceil_fraction_position(3, 4),
    }
    quartiles = select_values_at_positions(
        count_value_frequencies(fares, ROUTE, fare_cents), ROUTE, positions
    )
    baselines = materialize(
        quartiles.filter(col("group_size") >= min_trips).drop("group_size")
    )
    iqr_margin = spreads * greatest(q3 - q1, lit(min_spread_cents))
    outlier_side = when(fare_cents < q1 - iqr_margin, "low").when(
        fare_cents > q3 + iqr_margin, "high"
    )
    return (
        fares.join(baselines, list(ROUTE))
        .withColumn("side", outlier_side)
        .dropna(subset="side")
    )
