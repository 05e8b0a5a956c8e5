"""Hourly pickup forecasts per zone, based on citywide weekly seasonality and zone shares."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, median, minute

from meterlake.columns import PICKUP, PICKUP_ZONE, ZONE_ID
from meterlake.days import DayRange
from meterlake.functions.clock import (
    add_minutes,
    hour_of_week,
    hour_start,
    start_of_day,
)
from meterlake.functions.numbers import explode_range
from meterlake.operators.spines import minute_spine
from meterlake.scratch import materialize

# Smoothing prior: at this many expected trips for an hour, zone and city patterns weigh equally.
_PRIOR_TRIPS = 5


def count_hourly_pickups(trips: DataFrame, days: DayRange) -> DataFrame:
    """Count actual_trips per zone and hour_start in the date range, omitting empty hours."""
    return (
        trips.filter(days.covers_time(col(PICKUP)))
        .groupBy(
            col(PICKUP_ZONE).alias(ZONE_ID), hour_start(PICKUP).alias("hour_start")
        )
        .agg(count("*").alias("actual_trips"))
    )


def build_zone_hour_grid(zones: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per zone and hour_start in the date range."""
    grid_df = zones.withColumn("hour", explode_range(len(days) * 24))
    start_time = add_minutes(start_of_day(lit(days.first)), col("hour") * 60)
    return grid_df.select(ZONE_ID, start_time.alias("hour_start"))


@dataclass(frozen=True)
class DemandForecast:
    """A seasonal forecast: the citywide hour-of-week baseline times the zone's hour-of-day share.

    The baseline is a median across weeks, so it is robust to missing days and outliers.
    """

    city_rhythm: DataFrame
    zone_shares: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, train_days: DayRange) -> "DemandForecast":
        """Fit the model on the pickups within `train_days`."""
        hourly_df = materialize(count_hourly_pickups(trips, train_days))
        city_df = materialize(_compute_city_seasonality(hourly_df, train_days))
        return cls(
            city_df.drop("trips"), materialize(_compute_zone_shares(hourly_df, city_df))
        )

    def predict(self, grid_df: DataFrame) -> DataFrame:
        """Add forecast_trips to each (zone, hour_start) row. Zones without history get 0."""
        forecast = coalesce(col("usual_trips") * col("share"), lit(0.0))
        return (
            grid_df.withColumn("week_hour", hour_of_week("hour_start"))
            .withColumn("hour", hour("hour_start"))
            .join(self.city_rhythm, "week_hour", "left")
            .join(self.zone_shares, [ZONE_ID, "hour"], "left")
            .select(*grid_df.columns, forecast.alias("forecast_trips"))
        )


def _compute_city_seasonality(hourly_df: DataFrame, train_days: DayRange) -> DataFrame:
    """Compute median and total citywide trips per hour of the week. Empty hours count as 0."""
    hour_spine_df = minute_spine(hourly_df.sparkSession, train_days).filter(
        minute("date") == 0
    )
    return (
        hourly_df.select("hour_start", "actual_trips")
        .union(hour_spine_df.select("date", lit(0)))
        .groupBy("hour_start")
        .agg(F.sum("actual_trips").alias("trips"))
        .groupBy(hour_of_week("hour_start").alias("week_hour"))
        .agg(median("trips").alias("usual_trips"), F.sum("trips").alias("trips"))
    )


def _compute_zone_shares(hourly_df: DataFrame, city_df: DataFrame) -> DataFrame:
    """Compute each zone's share of city trips by hour of day, shrunk toward its overall share."""
    by_hour = city_df.withColumn("hour", col("week_hour") % 24).groupBy("hour")
    by_zone_hour = hourly_df.withColumn("hour", hour("hour_start")).groupBy(
        ZONE_ID, "hour"
    )
    counts_df = (
        hourly_df.select(ZONE_ID)
        .distinct()
        .withColumn("hour", explode_range(24))
        .join(
            by_zone_hour.agg(F.sum("actual_trips").alias("trips")),
            [ZONE_ID, "hour"],
            "left",
        )
        .join(by_hour.agg(F.sum("trips").alias("city_trips")), "hour")
        .fillna(0, "trips")
    )
    zone_window = Window.partitionBy(ZONE_ID)
    overall_share = F.sum("trips").over(zone_window) / F.sum("city_trips").over(
        zone_window
    )
    lift = (col("trips") + _PRIOR_TRIPS) / (
        overall_share * col("city_trips") + _PRIOR_TRIPS
    )
    return counts_df.select(ZONE_ID, "hour", (overall_share * lift).alias("share"))
