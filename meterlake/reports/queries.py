"""Report entry points that read their input datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.days import REPORTING_PERIOD, DayRange
from meterlake.plans.dimensions import (
    build_dimensions,
    build_payment_dimension,
    build_rate_dimension,
)
from meterlake.plans.facts import with_dimension_keys
from meterlake.plans.zones import build_zone_history
from meterlake.reports import demand, estimates, network, revenue, routes
from meterlake.sources.catalog import Warehouse
from meterlake.sources.datasets import read_dataset, read_datasets


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip counts and revenue by day, month and year, with a grand total."""
    return revenue.calendar_rollup(read_dataset(spark, data_dir, "trips"))


def payment_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals by pickup borough, payment type and rate code."""
    return revenue.payment_cube(*read_datasets(spark, data_dir, "trips", "zone_lookup"))


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pickup zone's trips by payment type."""
    return revenue.payment_mix(*read_datasets(spark, data_dir, "trips", "zone_lookup"))


def tip_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card tips by pickup borough and trip distance."""
    return revenue.tips_by_distance(
        *read_datasets(spark, data_dir, "trips", "zone_lookup")
    )


def dashboard_top_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive trips, up to the dashboard row limit."""
    return revenue.dearest_trips(
        *read_datasets(spark, data_dir, "trips", "zone_lookup")
    )


def zone_rolling_revenue(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue per zone, with no date gaps."""
    return revenue.rolling_revenue(
        *read_datasets(spark, data_dir, "trips", "zone_lookup"), days
    )


def revenue_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the zone attributes in effect at pickup time."""
    trips, zones, revisions = read_datasets(
        spark, data_dir, "trips", "zone_lookup", "zone_revisions"
    )
    return revenue.revenue_as_of(trips, build_zone_history(zones, revisions))


def weekly_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week trip growth per zone, with a ranking within each week."""
    return demand.weekly_growth(read_dataset(spark, data_dir, "trips"))


def trips_in_progress_per_minute(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Count the trips in progress at each minute."""
    return demand.trips_under_way(read_dataset(spark, data_dir, "trips"), days)


def demand_heatmap(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute average pickups by borough, weekday and hour."""
    return demand.weekly_heatmap(
        *read_datasets(spark, data_dir, "trips", "zone_lookup"), days
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of cabs per zone to identify surpluses and shortages."""
    return demand.hourly_net_flow(read_dataset(spark, data_dir, "trips"))


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's busiest 60-minute window."""
    return demand.peak_hours(read_dataset(spark, data_dir, "trips"))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a cab's wait time until the next pickup, by zone and hour."""
    return demand.waits_for_next_fare(read_dataset(spark, data_dir, "trips"))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each pickup borough."""
    return routes.busiest_routes(
        *read_datasets(spark, data_dir, "trips", "zone_lookup")
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, with exact travel-time percentiles and mean speed."""
    return routes.travel_times(read_dataset(spark, data_dir, "trips"))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare is an outlier for their route."""
    return routes.fare_outliers(read_dataset(spark, data_dir, "trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip flow graph."""
    return network.flow_rank(read_dataset(spark, data_dir, "trips"))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix from shortest paths over observed routes."""
    return network.fastest_paths(read_dataset(spark, data_dir, "trips"))


def zone_flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into districts by linking each zone to its top destination."""
    return network.flow_districts(read_dataset(spark, data_dir, "trips"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and total distinct routes and zone-minutes from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        estimates.DAILY_SKETCHES,
        estimates.build_daily_sketches(read_dataset(spark, data_dir, "trips")),
    )
    return estimates.estimate_distinct_counts(warehouse.read(estimates.DAILY_SKETCHES))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of total_amount per pickup zone."""
    return estimates.total_quantiles(read_dataset(spark, data_dir, "trips"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips."""
    return estimates.frequent_routes(read_dataset(spark, data_dir, "trips"))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 random trips per pickup zone, with sampling weights."""
    return estimates.zone_sample(read_dataset(spark, data_dir, "trips"))
