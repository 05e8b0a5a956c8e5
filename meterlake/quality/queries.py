"""Entry points that run the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.days import REPORTING_PERIOD, DayRange
from meterlake.operators.editions import ResentFileVersions
from meterlake.plans.dimensions import build_dimensions
from meterlake.plans.facts import with_dimension_keys
from meterlake.quality import deliveries, integrity, records
from meterlake.sources.datasets import read_dataset, read_datasets


def fact_load_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days are missing or duplicated in the fact table, according to the run log."""
    return integrity.audit_load_history(
        *read_datasets(spark, data_dir, "load_runs", "trips")
    )


def fact_orphan_keys(
    spark: SparkSession, data_dir: str, calendar: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the fact foreign key values that have no matching dimension row."""
    trips, zones = read_datasets(spark, data_dir, "trips", "zone_lookup")
    return integrity.orphan_keys(
        with_dimension_keys(trips), build_dimensions(zones, calendar)
    )


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and early rows per source date, based on their pickup dates."""
    return deliveries.lateness_by_day(read_dataset(spark, data_dir, "trips"))


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and revenue changes that reloading each resent file would cause."""
    trips, resends = read_datasets(spark, data_dir, "trips", "trip_resends")
    return deliveries.compare_resends(trips, ResentFileVersions(resends))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source dates that are missing or whose row count is far from the trailing median."""
    return deliveries.daily_volumes(read_dataset(spark, data_dir, "trips"))


def duplicate_bronze_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files whose content is stored under multiple keys."""
    return deliveries.find_duplicate_objects(
        read_dataset(spark, data_dir, "bronze_objects")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric trip column by delivery month."""
    return records.profile_numbers(read_dataset(spark, data_dir, "trips"))


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals with the sum of their charges, per source date and vendor."""
    return records.billing_gaps(read_dataset(spark, data_dir, "trips"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse, and report unmatched refunds."""
    return records.match_refunds(read_dataset(spark, data_dir, "trips"))
