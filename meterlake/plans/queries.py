"""Batch jobs that run directly on a data directory and return their output as a DataFrame.

They write to a new namespace or bronze location in the shared directory, never to live tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.columns import CUSTOMER_SCHEMA, FILE_KEY, LOAD_DATE
from meterlake.days import REPORTING_PERIOD, SCHEDULED_YEAR_OFFSET, DayRange
from meterlake.operators.editions import ResentFileVersions
from meterlake.operators.layouts import union_by_name
from meterlake.operators.repeats import deduplicate_deliveries
from meterlake.plans import csv_loads, ingest, runs, summaries, validation, zones
from meterlake.plans.dimensions import DIM_LOCATION, build_calendar_rows
from meterlake.plans.facts import FactTable, prepare_external_trips
from meterlake.plans.snapshots import sync_table
from meterlake.scratch import new_scratch_path
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import Warehouse
from meterlake.sources.datasets import read_dataset, read_datasets
from meterlake.sources.stores import InlineFileSource

# The reporting period as requested by a scheduled job, before the year offset is applied.
REQUESTED_PERIOD = REPORTING_PERIOD.shift_ends(-SCHEDULED_YEAR_OFFSET)


def ingest_manifest(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the copy plan for the listed upstream files without downloading them."""
    plan = ingest.plan_copies(read_dataset(spark, data_dir, "upstream_files"), days)
    return plan.select(
        "file_path", "download_url", "size_bytes", "source_date", "status", "object_key"
    )


def ingest_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each eligible upstream file to its bronze object key, regardless of date."""
    plan = ingest.plan_copies(read_dataset(spark, data_dir, "upstream_files"))
    return plan.select("file_path", "object_key").dropna()


def ingest_report(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = REQUESTED_PERIOD,
    year_offset: int = SCHEDULED_YEAR_OFFSET,
) -> DataFrame:
    """Backfill the listed files from earlier years, and report copy results per day and in total."""
    listing = read_dataset(spark, data_dir, "upstream_files")
    bronze = Bronze(spark, new_scratch_path(spark, "bronze"))
    statuses = ingest.mirror_files(
        listing, InlineFileSource(), bronze, days, year_offset
    )
    return ingest.build_copy_report(statuses, days, year_offset)


def ingest_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the original files, then each resent file's latest version, and return bronze rows."""
    trips, resends = read_datasets(spark, data_dir, "trips", "trip_resends")
    bronze = Bronze(spark, new_scratch_path(spark, "bronze"))
    bronze.put_files(trips)
    bronze.put_files(ResentFileVersions(resends).latest())
    return bronze.read(schema=resends.schema).drop(LOAD_DATE)


def resolve_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged run's parameters and resolve its source date range."""
    resolved = runs.resolve_runs(read_dataset(spark, data_dir, "load_runs"))
    return resolved.select("run_id", "job_name", "status", "first_day", "last_day")


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested backfill into days, with the upstream row count for each day."""
    return runs.expand_backfill_days(
        *read_datasets(spark, data_dir, "load_runs", "trips")
    )


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone revisions into the location dimension, and return it with change details."""
    lookup, revisions = read_datasets(spark, data_dir, "zone_lookup", "zone_revisions")
    warehouse = Warehouse.scratch(spark)
    warehouse.append(DIM_LOCATION, lookup)
    return zones.merge_zone_revisions(warehouse, revisions)


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 zone history: every version with its validity period."""
    lookup, revisions = read_datasets(spark, data_dir, "zone_lookup", "zone_revisions")
    return zones.load_zone_history(Warehouse.scratch(spark), lookup, revisions)


def books_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake's books export with the database snapshot, and return the changes."""
    export, books = read_datasets(spark, data_dir, "book_exports", "books")
    warehouse = Warehouse.scratch(spark)
    warehouse.append("books", export)
    return sync_table(warehouse, "books", books, "id")


def fact_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip table, keeping the first delivery of each record."""
    warehouse = Warehouse.scratch(spark)
    trips = read_dataset(spark, data_dir, "trips")
    warehouse.overwrite("trips", deduplicate_deliveries(trips, *FILE_KEY))
    return warehouse.read("trips")


def load_facts_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact and quarantine tables, and return every source trip with its reject_reason."""
    trips, lookup = read_datasets(spark, data_dir, "trips", "zone_lookup")
    fact = FactTable(Warehouse.scratch(spark))
    validation.load_validated(
        prepare_external_trips(trips), lookup, fact, keep_delivered_code=True
    )
    valid_df = fact.read().drop("ratecodeid")
    valid_df = valid_df.withColumnRenamed(validation.DELIVERED_CODE, "ratecodeid")
    combined_df = union_by_name([valid_df, fact.warehouse.read(validation.QUARANTINE)])
    return combined_df.select(*trips.columns, validation.REJECT_REASON)


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer CSV, and return the typed and quarantined rows, one per data line."""
    lines = read_dataset(spark, data_dir, "churn_lines")
    schema = StructType.fromDDL(CUSTOMER_SCHEMA)
    warehouse = Warehouse.scratch(spark)
    tables = ("customers", "customer_quarantine")
    csv_loads.load_typed_csv(warehouse, *tables, lines, schema)
    typed_df, quarantined_df = map(warehouse.read, tables)
    combined_df = typed_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(*csv_loads.LINE_KEY, "problem", *schema.names)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the original trips by pickup day and zone, then refresh with the resent files."""
    trips, resends = read_datasets(spark, data_dir, "trips", "trip_resends")
    warehouse = Warehouse.scratch(spark)
    summaries.build_summary(warehouse, trips)
    summaries.refresh_summary(warehouse, ResentFileVersions(resends))
    return warehouse.read(summaries.ZONE_DAY_SUMMARY).select(*summaries.SUMMARY_COLUMNS)
