"""CLI command handlers. If a handler returns a DataFrame, it is displayed or written to Parquet."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.cli import options
from meterlake.cli.options import (
    BRONZE,
    COPY_OPTIONS,
    DATABASE_TABLE,
    DATE_RANGE_OPTIONS,
    FACT_OPTIONS,
    JDBC_URL,
    LAKEHOUSE_OPTIONS,
    RESULT_OPTIONS,
    UPSTREAM,
    WAREHOUSE_OPTIONS,
    ZONES,
    Option,
)
from meterlake.columns import LOAD_DATE, TRIP_SCHEMA
from meterlake.days import SCHEDULED_YEAR_OFFSET, parse_day
from meterlake.models import queries as model_queries
from meterlake.operators.layouts import union_by_name
from meterlake.operators.preview import generate_smoke_test_rows
from meterlake.plans import (
    compaction,
    csv_loads,
    database_jobs,
    dimensions,
    facts,
    ingest,
    ledger,
    mart,
    refiling,
    repair,
    snapshots,
    validation,
    zones,
)
from meterlake.plans import queries as plan_queries
from meterlake.quality import deliveries, integrity, records
from meterlake.quality import queries as quality_queries
from meterlake.reports import demand, estimates, network, revenue, routes, star
from meterlake.reports import queries as report_queries
from meterlake.sources.bronze import Bronze, with_file_key
from meterlake.sources.delimited import read_lines
from meterlake.sources.stores import Downloads
from meterlake.streaming import loads, trips
from meterlake.streaming.job import StreamJob

COMMANDS: dict[Callable, tuple[Option, ...]] = {}

FOLDER_QUERIES = {
    name: query
    for module in (plan_queries, quality_queries, report_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STAR_REPORTS = {
    report.__name__: report
    for report in (
        star.slice_star,
        star.hourly_revenue,
        star.zone_activity,
        revenue.calendar_rollup,
        revenue.payment_cube,
        revenue.payment_mix,
        revenue.tips_by_distance,
        revenue.dearest_trips,
        revenue.rolling_revenue,
        demand.weekly_growth,
        demand.trips_under_way,
        demand.weekly_heatmap,
        demand.hourly_net_flow,
        demand.peak_hours,
        demand.waits_for_next_fare,
        routes.busiest_routes,
        routes.travel_times,
        routes.fare_outliers,
        network.flow_rank,
        network.fastest_paths,
        network.flow_districts,
        estimates.total_quantiles,
        estimates.frequent_routes,
        estimates.zone_sample,
        deliveries.lateness_by_day,
        deliveries.daily_volumes,
        integrity.orphan_keys,
        integrity.loaded_days,
        records.profile_numbers,
        records.billing_gaps,
        records.match_refunds,
    )
}

STREAMS = {
    "facts": loads.load_arriving_trips,
    "daily-summary": trips.keep_daily_summary,
    "zone-windows": trips.keep_zone_windows,
    "unique-trips": trips.keep_unique_trips,
    "busy-periods": trips.keep_busy_periods,
}


def command(*command_options: Option) -> Callable:
    """Register a function as a CLI command with these options. Its docstring is the help text."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler] = command_options
        return handler

    return register


@command(*LAKEHOUSE_OPTIONS, *DATE_RANGE_OPTIONS)
def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Ingest a date range into bronze, then load the dimension and fact tables."""
    options.build_lakehouse(spark, args).load(args.days.shift_ends(args.year_offset))


@command(
    *LAKEHOUSE_OPTIONS,
    Option(
        "--run-date",
        type=parse_day,
        required=True,
        help="the day after the one to load",
    ),
    Option(
        "--year-offset",
        type=int,
        default=SCHEDULED_YEAR_OFFSET,
        help="default: %(default)s",
    ),
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the scheduled job: ingest and load the processing date derived from the run date."""
    options.build_lakehouse(spark, args).run_daily(args.run_date, args.year_offset)


@command(UPSTREAM, BRONZE, *DATE_RANGE_OPTIONS, *COPY_OPTIONS, *RESULT_OPTIONS)
def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy upstream Parquet files for a date range into bronze."""
    upstream = options.upstream(spark, args)
    bronze = Bronze(spark, args.bronze)
    statuses = ingest.ingest_range(
        upstream, bronze, args.days, args.year_offset, **options.get_copy_options(args)
    )
    return ingest.build_copy_report(statuses, args.days, args.year_offset).orderBy(
        LOAD_DATE
    )


@command(
    Option(
        "--listing", required=True, help="Parquet files with file_path and download_url"
    ),
    BRONZE,
    *DATE_RANGE_OPTIONS,
    *COPY_OPTIONS,
    *RESULT_OPTIONS,
)
def download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the files in a listing from their URLs into bronze."""
    listing = spark.read.parquet(args.listing)
    bronze = Bronze(spark, args.bronze)
    statuses = ingest.mirror_files(
        listing,
        Downloads(),
        bronze,
        args.days,
        args.year_offset,
        **options.get_copy_options(args),
    )
    ingest.require_all_copied(statuses)
    return ingest.build_copy_report(statuses, args.days, args.year_offset).orderBy(
        LOAD_DATE
    )


@command(UPSTREAM, BRONZE, *DATE_RANGE_OPTIONS, *RESULT_OPTIONS)
def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume an interrupted ingestion, copying only missing or mismatched files."""
    upstream = options.upstream(spark, args)
    bronze = Bronze(spark, args.bronze)
    listing = ingest.list_upstream(
        spark, upstream, args.days.shift_in_step(args.year_offset)
    )
    return ingest.resume_mirror(
        listing, upstream, bronze, args.days, args.year_offset, whole_zone=False
    )


@command(BRONZE, *DATE_RANGE_OPTIONS, *RESULT_OPTIONS)
def refile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Relocate a year-shifted backfill's files from requested-date to source-date partitions."""
    return refiling.relocate_shifted_objects(
        Bronze(spark, args.bronze), args.days, args.year_offset
    )


@command(
    ZONES,
    *WAREHOUSE_OPTIONS,
    *DATE_RANGE_OPTIONS,
    Option("--mode", choices=["append", "overwrite"], default="append"),
)
def load_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Write the location, payment, rate code and calendar dimensions."""
    warehouse = options.warehouse(spark, args)
    dimensions.load_dimensions(
        warehouse, args.zones, args.days, args.year_offset, args.mode
    )


@command(
    BRONZE,
    *FACT_OPTIONS,
    *DATE_RANGE_OPTIONS,
    Option(
        "--mode",
        choices=[mode.value for mode in facts.LoadMode],
        default="replace_days",
    ),
    Option(
        "--skip-absent", action="store_true", help="pass over days that bronze lacks"
    ),
)
def load_facts(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from bronze into the fact table."""
    facts.load_range(
        Bronze(spark, args.bronze),
        options.fact(spark, args),
        args.days,
        args.year_offset,
        args.mode,
        skip_absent=args.skip_absent,
    )


@command(BRONZE, *FACT_OPTIONS, *DATE_RANGE_OPTIONS)
def load_validated(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from bronze into the fact table, quarantining invalid trips."""
    fact = options.fact(spark, args)
    days = args.days.shift_ends(args.year_offset)
    bronze = Bronze(spark, args.bronze)
    zones_df = fact.warehouse.read(dimensions.DIM_LOCATION)
    if scans := bronze.open(bronze.present(days)).scans:
        validation.load_validated(union_by_name(scans), zones_df, fact, days)


@command(
    BRONZE,
    *FACT_OPTIONS,
    *DATE_RANGE_OPTIONS,
    Option(
        "--set-aside-unreadable",
        action="store_true",
        help="list damaged files and go on",
    ),
    *RESULT_OPTIONS,
)
def load_with_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the available bronze partitions and record every file in the load ledger."""
    bronze = Bronze(spark, args.bronze)
    days = args.days.shift_ends(args.year_offset)
    available_days = bronze.present(days, skip_absent=True)
    return ledger.load_with_ledger(
        bronze, options.fact(spark, args), available_days, args.set_aside_unreadable
    )


@command(*FACT_OPTIONS)
def repair_star(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate loads and dimension rows, and replace colliding trip ids."""
    repair.repair_star(options.fact(spark, args))


@command(
    *FACT_OPTIONS,
    Option(
        "--reloaded",
        type=parse_day,
        action="append",
        default=[],
        help="a day to publish anew",
    ),
)
def publish_mart(spark: SparkSession, args: Namespace) -> None:
    """Publish newly loaded dates to the denormalized dashboard mart."""
    mart.publish_mart(options.fact(spark, args), args.reloaded)


@command(BRONZE, *FACT_OPTIONS)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load the bronze partitions that are missing from the fact table."""
    bronze = Bronze(spark, args.bronze)
    fact = options.fact(spark, args)
    facts.load_missing_days(bronze, fact)


@command(*FACT_OPTIONS)
def extend_calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the calendar dimension to cover the pickup and dropoff dates of all loaded trips."""
    fact = options.fact(spark, args)
    dimensions.extend_calendar(fact.warehouse, fact.read())


@command(
    Option("--revisions", required=True, help="Parquet files of zone revisions"),
    *WAREHOUSE_OPTIONS,
    *RESULT_OPTIONS,
)
def merge_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections into the location dimension."""
    revisions = spark.read.parquet(args.revisions)
    return zones.merge_zone_revisions(options.warehouse(spark, args), revisions)


@command(*FACT_OPTIONS, *RESULT_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact fragmented fact table partitions into fewer, larger files."""
    return compaction.compact(options.fact(spark, args))


@command(
    Option("--csv", required=True, help="a file, or a folder of files"),
    Option("--table", required=True, help="the table's name within the namespace"),
    *WAREHOUSE_OPTIONS,
    *RESULT_OPTIONS,
)
def csv_to_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a table from CSV files with headers, reading all columns as strings."""
    return csv_loads.replace_table_from_csv(
        options.warehouse(spark, args), args.table, args.csv
    )


@command(
    Option("--csv", required=True, help="a file, or a folder of files"),
    Option("--table", required=True, help="misfits go to TABLE_quarantine"),
    Option(
        "--schema",
        required=True,
        help="the columns in order, such as 'id INT, name STRING'",
    ),
    *WAREHOUSE_OPTIONS,
    *RESULT_OPTIONS,
)
def load_typed_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files with headers into a typed table, and list lines that violate the schema."""
    warehouse = options.warehouse(spark, args)
    quarantine_table = f"{args.table}_quarantine"
    lines = read_lines(spark, args.csv)
    schema = StructType.fromDDL(args.schema)
    csv_loads.load_typed_csv(warehouse, args.table, quarantine_table, lines, schema)
    return warehouse.read(quarantine_table)


@command(
    JDBC_URL,
    DATABASE_TABLE,
    Option("--raw", required=True, help="the root of the raw zone"),
    Option("--database", required=True, help="the database's folder in the raw zone"),
    Option(
        "--key",
        help="a whole-number column to read in parallel by (default: the primary key)",
    ),
    Option("--single-file", action="store_true", help="write just TABLE.csv"),
    *RESULT_OPTIONS,
)
def export_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot a database table as CSV in the raw zone."""
    database = options.database(spark, args)
    return database_jobs.export_table(
        database, args.table, args.raw, args.database, args.key, args.single_file
    )


@command(
    JDBC_URL,
    DATABASE_TABLE,
    Option("--key", required=True, help="the table's primary key, a whole number"),
    *WAREHOUSE_OPTIONS,
    *RESULT_OPTIONS,
)
def sync_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync a database table to the lakehouse and list the changes."""
    source_df = options.database(spark, args).read(args.table, args.key)
    table_name = args.table.rpartition(".")[2]
    return snapshots.sync_table(
        options.warehouse(spark, args), table_name, source_df, args.key
    )


@command(
    JDBC_URL,
    DATABASE_TABLE,
    Option("--names", required=True, help="Parquet files with a column called name"),
    *RESULT_OPTIONS,
)
def insert_names(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert names from Parquet files into a database table, using database-generated ids."""
    names = spark.read.parquet(args.names)
    return database_jobs.insert_names(options.database(spark, args), args.table, names)


@command(
    Option("text", help="a SELECT statement"),
    Option("--jdbc-url", help="the database of the tables named below"),
    Option(
        "--database-table",
        action="append",
        default=[],
        help="SCHEMA.TABLE; may be repeated",
    ),
    *FACT_OPTIONS,
    *RESULT_OPTIONS,
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the namespace's tables and any specified database tables."""
    if args.database_table and not args.jdbc_url:
        raise ValueError("--database-table needs --jdbc-url")
    tables = options.warehouse(spark, args).read_all()
    for table in args.database_table:
        tables[table.rpartition(".")[2]] = options.database(spark, args).read(table)
    max_rows = None if args.output else star.DASHBOARD_ROWS
    return star.run_sql(spark, args.text, tables, max_rows=max_rows)


@command(
    Option("name", choices=STAR_REPORTS, metavar="NAME", help="%(choices)s"),
    *FACT_OPTIONS,
    *DATE_RANGE_OPTIONS,
    *RESULT_OPTIONS,
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or data quality check against the star schema for a date range."""
    fact = options.fact(spark, args)
    days = args.days.shift_ends(args.year_offset)
    trips_df = with_file_key(fact.read(days))
    dim_tables = dimensions.read_dimensions(fact.warehouse)
    inputs = {
        "trips": trips_df,
        "facts": trips_df,
        "zones": dim_tables[dimensions.DIM_LOCATION],
        "calendar": dim_tables[dimensions.DIM_TIME],
        "dimensions": dim_tables,
        "days": days,
    }
    report_fn = STAR_REPORTS[args.name]
    report_params = inspect.signature(report_fn).parameters
    return report_fn(
        **{name: value for name, value in inputs.items() if name in report_params}
    )


@command(
    Option("name", choices=FOLDER_QUERIES, metavar="NAME", help="%(choices)s"),
    Option(
        "--data",
        required=True,
        help="a folder with trips.parquet and the other datasets",
    ),
    *RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job, check, report or model directly against a data directory."""
    return FOLDER_QUERIES[args.name](spark, args.data)


@command(
    Option("name", choices=STREAMS),
    BRONZE,
    *WAREHOUSE_OPTIONS,
    Option(
        "--checkpoint",
        required=True,
        help="the shared folder for the stream's progress",
    ),
    Option("--interval", help="keep running, with a batch every '1 minute', say"),
    Option("--files-per-batch", type=int, help="default: all that have arrived"),
    Option(
        "--schema",
        default=TRIP_SCHEMA,
        help="the files' columns (default: a trip record's)",
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in bronze."""
    bronze = Bronze(spark, args.bronze)
    visible_dir = f"{args.checkpoint}/visible"
    maintenance_fn = (
        partial(bronze.reveal_hidden, visible_dir) if args.interval else None
    )
    job = StreamJob(
        options.warehouse(spark, args), args.checkpoint, args.interval, maintenance_fn
    )
    stream_df = with_file_key(
        bronze.stream(args.schema, args.files_per_batch, visible_dir)
    )
    lookups = (
        [job.warehouse.read(dimensions.DIM_LOCATION)]
        if args.name == "daily-summary"
        else []
    )
    STREAMS[args.name](job, stream_df, *lookups)


@command(*RESULT_OPTIONS)
def smoke(spark: SparkSession, args: Namespace) -> DataFrame:
    """Smoke test the cluster by displaying generated rows."""
    return generate_smoke_test_rows(spark)
