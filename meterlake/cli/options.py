"""Shared CLI options and factories that build objects from the parsed arguments."""

import os
from argparse import Namespace

from pyspark.sql import SparkSession

from meterlake.days import parse_day
from meterlake.plans.facts import FACT_TRIP, FactTable
from meterlake.plans.lakehouse import Lakehouse
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import Warehouse
from meterlake.sources.database import Database
from meterlake.sources.objects import RetryPolicy
from meterlake.sources.stores import Upstream, open_upstream

# Read credentials from environment variables to keep them out of process listings.
TOKEN_VARIABLE = "METERLAKE_UPSTREAM_TOKEN"
JDBC_VARIABLES = {"user": "METERLAKE_JDBC_USER", "password": "METERLAKE_JDBC_PASSWORD"}


class Option:
    """The name and keyword arguments to pass to ArgumentParser.add_argument."""

    def __init__(self, name: str, **settings):
        self.name = name
        self.settings = settings


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


CONF = Option(
    "--conf", type=setting, action="append", default=[], help="a Spark KEY=VALUE"
)

DATE_RANGE_OPTIONS = (
    Option(
        "--start", type=parse_day, required=True, help="the first day, as yyyy-MM-dd"
    ),
    Option("--end", type=parse_day, help="the last day (default: the first)"),
    Option(
        "--year-offset",
        type=int,
        default=0,
        help="use the data of so many years earlier",
    ),
)
RESULT_OPTIONS = (
    Option("--output", help="write the whole result to this new Parquet folder"),
    Option(
        "--rows",
        type=int,
        default=100,
        help="or show so many rows (default: %(default)s)",
    ),
)

UPSTREAM = Option(
    "--upstream",
    required=True,
    help=f"the path or URL of the year=/month=/day= folders; a token goes in {TOKEN_VARIABLE}",
)
TASKS = Option(
    "--tasks", type=int, help="how many files to copy at once (default: one per core)"
)
BRONZE = Option("--bronze", required=True, help="the root of the bronze zone")
ZONES = Option("--zones", required=True, help="the zone lookup, a headered CSV file")
RETRY_OPTIONS = (
    Option(
        "--retries",
        type=int,
        default=RetryPolicy.retries,
        help="per file (default: %(default)s)",
    ),
    Option(
        "--retry-wait",
        type=float,
        default=RetryPolicy.first_wait_seconds,
        help="seconds before the first retry, doubling from there (default: %(default)s)",
    ),
)
SKIP_LANDED = Option(
    "--skip-landed",
    action="store_true",
    help="restart: leave out files that bronze already holds",
)

WAREHOUSE_OPTIONS = (
    Option(
        "--namespace",
        default="silver",
        help="NAME or CATALOG.NAME (default: %(default)s)",
    ),
    Option("--location", help="the folder of the namespace, if it has to be created"),
    Option(
        "--provider", default="parquet", help="the table format (default: %(default)s)"
    ),
)
FACT_OPTIONS = (
    *WAREHOUSE_OPTIONS,
    Option("--fact-table", default=FACT_TRIP, help="default: %(default)s"),
)
LAKEHOUSE_OPTIONS = (UPSTREAM, BRONZE, ZONES, *FACT_OPTIONS)
COPY_OPTIONS = (TASKS, *RETRY_OPTIONS, SKIP_LANDED)

JDBC_URL = Option(
    "--jdbc-url",
    required=True,
    help=f"credentials go in {' and '.join(JDBC_VARIABLES.values())}",
)
DATABASE_TABLE = Option(
    "--table", required=True, help="SCHEMA.TABLE, spelled as in the database"
)


def upstream(spark: SparkSession, args: Namespace) -> Upstream:
    return open_upstream(spark, args.upstream, os.environ.get(TOKEN_VARIABLE))


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location, args.provider)


def fact(spark: SparkSession, args: Namespace) -> FactTable:
    return FactTable(warehouse(spark, args), args.fact_table)


def build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    bronze = Bronze(spark, args.bronze)
    return Lakehouse(upstream(spark, args), args.zones, bronze, fact(spark, args))


def get_copy_options(args: Namespace) -> dict:
    """Return the keyword arguments for mirror_files."""
    retry_policy = RetryPolicy(args.retries, args.retry_wait)
    return {"tasks": args.tasks, "retry": retry_policy, "skip_landed": args.skip_landed}


def database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        name: os.environ.get(env_var) for name, env_var in JDBC_VARIABLES.items()
    }
    return Database(
        spark,
        args.jdbc_url,
        {name: value for name, value in credentials.items() if value},
    )
