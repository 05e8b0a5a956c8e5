"""Star schema dimensions: location, payment type, rate code and a minute-grain calendar."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    struct,
    to_date,
)

from meterlake.columns import (
    DROPOFF,
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    ZONE_ID,
)
from meterlake.concurrency import side_by_side
from meterlake.days import DayRange
from meterlake.functions.clock import minute_key
from meterlake.operators.joins import upsert
from meterlake.operators.layouts import conform_to_schema, union_by_name
from meterlake.operators.spines import minute_spine, minutes_of_days
from meterlake.scratch import materialized
from meterlake.sources.catalog import Warehouse
from meterlake.sources.delimited import read_csv_inferred

DIM_LOCATION = "dimlocation"
DIM_PAYMENT = "dimpayment"
DIM_RATECODE = "dimratecode"
DIM_TIME = "dimtime"
LAST_ZONE_LOOKUP = "last_zone_lookup"

DIMENSION_KEYS = {
    DIM_LOCATION: ZONE_ID,
    DIM_PAYMENT: "paymenttypeid",
    DIM_RATECODE: "ratecodeid",
    DIM_TIME: "timeid",
}


class DimensionRole(NamedTuple):
    """A foreign key column in the fact table and the dimension it references."""

    fact_key: str
    dimension: str


DIMENSION_ROLES = {
    "pickup_zone": DimensionRole(PICKUP_ZONE, DIM_LOCATION),
    "dropoff_zone": DimensionRole(DROPOFF_ZONE, DIM_LOCATION),
    "payment": DimensionRole("payment_type", DIM_PAYMENT),
    "rate": DimensionRole("ratecodeid", DIM_RATECODE),
    "pickup_time": DimensionRole(PICKUP_MINUTE, DIM_TIME),
    "dropoff_time": DimensionRole(DROPOFF_MINUTE, DIM_TIME),
}

# Published descriptions of the payment_type and rate code values in trip records.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
CREDIT_CARD = 1

CALENDAR_FIELDS = ("dayofmonth", "weekofyear", "month", "year", "hour", "minute")


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV with schema inference. The name column may be zone_name or Zone."""
    zones = read_csv_inferred(spark, path, line_breaks=True).withColumnRenamed(
        "zone", "zone_name"
    )
    # Cast the key to match the fact table, even if this file's IDs fit a narrower type.
    return zones.withColumn(ZONE_ID, col(ZONE_ID).cast("long"))


def build_payment_dimension(spark: SparkSession) -> DataFrame:
    return _build_code_table(spark, PAYMENT_TYPES, "paymenttypeid", "paymenttype")


def build_rate_dimension(spark: SparkSession) -> DataFrame:
    return _build_code_table(spark, RATE_CODES, "ratecodeid", "ratedescription")


def build_calendar_rows(minutes: DataFrame) -> DataFrame:
    """Build a calendar row for each minute in the `date` column.

    weekofyear is the ISO week but year is the calendar year, so the pair does not identify a week.
    """
    fields = (call_function(name, "date").alias(name) for name in CALENDAR_FIELDS)
    return minutes.select(minute_key("date").alias("timeid"), "date", *fields)


def build_dimensions(
    zones: DataFrame, days: DayRange, whole_last_day: bool = True
) -> dict[str, DataFrame]:
    """Build the four dimension DataFrames, keyed by table name."""
    spark = zones.sparkSession
    return {
        DIM_LOCATION: zones,
        DIM_PAYMENT: build_payment_dimension(spark),
        DIM_RATECODE: build_rate_dimension(spark),
        DIM_TIME: build_calendar_rows(minute_spine(spark, days, whole_last_day)),
    }


def read_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four dimension tables, keyed by table name."""
    return {name: warehouse.read(name) for name in DIMENSION_KEYS}


def list_dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dimensions into one DataFrame of dimension, id, label and any other attributes."""
    label_renames = dict.fromkeys(
        ("zone_name", "paymenttype", "ratedescription"), "label"
    )
    renamed = {
        name: df.withColumnsRenamed({DIMENSION_KEYS[name]: "id", **label_renames})
        for name, df in dimensions.items()
    }
    members = union_by_name(
        df.withColumn("dimension", lit(name)) for name, df in renamed.items()
    )
    leading_cols = ("dimension", "id", "label")
    return members.select(*leading_cols, *members.drop(*leading_cols).columns)


def load_dimensions(
    warehouse: Warehouse,
    zone_file: str,
    days: DayRange,
    year_offset: int = 0,
    mode: str = "append",
    whole_last_day: bool = True,
) -> None:
    """Load the four dimensions, using a zone CSV with a header row and a calendar for `days`.

    `append` inserts only missing keys, since a duplicate key would double-count its trips, and
    updates zones whose rows in the file have changed. `overwrite` replaces all rows.
    If `whole_last_day` is False, the calendar ends at 00:00 on the last day.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"the mode must be append or overwrite, not {mode!r}")
    zones = read_zone_file(warehouse.spark, zone_file)
    tables = build_dimensions(
        zones, days.shift_ends(year_offset), whole_last_day
    ).items()
    if mode == "overwrite":
        for name, df in tables:
            warehouse.overwrite(name, df)
    else:
        warehouse.ensure_namespace()
        side_by_side(
            warehouse.spark,
            *(partial(_insert_missing_rows, warehouse, *table) for table in tables),
        )
    _apply_lookup_changes(warehouse, zones)


def extend_calendar(warehouse: Warehouse, trips: DataFrame) -> None:
    """Insert the missing calendar minutes for every pickup and dropoff date in `trips`."""
    trip_dates = explode(array(to_date(PICKUP), to_date(DROPOFF))).alias("day")
    with materialized(trips.select(trip_dates).dropna().distinct()) as days:
        _insert_missing_rows(
            warehouse, DIM_TIME, build_calendar_rows(minutes_of_days(days, "day"))
        )


def _insert_missing_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    if warehouse.exists(name):
        rows = rows.join(warehouse.read(name), DIMENSION_KEYS[name], "left_anti")
        if rows.isEmpty():
            return
    warehouse.append(name, rows)


def _apply_lookup_changes(warehouse: Warehouse, zones: DataFrame) -> None:
    """Upsert zones that differ from the last lookup (not the dimension, to keep merged revisions)."""
    existing_zones = warehouse.read(DIM_LOCATION)
    zones = conform_to_schema(zones, existing_zones.schema)
    if warehouse.exists(LAST_ZONE_LOOKUP):
        changed_zones = zones.subtract(warehouse.read(LAST_ZONE_LOOKUP))
        if changed_zones.isEmpty():
            return
        warehouse.overwrite(
            DIM_LOCATION, upsert(existing_zones, changed_zones, [ZONE_ID])
        )
    warehouse.overwrite(LAST_ZONE_LOOKUP, zones)


def _build_code_table(
    spark: SparkSession, labels: Mapping[int, str], key_col: str, label_col: str
) -> DataFrame:
    entries = (
        struct(lit(code).cast("long").alias(key_col), lit(label).alias(label_col))
        for code, label in labels.items()
    )
    return spark.tvf.inline(array(*entries))
