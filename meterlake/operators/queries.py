"""Queries that run individual load steps on a data directory so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterlake.columns import (
    DROPOFF,
    DROPOFF_MINUTE,
    FILE_KEY,
    PICKUP,
    PICKUP_MINUTE,
    TRIP_ID,
)
from meterlake.days import SCHEDULED_YEAR_OFFSET
from meterlake.functions.clock import minute_key
from meterlake.functions.numbers import whole_code
from meterlake.operators.preview import preview, with_offsets
from meterlake.operators.row_ids import assign_ids, plan_id_blocks, with_origin
from meterlake.scratch import materialize
from meterlake.sources.datasets import read_dataset


def trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that an initial load assigns to each trip."""
    trips = with_origin(
        read_dataset(spark, data_dir, "trips").select(*FILE_KEY, PICKUP)
    )
    return assign_ids(
        trips, materialize(plan_id_blocks(trips, "source_date")), "source_date", TRIP_ID
    )


def trip_minute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff timestamps with their calendar minute keys."""
    timestamps = read_dataset(spark, data_dir, "trips").select(PICKUP, DROPOFF)
    return timestamps.withColumns(
        {PICKUP_MINUTE: minute_key(PICKUP), DROPOFF_MINUTE: minute_key(DROPOFF)}
    )


def rate_code_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rate code with the integer code it is cast to and its trip count."""
    raw_code_counts = (
        read_dataset(spark, data_dir, "trips")
        .groupBy("ratecodeid")
        .agg(count("*").alias("row_count"))
    )
    return raw_code_counts.withColumn("whole_code", whole_code("ratecodeid"))


def book_id_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's id with two derived offset columns."""
    return with_offsets(read_dataset(spark, data_dir, "books").select("id"), "id")


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 trips, ordered by all columns."""
    trips = read_dataset(spark, data_dir, "trips")
    return preview(trips, order_by=trips.columns)
