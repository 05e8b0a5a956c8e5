"""Queries that load datasets into a scratch namespace with each write mode and read them back."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.scratch import new_scratch_path
from meterlake.sources.catalog import Warehouse
from meterlake.sources.datasets import read_dataset, read_datasets


def trips_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips into a catalog table and read it back by name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append("trips", read_dataset(spark, data_dir, "trips"))
    return warehouse.read("trips")


def books_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current books to the exported books without merging or deduplicating."""
    warehouse = Warehouse.scratch(spark)
    for batch in read_datasets(spark, data_dir, "book_exports", "books"):
        warehouse.append("books", batch)
    return warehouse.read("books")


def books_overwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the exported books with the current books."""
    warehouse = Warehouse.scratch(spark)
    for batch in read_datasets(spark, data_dir, "book_exports", "books"):
        warehouse.overwrite("books", batch)
    return warehouse.read("books")


def trips_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a trips table, including its schema, with trips that use the newer schema."""
    warehouse = Warehouse.scratch(spark)
    for batch in read_datasets(spark, data_dir, "trips", "trips_newer"):
        warehouse.replace("trips", batch)
    return warehouse.read("trips")
