"""Read raw lakehouse inputs, each stored in a data directory as a NAME.parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.columns import TRIP_SCHEMA

_ZONE_COLUMNS = "borough STRING, zone_name STRING, service_zone STRING"

# Explicit schemas avoid a schema inference job on every query.
SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_resends": f"{TRIP_SCHEMA}, published_at TIMESTAMP_NTZ",
    "upstream_files": """
        file_path STRING, download_url STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ,
        body BINARY
    """,
    "bronze_objects": "object_key STRING, stored_at TIMESTAMP_NTZ, body BINARY",
    "zone_lookup": f"locationid BIGINT, {_ZONE_COLUMNS}",
    "zone_revisions": f"""
        revision_id BIGINT, locationid BIGINT, revised_at TIMESTAMP_NTZ, {_ZONE_COLUMNS}
    """,
    "load_runs": """
        run_id BIGINT, job_name STRING, run_date DATE, run_mode STRING, start_date STRING,
        end_date STRING, year_offset STRING, write_mode STRING, run_state STRING
    """,
    "churn_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "books": "id BIGINT, name STRING",
    "book_exports": "id BIGINT, name STRING",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from `data_dir`, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets from `data_dir` in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]
