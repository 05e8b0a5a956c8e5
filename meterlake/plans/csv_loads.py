"""Load CSV files into catalog tables, either as strings or typed with invalid rows quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, when
from pyspark.sql.types import StructType

from meterlake.functions import quoted
from meterlake.operators.text_types import parse_as
from meterlake.scratch import materialized
from meterlake.sources.catalog import Warehouse
from meterlake.sources.delimited import (
    check_headers,
    data_lines,
    field_count,
    read_csv,
    split_fields,
)

LINE_KEY = ("file_name", "line_no")


def replace_table_from_csv(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    """Replace a table's data and schema from CSV files with headers, using string columns."""
    warehouse.replace(table, read_csv(warehouse.spark, path))
    return warehouse.read(table)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into the schema's columns (null if unparseable) and add `problem`.

    `problem` is "field_count", the name of the first field that fails to parse as its type, or null
    for a valid line. `fields` holds the same columns as raw strings.
    """
    # Without the explode, Spark would re-split the line for each field referenced in a filter.
    fields = explode(array(split_fields("line_text", schema.names)))
    split_lines = data_lines(lines).withColumn("fields", fields)
    raw_values = {name: col("fields")[name] for name in schema.names}
    typed_lines = split_lines.withColumns(
        {
            field.name: parse_as(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    parse_errors = (
        when(raw_values[name].isNotNull() & isnull(quoted(name)), name)
        for name in schema.names
    )
    field_count_error = when(field_count("line_text") != len(schema), "field_count")
    return typed_lines.withColumn("problem", coalesce(field_count_error, *parse_errors))


def load_typed_csv(
    warehouse: Warehouse,
    table: str,
    quarantine_table: str,
    lines: DataFrame,
    schema: StructType,
) -> None:
    """Overwrite a typed table with the valid CSV lines and a quarantine table with the rest.

    `lines` holds the file contents as returned by read_lines. A file with a mismatched header is
    rejected before anything is written.
    """
    check_headers(lines, schema.names)
    is_valid = isnull("problem")
    parsed = (
        parse_lines(lines, schema)
        .drop("fields")
        .withColumn("line_text", when(~is_valid, col("line_text")))
    )
    with materialized(parsed) as staged:
        warehouse.overwrite(table, staged.filter(is_valid).drop("line_text", "problem"))
        warehouse.overwrite(
            quarantine_table,
            staged.filter(~is_valid).select(*LINE_KEY, "line_text", "problem"),
        )
