"""Detect source schema drift and conform data to a fixed schema. Names are case-insensitive."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meterlake.functions import quoted


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between an actual and an expected schema. Falsy if there are none."""

    missing: list[str]
    surplus: list[str]
    retyped: dict[str, tuple[str, str]]
    """The (actual, expected) types of each column with a type mismatch."""

    def __bool__(self) -> bool:
        return bool(self.missing or self.surplus or self.retyped)


def compare_schemas(actual: StructType, expected: StructType) -> SchemaDrift:
    """Report missing columns, extra columns and type mismatches."""
    actual_types, expected_types = (
        {field.name.lower(): field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    return SchemaDrift(
        missing=[name for name in expected_types if name not in actual_types],
        surplus=[name for name in actual_types if name not in expected_types],
        retyped={
            name: (actual_types[name], dtype)
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        },
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema` by name, filling missing columns with null and dropping extras."""
    source_cols = {name.lower(): col(quoted(name)) for name in df.columns}
    return df.select(
        *(
            source_cols.get(field.name.lower(), lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, allowing missing columns. Numeric types widen as needed."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
