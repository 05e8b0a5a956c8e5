"""Numeric helpers for meter data, where any double may be NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from meterlake.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < float("inf")


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def whole_code(value: ColumnOrName) -> Column:
    """Cast a code to a 32-bit integer, truncating toward zero. Return null on NaN or overflow."""
    return as_column(value).try_cast("int")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact over the full range of a long."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum the value over rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def explode_range(count: int) -> Column:
    """Generate one row for each integer in [0, count)."""
    return explode(sequence(lit(0), lit(count - 1)))
