"""Enrich facts with dimension attributes without shuffling the facts.

The calendar grows by half a million rows a year and soon becomes too large to broadcast. Its
attributes can be derived from the minute key, so the lookup only needs one coverage bit per minute.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    floor,
    lit,
    try_make_timestamp_ntz,
    weekofyear,
    when,
)

from meterlake.functions.clock import minute_key_fields
from meterlake.operators.joins import broadcast_if_small, with_label
from meterlake.plans.dimensions import (
    CALENDAR_FIELDS,
    DIM_TIME,
    DIMENSION_KEYS,
    DIMENSION_ROLES,
)
from meterlake.scratch import materialize

_MINUTE_KEY = DIMENSION_KEYS[DIM_TIME]
# At two longs per hour, this is 32 MB and covers more than two centuries.
_MAX_BROADCAST_HOURS = 2_000_000


def with_dimension_attributes(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    attributes: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add a column per `name: (role, attribute)` entry in `attributes`. Unmatched keys give null."""
    bitmasks = None
    for name, (role, attribute) in attributes.items():
        key_col, dimension = DIMENSION_ROLES[role]
        if dimension == DIM_TIME and attribute in (
            _MINUTE_KEY,
            "date",
            *CALENDAR_FIELDS,
        ):
            bitmasks = (
                _build_minute_bitmasks(dimensions[DIM_TIME])
                if bitmasks is None
                else bitmasks
            )
            joined = with_label(
                facts.withColumn("_hour", _hour(key_col)), "_hour", bitmasks, "_minutes"
            )
            value = when(
                col("_minutes").bitwiseAND(_minute_bit(key_col)) != 0,
                _derive_calendar_attribute(key_col, attribute),
            )
            facts = joined.withColumn(name, value).drop("_hour", "_minutes")
        else:
            lookup = dimensions[dimension].select(DIMENSION_KEYS[dimension], attribute)
            facts = with_label(facts, key_col, lookup, name)
    return facts


def _build_minute_bitmasks(calendar: DataFrame) -> DataFrame:
    by_hour = calendar.groupBy(_hour(_MINUTE_KEY).alias("hour"))
    bitmasks = by_hour.agg(bit_or(_minute_bit(_MINUTE_KEY)).alias("minutes"))
    return broadcast_if_small(materialize(bitmasks), _MAX_BROADCAST_HOURS)


def _hour(key_col: str) -> Column:
    return floor(col(key_col) / 100)


def _minute_bit(key_col: str) -> Column:
    minute = minute_key_fields(key_col)["minute"]
    return when(minute < 60, call_function("shiftleft", lit(1).cast("long"), minute))


def _derive_calendar_attribute(key_col: str, attribute: str) -> Column:
    fields = minute_key_fields(key_col)
    timestamp = try_make_timestamp_ntz(*fields.values(), lit(0))
    extra_fields = {
        _MINUTE_KEY: col(key_col),
        "date": timestamp,
        "weekofyear": weekofyear(timestamp),
    }
    return (fields | extra_fields)[attribute]
