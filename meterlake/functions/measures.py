"""Additive measures of the star schema: trip count and revenue.

Reports pre-aggregate facts with `trip_aggregates` before any join or window function, combine the
partial aggregates with `rollup_aggregates`, and convert cents to currency units with `revenue`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterlake.functions.money import from_cents, to_cents

TRIP_COUNT = "trip_count"
REVENUE_CENTS = "revenue_cents"


def trip_aggregates() -> list[Column]:
    """Return aggregate expressions for the trip count and the sum of finite totals in cents."""
    return [
        count("*").alias(TRIP_COUNT),
        F.sum(to_cents("total_amount")).alias(REVENUE_CENTS),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up partial aggregates to a coarser grain."""
    return [
        F.sum(TRIP_COUNT).alias(TRIP_COUNT),
        F.sum(REVENUE_CENTS).alias(REVENUE_CENTS),
    ]


def revenue() -> Column:
    """Convert aggregated revenue from cents to currency units."""
    return from_cents(REVENUE_CENTS).alias("revenue")
