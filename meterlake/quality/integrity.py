"""Star schema integrity checks: orphan foreign keys, and missing or duplicated daily loads."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    stack,
    when,
)

from meterlake.columns import TRIP_ID
from meterlake.functions.dates import each_day
from meterlake.functions.measures import TRIP_COUNT, revenue, trip_aggregates
from meterlake.operators.repeats import aggregate_by_high_cardinality_key
from meterlake.plans.dimensions import DIMENSION_KEYS, DIMENSION_ROLES
from meterlake.plans.lookups import with_dimension_attributes
from meterlake.plans.runs import resolve_runs, filter_successful_fact_loads


def orphan_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values, including null, with no matching dimension row, per role.

    All roles are looked up in one pass, and only facts with an unmatched key are aggregated.
    """
    keys = {
        name: (name, DIMENSION_KEYS[role.dimension])
        for name, role in DIMENSION_ROLES.items()
    }
    facts = with_dimension_attributes(facts, dimensions, keys)
    stack_args = []
    for name, role in DIMENSION_ROLES.items():
        stack_args += [lit(name), col(role.fact_key).cast("long"), isnull(name)]
    return (
        facts.filter(reduce(or_, map(isnull, DIMENSION_ROLES)))
        .select(
            "source_date",
            stack(lit(len(DIMENSION_ROLES)), *stack_args).alias(
                "role", "key_value", "is_orphan"
            ),
        )
        .filter("is_orphan")
        .groupBy("role", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("source_date").alias("first_seen"),
            F.max("source_date").alias("last_seen"),
        )
    )


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Return row_count and revenue per source_date. Maintenance jobs must preserve these totals."""
    totals = facts.groupBy("source_date").agg(*trip_aggregates())
    return totals.select("source_date", col(TRIP_COUNT).alias("row_count"), revenue())


def loaded_days(facts: DataFrame) -> DataFrame:
    """Return daily totals with each day's count of trip ids that are unique across the fact table.

    In a valid table, distinct_tripids equals row_count.
    """
    id_counts = aggregate_by_high_cardinality_key(
        facts.dropna(subset=TRIP_ID),
        TRIP_ID,
        count("*").alias("uses"),
        F.min("source_date").alias("source_date"),
    )
    unique_counts = id_counts.groupBy("source_date").agg(
        count_if(col("uses") == 1).alias("distinct_tripids")
    )
    totals = (
        compute_daily_totals(facts)
        .join(unique_counts, "source_date", "left")
        .fillna(0, "distinct_tripids")
    )
    return totals.select("source_date", "row_count", "distinct_tripids", "revenue")


def audit_load_history(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the logged loads of each delivered day and classify it as missing, ok or duplicated.

    An overwrite replaces all earlier data, so only the last overwrite and later loads are counted.
    """
    loads = resolve_runs(filter_successful_fact_loads(runs)).filter(
        col("status") == "ok"
    )
    last_overwrite = (
        loads.filter(col("write_mode") == "overwrite").agg(F.max("run_id")).scalar()
    )
    load_counts = (
        loads.filter(col("run_id") >= coalesce(last_overwrite, "run_id"))
        .select("run_id", each_day("first_day", "last_day").alias("source_date"))
        .groupBy("source_date")
        .agg(count("*").alias("copies"), F.max("run_id").alias("last_run_id"))
    )
    source_counts = trips.groupBy("source_date").agg(count("*").alias("source_rows"))
    copies = coalesce("copies", lit(0))
    return source_counts.join(load_counts, "source_date", "left").select(
        "source_date",
        copies.alias("copies"),
        "source_rows",
        (copies * col("source_rows")).alias("expected_rows"),
        "last_run_id",
        when(copies == 0, "missing")
        .when(copies == 1, "ok")
        .otherwise("duplicated")
        .alias("state"),
    )
