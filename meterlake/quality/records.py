"""Record-level trip checks: numeric profiling, fare reconciliation and refund matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    stack,
    trunc,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from meterlake.columns import CHARGES, DROPOFF, PICKUP, ROUTE
from meterlake.functions import quoted
from meterlake.functions.money import AMOUNT_LIMIT, whole_cents
from meterlake.functions.numbers import finite, is_finite, sum_where


def profile_numbers(trips: DataFrame) -> DataFrame:
    """Profile each numeric column by delivery month.

    Null, non-finite and distinct counts, range and mean are all derived from value frequencies,
    which are computed in a single pass.
    """
    stack_args = []
    for field in trips.schema:
        if isinstance(field.dataType, NumericType):
            value = col(quoted(field.name))
            # Distinct large integers can be equal as doubles, so keep the exact value as well.
            exact_value = (
                value if isinstance(field.dataType, IntegralType) else lit(None)
            )
            stack_args += [
                lit(field.name),
                value.cast("double"),
                exact_value.cast("long"),
            ]
    unpivoted = trips.select(
        trunc("source_date", "month").alias("source_month"),
        stack(lit(len(stack_args) // 3), *stack_args).alias(
            "column_name", "value", "whole"
        ),
    )
    finite_value = finite("value")
    finite_count = F.sum(when(finite_value.isNotNull(), col("count")))
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("source_month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(isnull("value"), "count").alias("null_count"),
            sum_where(~is_finite("value"), "count").alias("non_finite_count"),
            count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            (F.sum(finite_value * col("count")) / finite_count).alias("mean_value"),
        )
    )


def billing_gaps(trips: DataFrame) -> DataFrame:
    """Count totals equal to, above or below their summed charges, per source date and vendor."""
    charges = [coalesce(name, lit(0.0)) for name in CHARGES]
    # NaN sorts above every number, so it fails this check too.
    is_within_limit = greatest(*map(F.abs, ["total_amount", *charges])) < AMOUNT_LIMIT
    gaps = trips.withColumn(
        "gap",
        when(
            is_within_limit,
            whole_cents("total_amount") - sum(map(whole_cents, charges)),
        ),
    )
    gap = col("gap")
    return gaps.groupBy("source_date", "vendorid").agg(
        count("*").alias("row_count"),
        count_if(gap.isNull()).alias("unchecked"),
        count_if(gap == 0).alias("balanced"),
        count_if(gap > 0).alias("overbilled"),
        count_if(gap < 0).alias("underbilled"),
        coalesce(F.sum(gap), lit(0)).alias("net_gap_cents"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refunded trip with its counts of refunds and matching charges.

    Trips have no id, so refunds match charges on vendor, timestamps, zones and amount. Both are
    counted in one aggregation instead of being joined, so duplicates cannot cause fan-out.
    """
    total = col("total_amount")
    day = col("source_date")
    refund_count = count_if(total < 0)
    charge_count = count_if(total > 0)
    return (
        trips.filter(is_finite(total) & (total != 0))
        .groupBy("vendorid", PICKUP, DROPOFF, *ROUTE, F.abs(total).alias("amount"))
        .agg(
            refund_count.alias("refund_count"),
            charge_count.alias("charge_count"),
            greatest(refund_count - charge_count, lit(0)).alias("unmatched_refunds"),
            datediff(F.min(when(total < 0, day)), F.min(when(total > 0, day))).alias(
                "days_to_refund"
            ),
        )
        .filter(col("refund_count") > 0)
    )
