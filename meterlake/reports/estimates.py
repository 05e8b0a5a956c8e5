"""Approximate dashboard reports from sketches and samples whose size is independent of trip count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from meterlake.columns import DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE
from meterlake.functions.clock import minute_key
from meterlake.functions.measures import TRIP_COUNT
from meterlake.functions.numbers import is_finite
from meterlake.operators.sampling import sample_per_stratum
from meterlake.scratch import materialize

DAILY_SKETCHES = "daily_sketches"

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCHED = ("routes", "zone_minutes")


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct routes and active zone-minutes per source date."""

    def sketch_zone_pairs(other_col: Column) -> Column:
        pair_hash = when(
            isnotnull(PICKUP_ZONE) & other_col.isNotNull(),
            xxhash64(PICKUP_ZONE, other_col),
        )
        return hll_sketch_agg(pair_hash, _SKETCH_BITS)

    return trips.groupBy("source_date").agg(
        count("*").alias("row_count"),
        sketch_zone_pairs(col(DROPOFF_ZONE)).alias("routes"),
        sketch_zone_pairs(minute_key(PICKUP)).alias("zone_minutes"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct counts per day, per month and overall."""
    grains = lit(["day", "month", "total"])
    return (
        daily_sketches.withColumn("month", trunc("source_date", "month"))
        .rollup("month", "source_date")
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCHED
            ),
        )
        .select(
            "grain",
            coalesce("source_date", "month").alias("period_start"),
            "row_count",
            *_SKETCHED,
        )
    )


def total_quantiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 75, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate total_amount percentiles per pickup zone, with rank error at most 1/accuracy."""
    estimates = percentile_approx(
        "total_amount", [percent / 100 for percent in percents], accuracy
    )
    percentile_pairs = arrays_zip(lit(list(percents)), "estimates")
    return (
        trips.filter(is_finite("total_amount"))
        .groupBy(PICKUP_ZONE)
        .agg(count("*").alias(TRIP_COUNT), estimates.alias("estimates"))
        .select(
            PICKUP_ZONE,
            TRIP_COUNT,
            inline(percentile_pairs).alias("percentile", "estimate"),
        )
        .select(PICKUP_ZONE, "percentile", TRIP_COUNT, "estimate")
    )


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the routes that account for at least 1/one_in of the trips.

    The counts are exact. Route cardinality is low enough for partial aggregation before the shuffle
    to be cheaper than a frequent-items sketch, whose partial results would merge in a single task.
    """
    route_counts = materialize(
        trips.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(col("estimated_trips") * one_in >= col("total_trips"))


def zone_sample(trips: DataFrame, per_zone: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to `per_zone` trips per pickup zone, with sampling weights."""
    detail_cols = ("source_date", PICKUP, DROPOFF_ZONE, "total_amount")
    sample = sample_per_stratum(
        trips.select(PICKUP_ZONE, *detail_cols), PICKUP_ZONE, per_zone, seed
    )
    return sample.select(PICKUP_ZONE, "stratum_rows", "weight", *detail_cols)
