"""Exact medians and percentiles for groups of any size.

Spark's exact percentile holds all values of a group in one task's memory. Here only groups with a
bounded number of distinct values are fully sorted. For larger groups, a coarse histogram first
locates the narrow band (bucket) containing each requested position, and each is sorted separately.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, floor, log2, when

from meterlake.functions.numbers import floor_div
from meterlake.operators.joins import broadcast_if_small, join_groups
from meterlake.scratch import materialize

MAX_SORTED_VALUES = 100_000

# Bands are 0.14% wide, so the full integer range needs at most 32,256 bands per sign.
_BANDS_PER_DOUBLING = 512

Position = Callable[[Column], Column]
"""Maps a group size to a 1-based position in ascending order."""


def ceil_fraction_position(numerator: int, denominator: int) -> Position:
    """Return a Position that computes ceil(group size * numerator / denominator)."""
    return lambda size: floor_div(size * numerator + (denominator - 1), denominator)


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value: Column, *sum_exprs: Column
) -> DataFrame:
    """Count the `frequency` of each distinct `value` per group, as input for the functions below.

    Any aliased `sum_exprs` are passed through those functions and returned as group totals.
    """
    return df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency"), *sum_exprs
    )


def select_values_at_positions(
    counts: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, Position],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's group_size and a column with the value at each named position.

    Values must be finite, non-null numbers. `counts` is evaluated eagerly and only once. Groups
    with more than `max_sorted_values` distinct values are ranked in bands, with the same result.
    """
    counts, sum_cols = (
        materialize(counts),
        counts.drop(*keys, "value", "frequency").columns,
    )
    cardinalities = counts.groupBy(*keys).agg(count("*").alias("n_values"))
    large_groups = materialize(
        cardinalities.filter(col("n_values") > max_sorted_values)
    )

    def extract_values(ranked: DataFrame) -> DataFrame:
        size = col("group_size")
        rows_below = col("below")
        frequency = col("frequency")
        value_exprs = (
            F.max(
                when(
                    _contains_position(position(size), rows_below, frequency),
                    col("value"),
                )
            ).alias(name)
            for name, position in positions.items()
        )
        total_exprs = (F.max(name).alias(name) for name in sum_cols)
        return ranked.groupBy(*keys, "group_size").agg(*value_exprs, *total_exprs)

    if large_groups.isEmpty():
        return extract_values(_rank_all_values(counts, keys, sum_cols))
    large_groups = broadcast_if_small(large_groups)
    ranked_small = _rank_all_values(
        join_groups(counts, large_groups, keys, "left_anti"), keys, sum_cols
    )
    ranked_large = _rank_in_bands(
        join_groups(counts, large_groups, keys, "left_semi"), keys, sum_cols, positions
    )
    return extract_values(ranked_small).unionByName(extract_values(ranked_large))


def compute_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return each group's group_size and named percentiles, using linear interpolation."""
    positions, percentile_exprs = {}, []
    for name, percent in percentiles.items():
        positions[f"{name}_low"] = _percent_position(percent, 0)
        positions[f"{name}_high"] = _percent_position(percent, 99)
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        fraction = (col("group_size") - 1) * percent % 100 / 100
        percentile_exprs.append((low + (high - low) * fraction).alias(name))
    bounds = select_values_at_positions(counts, keys, positions, max_sorted_values)
    return bounds.select("*", *percentile_exprs).drop(*positions)


def _rank_all_values(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add the number of rows `below` each value, its group_size and the group totals."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("frequency").over(running_window) - col("frequency"),
            "group_size": F.sum("frequency").over(full_window),
            **{name: F.sum(name).over(full_window) for name in sum_cols},
        }
    )


def _rank_in_bands(
    counts: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    positions: Mapping[str, Position],
) -> DataFrame:
    """Rank values like _rank_all_values, but only in bands that contain a requested position."""
    value = col("value")
    rows_below = col("below")
    frequency = col("frequency")
    magnitude = floor(log2(F.abs(value.cast("double")) + 1) * _BANDS_PER_DOUBLING)
    counts = counts.withColumn("band", when(value < 0, -magnitude).otherwise(magnitude))
    histogram = counts.groupBy(*keys, col("band").alias("value")).agg(
        *(F.sum(name).alias(name) for name in ("frequency", *sum_cols))
    )
    target_positions = array(
        *(position(col("group_size")) for position in positions.values())
    )
    bands = (
        _rank_all_values(histogram, keys, sum_cols)
        .filter(
            exists(
                target_positions,
                lambda pos: _contains_position(pos, rows_below, frequency),
            )
        )
        .withColumnRenamed("value", "band")
        .drop("frequency")
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    band_values = join_groups(counts.drop(*sum_cols), bands, [*keys, "band"])
    return band_values.withColumn("below", rows_below + running_count - frequency)


def _percent_position(percent: int, rounding_offset: int) -> Position:
    return lambda size: floor_div((size - 1) * percent + rounding_offset, 100) + 1


def _contains_position(
    position: Column, rows_below: Column, frequency: Column
) -> Column:
    return (position > rows_below) & (position <= rows_below + frequency)
