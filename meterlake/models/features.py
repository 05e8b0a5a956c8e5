"""Feature engineering helpers that produce finite values for any input row."""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    cos,
    greatest,
    hour,
    least,
    lit,
    minute,
    sin,
    weekday,
    when,
)

from meterlake.functions import ColumnOrName
from meterlake.functions.numbers import finite


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def clip_and_impute(
    value: ColumnOrName, low: float, high: float, missing: float
) -> Column:
    """Replace null, NaN and infinity with `missing`, then clip to [low, high]."""
    return least(greatest(coalesce(finite(value), lit(missing)), lit(low)), lit(high))


def hinge_features(value: Column, knots: Iterable[float]) -> list[Column]:
    """Return a piecewise linear basis: the value itself and one hinge term per knot."""
    return [value, *(greatest(value - knot, lit(0.0)) for knot in knots)]


def is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday(timestamp) >= 5


def daily_fourier_features(timestamp: ColumnOrName, num_harmonics: int) -> list[Column]:
    """Return a weekend indicator, time-of-day Fourier terms and their weekend interactions."""
    angle = (hour(timestamp) + minute(timestamp) / 60) * (2 * math.pi / 24)
    fourier_terms = [
        coalesce(trig_fn(angle * n), lit(0.0))
        for n in range(1, num_harmonics + 1)
        for trig_fn in (sin, cos)
    ]
    weekend_flag = flag(is_weekend(timestamp))
    return [
        weekend_flag,
        *fourier_terms,
        *(term * weekend_flag for term in fourier_terms),
    ]


def to_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
