"""Anomaly scoring of trip records to detect likely meter faults or fraud.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012) with conditional histograms: for
example, distance is conditioned on route, and fare on distance and rate code. A feature's score is
the log ratio of the modal bin's count to the count of the trip's bin.
Null and NaN have their own bins, so they are anomalous only in contexts where they are rare.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    collect_list,
    datediff,
    floor,
    get,
    hour,
    inline,
    lit,
    log,
    map_from_entries,
    reduce,
    rint,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from meterlake.columns import CHARGES, DROPOFF, PICKUP, PICKUP_ZONE, ROUTE
from meterlake.functions import ColumnOrName
from meterlake.functions.clock import seconds_between
from meterlake.functions.numbers import whole_code
from meterlake.operators.joins import with_label
from meterlake.scratch import materialize

# Real bins are integers, NaN or infinite, so this null sentinel cannot collide with them.
_NULL_BIN = 0.5


class AnomalyFeature(NamedTuple):
    """A binned trip feature and the context columns its histogram is conditioned on."""

    bin: Column
    context: Sequence[ColumnOrName]


def _build_anomaly_features() -> dict[str, AnomalyFeature]:
    total_discrepancy = col("total_amount") - sum(map(zeroifnull, CHARGES))
    days_late = datediff("source_date", to_date(PICKUP))
    duration_minutes = seconds_between(PICKUP, DROPOFF) / 60
    tip_ratio = try_divide("tip_amount", "fare_amount")
    rate_code = whole_code("ratecodeid")
    return {
        "distance_for_route": AnomalyFeature(col("miles_bin"), ROUTE),
        "duration_for_distance": AnomalyFeature(
            _log_bin(duration_minutes), ["miles_bin"]
        ),
        "fare_for_distance": AnomalyFeature(
            _log_bin("fare_amount"), ["miles_bin", rate_code]
        ),
        "tip_for_payment": AnomalyFeature(_log_bin(tip_ratio * 2), ["payment_type"]),
        "total_against_charges": AnomalyFeature(
            _log_bin(total_discrepancy * 10), ["vendorid"]
        ),
        "filing_delay": AnomalyFeature(_log_bin(days_late), ["vendorid"]),
        "passengers": AnomalyFeature(_log_bin("passenger_count"), ["payment_type"]),
        "hour_for_zone": AnomalyFeature(floor(hour(PICKUP) / 4), [PICKUP_ZONE]),
    }


def _log_bin(value: ColumnOrName) -> Column:
    """Bin on a symmetric log scale, with three bins per factor of e and one bin around zero."""
    return rint(asinh(value) * 3)


def _with_bins(trips: DataFrame) -> DataFrame:
    """Add a `bins` array in feature order and a NAME_context hash column for each feature."""
    features = _build_anomaly_features()
    contexts = {
        f"{name}_context": xxhash64(*feat.context) for name, feat in features.items()
    }
    bins = array(*(coalesce(feat.bin, lit(_NULL_BIN)) for feat in features.values()))
    binned_df = trips.withColumn("miles_bin", _log_bin("trip_distance"))
    return binned_df.withColumns({"bins": bins, **contexts})


@dataclass(frozen=True)
class AnomalyModel:
    """An outlier model with one histogram per feature and context, fitted in a single pass."""

    histograms: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "AnomalyModel":
        bin_structs = (
            struct(
                lit(index).alias("aspect"),
                col(f"{name}_context").alias("context"),
                get("bins", index).alias("bin"),
            )
            for index, name in enumerate(_build_anomaly_features())
        )
        counts_df = (
            _with_bins(trips)
            .select(inline(array(*bin_structs)))
            .groupBy("aspect", "context", "bin")
            .count()
        )
        # The range of a double allows about 4,300 bins, so histograms stay small for any input.
        histogram = struct(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.max("count").alias("commonest"),
        )
        return cls(
            materialize(
                counts_df.groupBy("aspect", "context").agg(histogram.alias("histogram"))
            )
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Add anomaly_score (the sum of feature scores) and main_reason (the top contributor)."""
        df = _with_bins(trips)
        names = list(_build_anomaly_features())
        for index, name in enumerate(names):
            histograms_df = self.histograms.filter(col("aspect") == index).drop(
                "aspect"
            )
            df = with_label(df, f"{name}_context", histograms_df, name)
        total_score = reduce("surprises", lit(0.0), lambda acc, x: acc + x)
        max_pos = array_position("surprises", array_max("surprises"))
        return df.withColumn(
            "surprises", zip_with(array(*names), "bins", _bin_anomaly_score)
        ).select(
            *trips.columns,
            total_score.alias("anomaly_score"),
            when(array_max("surprises") > 0, lit(names)[max_pos - 1]).alias(
                "main_reason"
            ),
        )


def _bin_anomaly_score(histogram: Column, own_bin: Column) -> Column:
    """Score a bin by its rarity. Return 0 for the modal bin or an unseen context."""
    bin_count = coalesce(try_element_at(histogram["counts"], own_bin), lit(0))
    return coalesce(log((histogram["commonest"] + 1) / (bin_count + 1)), lit(0.0))
