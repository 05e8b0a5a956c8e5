"""Imputation of missing or unknown rate codes from a trip's charges, distance and zones."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, rint, when

from meterlake.columns import ROUTE
from meterlake.functions.numbers import finite, sum_where, whole_code
from meterlake.models.features import to_vector
from meterlake.operators.joins import with_label
from meterlake.plans.dimensions import RATE_CODES
from meterlake.scratch import materialize

_STANDARD_RATE_CODE = 1

# Bin width for each numeric column that distinguishes the rate codes.
_AMOUNT_BIN_WIDTHS = {
    "fare_amount": 0.05,
    "trip_distance": 1.0,
    "mta_tax": 0.05,
    "tolls_amount": 1.0,
    "airport_fee": 1.0,
}
_BINNED_COLUMNS = [f"{name}_steps" for name in _AMOUNT_BIN_WIDTHS]
_GROUPING_COLUMNS = (*ROUTE, *_BINNED_COLUMNS, "known_code")


def with_known_code(trips: DataFrame) -> DataFrame:
    """Add known_code: the integer rate code if it is in the rate dimension, otherwise null."""
    code = whole_code("ratecodeid")
    return trips.withColumn("known_code", when(code.isin(*RATE_CODES), code))


@dataclass(frozen=True)
class RateCodeModel:
    """A decision tree classifier, since rates follow rules such as flat fares and tax exemptions.

    Zones are target-encoded as each code's share of the trips that start or end in them.
    """

    zone_shares: DataFrame
    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RateCodeModel":
        """Fit the model on trips that have a known_code.

        The input is scanned once. Trips with identical features and label are aggregated into one
        weighted row, and tree training iterates over those rows.
        """
        counts_df = materialize(
            _with_binned_amounts(train_df).groupBy(*_GROUPING_COLUMNS).count()
        )
        shares = (
            sum_where(col("known_code") == code, "count") / (F.sum("count") + 1)
            for code in RATE_CODES
        )
        long_df = counts_df.unpivot(["known_code", "count"], list(ROUTE), "end", "zone")
        shares_df = materialize(
            long_df.groupBy("end", "zone").agg(array(*shares).alias("shares"))
        )
        # A row with null features makes the model predict the standard rate if the input is empty.
        default_df = counts_df.sparkSession.range(1, numPartitions=1).select(
            lit(_STANDARD_RATE_CODE).alias("known_code"), lit(1).alias("count")
        )
        df = _with_features(
            counts_df.unionByName(default_df, allowMissingColumns=True), shares_df
        )
        # Split thresholds come from a seeded sample, which is reproducible only in a fixed order.
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(num_partitions, *_GROUPING_COLUMNS).sortWithinPartitions(
            *_GROUPING_COLUMNS, "count"
        )
        estimator = DecisionTreeClassifier(
            labelCol="known_code",
            weightCol="count",
            predictionCol="predicted_code",
            probabilityCol="",
            rawPredictionCol="",
            maxDepth=7,
            maxBins=64,
            seed=0,
        )
        return cls(shares_df, estimator.fit(df))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add predicted_code."""
        predictions_df = self.tree.transform(
            _with_features(_with_binned_amounts(trips), self.zone_shares)
        )
        return predictions_df.select(*trips.columns, col("predicted_code").cast("int"))


def _with_binned_amounts(trips: DataFrame) -> DataFrame:
    """Add binned amounts, using absolute values because a refund mirrors the original charges."""
    bins = (
        finite(rint(F.abs(name) / width)) for name, width in _AMOUNT_BIN_WIDTHS.items()
    )
    return trips.withColumns(dict(zip(_BINNED_COLUMNS, bins)))


def _with_features(df: DataFrame, shares_df: DataFrame) -> DataFrame:
    features = [
        *_BINNED_COLUMNS,
        col("fare_amount_steps") / (col("trip_distance_steps") + 1),
    ]
    for zone_col in ROUTE:
        lookup_df = shares_df.filter(col("end") == zone_col).select("zone", "shares")
        df = with_label(df, zone_col, lookup_df, f"{zone_col}_shares")
        features += [
            get(f"{zone_col}_shares", index) for index in range(len(RATE_CODES))
        ]
    return df.withColumn(
        "features", to_vector([coalesce(feature, lit(-1.0)) for feature in features])
    )
