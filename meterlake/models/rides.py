"""Models that predict trip duration, fare and the probability of a generous tip."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, log, xxhash64

from meterlake.columns import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE, ZONE_ID
from meterlake.functions.clock import seconds_between
from meterlake.functions.money import whole_cents
from meterlake.functions.numbers import finite
from meterlake.models.additive import AdditiveModel, logistic
from meterlake.models.features import (
    clip_and_impute,
    daily_fourier_features,
    flag,
    hinge_features,
)
from meterlake.operators.joins import with_label
from meterlake.plans.dimensions import CREDIT_CARD

# Trips outside these bounds are treated as meter faults and excluded from training.
SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800
MAX_MILES = 100
MAX_FARE = 500


def _log_miles() -> Column:
    return log(clip_and_impute("trip_distance", 0.01, MAX_MILES, missing=2))


def _clipped_exp(low: float, high: float) -> Callable[[Column], Column]:
    return lambda log_value: least(greatest(exp(log_value), lit(low)), lit(high))


@dataclass(frozen=True)
class DurationModel:
    """A regression of log trip duration on distance, pickup time and route."""

    log_seconds: AdditiveModel

    @staticmethod
    def examples(trips: DataFrame) -> DataFrame:
        """Add actual_seconds and keep trips with a valid duration and distance."""
        miles = col("trip_distance")
        df = trips.withColumn("actual_seconds", seconds_between(PICKUP, DROPOFF))
        is_valid_duration = col("actual_seconds").between(
            SHORTEST_SECONDS, LONGEST_SECONDS
        )
        return df.filter(is_valid_duration & (miles > 0) & (miles <= MAX_MILES))

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DurationModel":
        features = [
            *hinge_features(_log_miles(), range(-2, 3)),
            *daily_fourier_features(PICKUP, 3),
        ]
        label = log("actual_seconds")
        return cls(
            AdditiveModel.fit_mean(train_df, label, features, [ROUTE], prior_rows=50)
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add predicted_seconds."""
        inverse_link = _clipped_exp(SHORTEST_SECONDS, LONGEST_SECONDS)
        return self.log_seconds.predict(trips, "predicted_seconds", inverse_link)


@dataclass(frozen=True)
class FareModel:
    """An upfront fare model that uses only the pickup zone, dropoff zone and pickup time.

    An area is a (borough, service zone) pair. The quote starts from the area-to-area fare and is
    refined by zone and route effects, which get more weight the more trips support them.
    """

    zones: DataFrame
    log_fare: AdditiveModel

    @staticmethod
    def examples(trips: DataFrame) -> DataFrame:
        """Return the trips with a fare in the valid range."""
        return trips.filter((col("fare_amount") > 0) & (col("fare_amount") <= MAX_FARE))

    @classmethod
    def fit(cls, train_df: DataFrame, zones: DataFrame) -> "FareModel":
        groupings = [
            ("pickup_area", "dropoff_area"),
            (PICKUP_ZONE, "dropoff_area"),
            ("pickup_area", DROPOFF_ZONE),
            ROUTE,
        ]
        df = _with_areas(train_df, zones)
        features = daily_fourier_features(PICKUP, 2)
        return cls(
            zones,
            AdditiveModel.fit_mean(
                df, log("fare_amount"), features, groupings, prior_rows=0.5
            ),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add quoted_fare, rounded to the cent."""
        df = _with_areas(trips, self.zones)
        quotes_df = self.log_fare.predict(df, "quote", _clipped_exp(0.01, MAX_FARE))
        return quotes_df.select(
            *trips.columns, (whole_cents("quote") / 100).alias("quoted_fare")
        )


def _with_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    areas_df = zones.select(ZONE_ID, xxhash64("borough", "service_zone"))
    with_pickup_area_df = with_label(trips, PICKUP_ZONE, areas_df, "pickup_area")
    return with_label(with_pickup_area_df, DROPOFF_ZONE, areas_df, "dropoff_area")


@dataclass(frozen=True)
class TipModel:
    """Logistic regression for whether a card trip's tip is at least 20% of the fare."""

    log_odds: AdditiveModel

    @staticmethod
    def examples(trips: DataFrame) -> DataFrame:
        """Return valid card trips with a `generous` label. Cash tips are not recorded."""
        fare = finite("fare_amount")
        tip = finite("tip_amount")
        card_df = trips.filter(
            (col("payment_type") == CREDIT_CARD) & (fare > 0) & (tip >= 0)
        )
        valid_df = card_df.filter(col("trip_distance").between(0, MAX_MILES))
        return valid_df.withColumn("generous", tip * 5 >= fare)

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TipModel":
        features = [
            *hinge_features(_log_miles(), [0, 2]),
            log(clip_and_impute("fare_amount", 1, MAX_FARE, missing=12)),
            *(
                flag(col(charge) > 0)
                for charge in ("extra", "tolls_amount", "airport_fee")
            ),
            *daily_fourier_features(PICKUP, 2),
        ]
        groupings = [["vendorid"], [PICKUP_ZONE]]
        return cls(
            AdditiveModel.fit_odds(
                train_df, col("generous"), features, groupings, prior_rows=15
            )
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the `probability` of a generous tip."""
        return self.log_odds.predict(trips, "probability", logistic)
