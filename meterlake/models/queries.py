"""Queries that train each model on a data directory and apply it to unseen rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from meterlake.columns import DROPOFF, FILE_KEY, PICKUP, PICKUP_ZONE, ROUTE, ZONE_ID
from meterlake.days import REPORTING_PERIOD, DayRange
from meterlake.models.anomalies import AnomalyModel
from meterlake.models.churn import ChurnModel
from meterlake.models.forecast import (
    DemandForecast,
    count_hourly_pickups,
    build_zone_hour_grid,
)
from meterlake.models.rate_codes import RateCodeModel, with_known_code
from meterlake.models.rides import DurationModel, FareModel, TipModel
from meterlake.models.zone_types import cluster_zones
from meterlake.scratch import materialize
from meterlake.sources.datasets import read_dataset, read_datasets

# Trips with a source_date on or after this date are held out from training.
HOLDOUT_START_DATE = date(2024, 3, 1)


def trip_duration_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the actual and predicted duration of each held-out trip."""
    train_df, test_df = _train_test_split(
        DurationModel.examples(read_dataset(spark, data_dir, "trips")), held_out_from
    )
    return DurationModel.fit(train_df).predict(
        test_df.select(PICKUP, *ROUTE, "trip_distance", "actual_seconds")
    )


def fare_quote_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the billed and quoted fare of each held-out trip."""
    trips, zones = read_datasets(spark, data_dir, "trips", "zone_lookup")
    train_df, test_df = _train_test_split(FareModel.examples(trips), held_out_from)
    return FareModel.fit(train_df, zones).predict(
        test_df.select(PICKUP, *ROUTE, "fare_amount")
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the generous-tip label and predicted probability for each held-out card trip."""
    train_df, test_df = _train_test_split(
        TipModel.examples(read_dataset(spark, data_dir, "trips")), held_out_from
    )
    predictions_df = TipModel.fit(train_df).predict(test_df)
    return predictions_df.select(
        "vendorid", PICKUP, PICKUP_ZONE, "trip_distance", "generous", "probability"
    )


def ratecode_imputation(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict a rate code for each trip that has no known code or is held out."""
    trips = with_known_code(read_dataset(spark, data_dir, "trips"))
    is_train = isnotnull("known_code") & (col("source_date") < held_out_from)
    predictions_df = RateCodeModel.fit(trips.filter(is_train)).predict(
        trips.filter(~is_train)
    )
    return predictions_df.select(
        "source_date", PICKUP, *ROUTE, "fare_amount", "known_code", "predicted_code"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_PERIOD
) -> DataFrame:
    """Return the last week's actual and forecast hourly pickups per zone, fitted on prior days."""
    trips, zones = read_datasets(spark, data_dir, "trips", "zone_lookup")
    train_days = DayRange(days.first, days.last - timedelta(days=7))
    test_days = DayRange(train_days.last + timedelta(days=1), days.last)
    model = DemandForecast.fit(
        trips.filter(col("source_date") < test_days.first), train_days
    )
    actuals_df = build_zone_hour_grid(zones, test_days).join(
        count_hourly_pickups(trips, test_days), [ZONE_ID, "hour_start"], "left"
    )
    return model.predict(actuals_df.fillna(0, "actual_trips"))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profiles."""
    return cluster_zones(read_dataset(spark, data_dir, "trips"))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probability for all customers. Every fifth line is held out from training."""
    examples_df = materialize(
        ChurnModel.examples(read_dataset(spark, data_dir, "churn_lines"))
    )
    customers = examples_df.withColumn("held_out", col("line_no") % 5 == 0)
    predictions_df = ChurnModel.fit(customers.filter(~col("held_out"))).predict(
        customers
    )
    return predictions_df.select(
        "file_name", "line_no", "held_out", "exited", "probability"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score relative to all trips and its top contributing feature."""
    trips = read_dataset(spark, data_dir, "trips")
    trip_cols = (
        *FILE_KEY,
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE,
        "trip_distance",
        "fare_amount",
        "total_amount",
    )
    return (
        AnomalyModel.fit(trips)
        .score(trips)
        .select(*trip_cols, "anomaly_score", "main_reason")
    )


def _train_test_split(
    trips: DataFrame, held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    is_held_out = col("source_date") >= held_out_from
    return trips.filter(~is_held_out), trips.filter(is_held_out)
