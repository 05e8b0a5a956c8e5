"""Zone lookup joins. Rows with an unmatched zone are kept, with null attributes."""

from pyspark.sql import DataFrame

from meterlake.columns import DROPOFF_ZONE, PICKUP_ZONE, ZONE_ID
from meterlake.operators.joins import with_label


def with_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the borough of the pickup zone."""
    return with_label(df, PICKUP_ZONE, zones.select(ZONE_ID, "borough"), "borough")


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone names as pickup_zone and dropoff_zone."""
    zone_names = zones.select(ZONE_ID, "zone_name")
    return with_label(
        with_label(df, PICKUP_ZONE, zone_names, "pickup_zone"),
        DROPOFF_ZONE,
        zone_names,
        "dropoff_zone",
    )
