"""Graph reports that model zones as nodes and observed routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, min_by, struct, when

from meterlake.columns import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE, ZONE_ID
from meterlake.functions.clock import MICROS_PER_SECOND, micros_between
from meterlake.functions.numbers import floor_div, sum_where
from meterlake.operators.graph import page_rank, pointer_components, shortest_paths
from meterlake.operators.order_statistics import (
    count_value_frequencies,
    ceil_fraction_position,
    select_values_at_positions,
)
from meterlake.scratch import materialize

MAX_LEG_SECONDS = 3 * 3600


def flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank and its inbound and outbound trip counts."""
    edges = materialize(_build_flow_edges(trips))
    endpoint = col("end")
    weighted_degrees = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            sum_where(endpoint == "source", "weight").alias("trips_out"),
            sum_where(endpoint == "target", "weight").alias("trips_in"),
        )
    )
    return (
        page_rank(edges)
        .join(weighted_degrees, "node")
        .withColumnRenamed("node", ZONE_ID)
    )


def fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median route duration as edge cost."""
    duration_seconds = floor_div(micros_between(PICKUP, DROPOFF), MICROS_PER_SECOND)
    valid_trips = _filter_interzone_trips(trips).filter(
        duration_seconds.between(1, MAX_LEG_SECONDS)
    )
    medians = select_values_at_positions(
        count_value_frequencies(valid_trips, ROUTE, duration_seconds),
        ROUTE,
        {"cost": ceil_fraction_position(1, 2)},
    )
    edges = materialize(medians.select(*ROUTE, "cost").toDF("source", "target", "cost"))
    paths = shortest_paths(edges).toDF("from_zone", "to_zone", "best_seconds", "legs")
    direct_routes = edges.toDF("from_zone", "to_zone", "direct_seconds")
    return paths.join(direct_routes, ["from_zone", "to_zone"], "left")


def flow_districts(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination and return the connected components as districts."""
    # A zone with only inbound trips has no outgoing edges, so its target is null.
    endpoints = _build_flow_edges(_filter_interzone_trips(trips)).withColumn(
        "node", explode(array("source", "target"))
    )
    sort_key = when(col("node") == col("source"), struct(-col("weight"), "target"))
    top_edges = materialize(
        endpoints.groupBy("node").agg(min_by("target", sort_key).alias("target"))
    )
    node_components = materialize(top_edges.join(pointer_components(top_edges), "node"))
    districts = node_components.groupBy("component").agg(
        F.min("node").alias("district_id"), count("*").alias("district_zones")
    )
    return node_components.join(districts, "component").select(
        col("node").alias(ZONE_ID),
        col("target").alias("main_destination"),
        "district_id",
        "district_zones",
    )


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(col(PICKUP_ZONE) != col(DROPOFF_ZONE))


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    route_counts = trips.dropna(subset=list(ROUTE)).groupBy(*ROUTE).count()
    return route_counts.toDF("source", "target", "weight")
