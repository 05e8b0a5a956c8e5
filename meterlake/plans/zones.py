"""Apply zone lookup revisions in place (SCD Type 1) or as versioned history (SCD Type 2).

A revision replaces a zone's entire row as of revised_at, so nulls overwrite existing values. Ties
on revised_at are resolved by the highest revision_id, which is the revision received last.
"""

from pyspark.sql import DataFrame

from meterlake.columns import ZONE_ATTRIBUTES, ZONE_ID
from meterlake.operators.changes import get_latest_per_key, build_scd2_history
from meterlake.operators.joins import upsert
from meterlake.plans.dimensions import DIM_LOCATION
from meterlake.plans.snapshots import sync_table
from meterlake.sources.catalog import Warehouse

DIM_LOCATION_HISTORY = "dimlocation_history"


def apply_latest_revisions(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every zone from either input, with its latest revision applied if it has one."""
    latest = get_latest_per_key(revisions, [ZONE_ID], ["revised_at", "revision_id"])
    return upsert(zones, latest.select(ZONE_ID, *ZONE_ATTRIBUTES), [ZONE_ID])


def merge_zone_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision of each zone into the location dimension.

    Returns every zone with its current values and change type: inserted, updated or unchanged.
    """
    merged = apply_latest_revisions(warehouse.read(DIM_LOCATION), revisions)
    return sync_table(warehouse, DIM_LOCATION, merged, ZONE_ID).select(
        ZONE_ID, *ZONE_ATTRIBUTES, "change"
    )


def build_zone_history(zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each zone version with its validity period. Lookup rows have an unbounded start."""
    deduplicated = get_latest_per_key(
        revisions, [ZONE_ID, "revised_at"], ["revision_id"]
    )
    versions = zones.unionByName(
        deduplicated.withColumnRenamed("revised_at", "valid_from"),
        allowMissingColumns=True,
    )
    return build_scd2_history(versions, ZONE_ID, ZONE_ATTRIBUTES)


def load_zone_history(
    warehouse: Warehouse, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Fully rebuild and return the history table, since late revisions can affect any period."""
    warehouse.overwrite(DIM_LOCATION_HISTORY, build_zone_history(zones, revisions))
    return warehouse.read(DIM_LOCATION_HISTORY)
