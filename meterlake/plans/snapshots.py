"""Synchronize a lake table with the current snapshot of its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from meterlake.operators.changes import diff_snapshots
from meterlake.scratch import materialize
from meterlake.sources.catalog import Warehouse


def sync_table(
    warehouse: Warehouse, table: str, snapshot: DataFrame, key: str
) -> DataFrame:
    """Apply inserts, updates and deletes so that a table matches `snapshot`, and return the diff.

    `snapshot` must have one row per key. Duplicate rows in the table count once and are
    deduplicated. The diff is materialized before the table is modified, and the write is skipped
    if the table already matches. See diff_snapshots for the output schema.
    """
    warehouse.ensure_table(table, snapshot.schema)
    existing = warehouse.read(table)
    changes = materialize(diff_snapshots(existing.distinct(), snapshot, key))
    change = col("change")
    key_count, unchanged_count = changes.agg(
        count("*"), count_if(change == "unchanged")
    ).first()
    if unchanged_count < key_count or unchanged_count < existing.count():
        warehouse.overwrite(
            table, changes.filter(change != "deleted").select(existing.columns)
        )
    return changes
