"""Lookups and null-safe joins, which treat null keys as equal just as groupBy does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# About 50 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it fits `max_rows`."""
    return broadcast(df) if df.count() <= max_rows else df


def with_label(
    df: DataFrame, key: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Add a label from a two-column (key, label) lookup table, or null for unmatched keys."""
    joined = df.join(
        labels.toDF("_label_key", output_col), col(key) == col("_label_key"), "left"
    )
    return joined.drop("_label_key")


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on the given keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def upsert(stored: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all `changed` rows plus the `stored` rows whose key is not in `changed`."""
    return join_groups(stored, changed.select(*keys), keys, "left_anti").unionByName(
        changed
    )
