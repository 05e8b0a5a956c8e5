"""Change tracking for keyed tables: deduplication, snapshot diffs and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, with partial aggregation before the shuffle."""
    value_cols = df.drop(*keys).columns
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compare two snapshots of a table that has one row per key.

    Return the key, the change type (inserted, deleted, updated or unchanged), the new values, and
    the old values as previous_NAME. Comparisons are exact and null-safe.
    """
    value_cols = new_df.drop(key).columns
    old, new = col("old"), col("new")
    joined_df = old_df.select(key, struct(*value_cols).alias("old")).join(
        new_df.select(key, struct(*value_cols).alias("new")), key, "full"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    previous_cols = (old[name].alias(f"previous_{name}") for name in value_cols)
    return joined_df.select(key, change_type.alias("change"), "new.*", *previous_cols)


def build_scd2_history(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 versions with validity intervals from each key's successive states.

    `df` has one row per key and valid_from, where null means no lower bound. A row with unchanged
    values does not create a version. valid_to is exclusive, and null for the current version.
    """
    window = Window.partitionBy(key).orderBy(col("valid_from").asc_nulls_first())
    state = struct(*value_cols)
    flagged_df = df.withColumn("differs", ~state.eqNullSafe(lag(state).over(window)))
    valid_to = lead("valid_from").over(window)
    return flagged_df.filter("differs").select(
        key,
        row_number().over(window).alias("version_no"),
        *value_cols,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
