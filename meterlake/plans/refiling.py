"""Relocate objects that a year-shifted backfill stored under requested dates to their source dates.

A fact load with the same year offset reads from the source dates. Like the rest of this library,
the job never deletes data it did not write: it flags the misplaced objects that are safe to delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    isnull,
    lit,
    substr,
    when,
)

from meterlake.days import DayRange
from meterlake.functions.paths import parse_bronze_date, bronze_folder
from meterlake.plans.ingest import with_bronze_digest
from meterlake.scratch import materialize, materialized
from meterlake.sources.bronze import Bronze
from meterlake.sources.objects import copy_all, spread


def relocate_shifted_objects(
    bronze: Bronze, requested: DayRange, year_offset: int
) -> DataFrame:
    """Copy each object in the requested date range to its source date folder, without overwriting.

    Returns every object_key with its action: untouched (outside the range), moved (the target did
    not exist), merged (the target has identical content) or conflict (its content differs).
    final_key is the resulting location, from which stored_bytes and sha256 are read. `removable`
    flags a misplaced object whose target has a matching checksum. An interrupted run is safe to retry.
    """
    source_days = requested.shift_in_step(year_offset)
    if source_days.first <= requested.last and requested.first <= source_days.last:
        raise ValueError("the requested days overlap their source days")
    key = col("object_key")
    day = parse_bronze_date("object_key")
    is_misplaced = requested.covers(day) & key.startswith(
        concat(bronze_folder(day), lit("/"))
    )
    source_day = date_sub(day, (requested.first - source_days.first).days)
    target = when(is_misplaced, concat(bronze_folder(source_day), substr(key, lit(11))))
    action = (
        when(col("target") == key, "untouched")
        .when(isnull("held"), "moved")
        .when(col("held") == col("sha256"), "merged")
        .otherwise("conflict")
    )
    with materialized(with_bronze_digest(bronze.objects(), bronze)) as existing:
        targets = existing.select(key.alias("target"), col("sha256").alias("held"))
        sources = existing.withColumn("target", coalesce(target, key))
        plan = materialize(
            sources.join(targets, "target", "left").withColumn("action", action)
        )

    is_relocated = col("action").isin("moved", "merged")
    moves = plan.filter(is_relocated).select(
        key.alias("file_path"), col("target").alias("object_key"), "action", "sha256"
    )
    copy_all(
        spread(moves.filter("action = 'moved'"), "object_key"),
        bronze.store,
        bronze.store,
    )
    relocated = with_bronze_digest(
        moves.withColumnRenamed("sha256", "original"), bronze
    ).select(
        col("file_path").alias("object_key"),
        "action",
        key.alias("final_key"),
        "stored_bytes",
        "sha256",
        col("sha256").eqNullSafe(col("original")).alias("removable"),
    )
    unchanged = plan.filter(~is_relocated).withColumns(
        {"final_key": key, "removable": lit(False)}
    )
    return relocated.unionByName(unchanged.select(relocated.columns))
