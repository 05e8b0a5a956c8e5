"""Ingest upstream files into the bronze layer, byte for byte.

Files are copied rather than parsed and rewritten. This avoids decoding, preserves each file's
schema, and makes reruns idempotent, since a file only overwrites the object with the same name.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    isnull,
    lit,
    when,
)

from meterlake.columns import LOAD_DATE
from meterlake.days import DayRange
from meterlake.functions.numbers import sum_where
from meterlake.functions.paths import (
    parse_bronze_date,
    bronze_folder,
    bronze_key,
    parse_upstream_date,
    upstream_folder,
)
from meterlake.operators.spines import day_spine
from meterlake.scratch import materialize
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import Warehouse
from meterlake.sources.objects import (
    RetryPolicy,
    copy_files,
    list_files,
    spread,
    with_source_digest,
    with_stored_digest,
)
from meterlake.sources.stores import FileSource, InlineFileSource, Upstream

TRANSFER_LOG = "transfer_log"

log = logging.getLogger(__name__)


class LandingError(RuntimeError):
    """Raised when some files failed to copy, after all the others have been copied."""


def plan_copies(
    listing: DataFrame, days: DayRange | None = None, year_offset: int = 0
) -> DataFrame:
    """Classify each listed file_path, adding source_date, status, load_date and object_key.

    The status is bad_folder, out_of_range, not_parquet or wanted, and only wanted files get a key.
    With `year_offset`, the requested days map one-to-one to upstream days that many years earlier.
    If `days` is omitted, no date filter is applied.
    """
    path = col("file_path")
    source_date = col("source_date")
    in_range, offset_days = lit(True), 0
    if days is not None:
        in_range = days.shift_in_step(year_offset).covers(source_date)
        offset_days = _year_offset_in_days(days, year_offset)
    status = (
        when(source_date.isNull(), "bad_folder")
        .when(~in_range, "out_of_range")
        .when(~path.endswith(".parquet"), "not_parquet")
        .otherwise("wanted")
    )
    load_date = when(col("status") == "wanted", date_add(source_date, offset_days))
    return (
        listing.withColumn("source_date", parse_upstream_date(path))
        .withColumn("status", status)
        .withColumn(LOAD_DATE, load_date)
        .withColumn("object_key", bronze_key(LOAD_DATE, path))
    )


def copy_planned(
    plan: DataFrame,
    source: FileSource,
    bronze: Bronze,
    tasks: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Return the plan's wanted files with status copied or failed. Evaluation triggers the copy."""
    results = copy_files(
        _repartition_files(_filter_wanted(plan), source, tasks),
        source,
        bronze.store,
        retry,
    )
    return results.withColumn(
        "status", when(isnull("error"), "copied").otherwise("failed")
    )


def mirror_files(
    listing: DataFrame,
    source: FileSource,
    bronze: Bronze,
    days: DayRange | None = None,
    year_offset: int = 0,
    tasks: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
    skip_landed: bool = False,
) -> DataFrame:
    """Eagerly copy the wanted files in a listing, and return one status per file.

    A failed copy leaves any existing object in place and does not stop the others. `tasks`
    limits the number of concurrent downloads. `skip_landed` is for restarts: it skips files
    already in bronze with the listed size, or with any size if none is listed.
    """
    plan = plan_copies(listing, days, year_offset)
    plan = _filter_not_ingested(plan, bronze) if skip_landed else plan
    return materialize(copy_planned(plan, source, bronze, tasks, retry))


def run_transfers(
    listing: DataFrame,
    source: FileSource,
    bronze: Bronze,
    warehouse: Warehouse,
    **options,
) -> None:
    """Copy the files not yet ingested, and log the results under the next run number.

    Raises LandingError after logging if any copy failed. See mirror_files for options.
    """
    statuses = mirror_files(listing, source, bronze, skip_landed=True, **options)
    last_run = 0
    if warehouse.exists(TRANSFER_LOG):
        last_run = warehouse.read(TRANSFER_LOG).agg(F.max("run")).first()[0] or 0
    results = statuses.select("file_path", "object_key", "status", "attempts", "error")
    warehouse.append(TRANSFER_LOG, results.withColumn("run", lit(last_run + 1)))
    require_all_copied(statuses)


def get_transfer_history(warehouse: Warehouse, bronze: Bronze) -> DataFrame:
    """Return each logged file's total attempts, last successful run, and bronze size and digest."""
    landed_in_run = F.max(when(col("status") == "copied", col("run")))
    by_file = warehouse.read(TRANSFER_LOG).groupBy("file_path", "object_key")
    attempts = F.sum("attempts").cast("int").alias("attempts")
    return with_bronze_digest(
        by_file.agg(attempts, landed_in_run.alias("landed_in_run")), bronze
    )


def list_upstream(
    spark: SparkSession,
    upstream: Upstream,
    source_days: DayRange,
    tasks: int | None = None,
) -> DataFrame:
    """List the upstream files for `source_days` non-recursively. Missing days yield no rows."""
    folders = day_spine(spark, source_days).select(
        upstream_folder("day").alias("folder")
    )
    return list_files(folders, upstream, tasks)


def ingest_range(
    upstream: Upstream,
    bronze: Bronze,
    days: DayRange,
    year_offset: int = 0,
    tasks: int | None = None,
    **options,
) -> DataFrame:
    """Ingest the upstream Parquet files for a date range, skipping missing days.

    Returns one status per file, or raises LandingError if any failed, so that no load starts on an
    incomplete day. See mirror_files for options.
    """
    listing = list_upstream(
        bronze.spark, upstream, days.shift_in_step(year_offset), tasks
    )
    statuses = mirror_files(
        listing, upstream, bronze, days, year_offset, tasks, **options
    )
    require_all_copied(statuses)
    return statuses


def require_all_copied(statuses: DataFrame) -> None:
    """Raise LandingError if any file failed to copy."""
    is_failed = col("status") == "failed"
    first_error = F.min(when(is_failed, concat_ws(": ", "file_path", "error")))
    file_count, failure_count, sample_error = statuses.agg(
        count("*"), count_if(is_failed), first_error
    ).first()
    if failure_count:
        raise LandingError(
            f"{failure_count} files of {file_count} were not copied, such as {sample_error}"
        )
    log.info("copied %d files", file_count)


def ingest_day(upstream: Upstream, bronze: Bronze, day: date | str) -> DataFrame:
    """Ingest one upstream day into the bronze partition for the same date."""
    return ingest_range(upstream, bronze, DayRange.of(day, day))


def build_copy_report(
    statuses: DataFrame, days: DayRange, year_offset: int = 0
) -> DataFrame:
    """Aggregate copy results per requested day, even if missing, plus a total with null dates."""
    requested_days = day_spine(statuses.sparkSession, days).select(
        col("day").alias(LOAD_DATE), lit("requested").alias("status")
    )
    status = col("status")
    counts = (
        statuses.unionByName(requested_days, allowMissingColumns=True)
        .rollup(LOAD_DATE)
        .agg(
            count_if(status == "requested").alias("days_processed"),
            count_if(status == "copied").alias("files_copied"),
            count_if(status == "failed").alias("files_failed"),
            sum_where(status == "copied", "bytes_copied").alias("bytes_copied"),
        )
    )
    source_date = date_sub(LOAD_DATE, _year_offset_in_days(days, year_offset)).alias(
        "source_date"
    )
    return counts.select(LOAD_DATE, source_date, *counts.columns[1:])


def resume_mirror(
    listing: DataFrame,
    source: FileSource,
    bronze: Bronze,
    days: DayRange,
    year_offset: int = 0,
    whole_zone: bool = True,
) -> DataFrame:
    """Resume an interrupted copy, writing only the objects that are missing or differ.

    Returns one row per planned or existing key: the action (extra, failed, copied, kept or
    replaced), and the object's final stored_bytes and sha256. Nothing is deleted. Actions are
    materialized before copying starts, so a task retry cannot change them. If `whole_zone` is
    False, objects outside the partitions for `days` are neither read nor reported.
    """
    planned = _filter_wanted(plan_copies(listing, days, year_offset)).select(
        "object_key", source.column
    )
    stored = bronze.objects().filter(
        lit(whole_zone) | days.covers(parse_bronze_date("object_key"))
    )
    actions = materialize(
        _compare_with_stored(planned, source, with_bronze_digest(stored, bronze))
    )
    needs_copy = col("action").isin("copied", "replaced")
    pending = planned.join(
        actions.filter(needs_copy).select("object_key", "action"), "object_key"
    )
    results = materialize(
        copy_files(_repartition_files(pending, source), source, bronze.store)
    )
    action = when(isnull("error"), col("action")).otherwise("failed")
    copy_actions = results.select("object_key", action.alias("action"))
    return actions.filter(~needs_copy).unionByName(
        with_bronze_digest(copy_actions, bronze)
    )


def with_bronze_digest(statuses: DataFrame, bronze: Bronze) -> DataFrame:
    """Add stored_bytes and sha256, computed from the bronze object at each object_key."""
    return with_stored_digest(spread(statuses, "object_key"), bronze.store)


def _compare_with_stored(
    planned: DataFrame, source: FileSource, stored: DataFrame
) -> DataFrame:
    """Determine each key's action by comparing digests, to avoid shuffling file contents."""
    source_digests = with_source_digest(_repartition_files(planned, source), source)
    action = (
        when(isnull("planned"), "extra")
        .when(isnull("source_sha256"), "failed")
        .when(isnull("sha256"), "copied")
        .when(col("sha256") == col("source_sha256"), "kept")
        .otherwise("replaced")
    )
    return (
        source_digests.withColumn("planned", lit(True))
        .join(stored, "object_key", "full")
        .select("object_key", action.alias("action"), "stored_bytes", "sha256")
    )


def _filter_not_ingested(plan: DataFrame, bronze: Bronze) -> DataFrame:
    folders = (
        _filter_wanted(plan).select(bronze_folder(LOAD_DATE).alias("folder")).distinct()
    )
    bronze_files = list_files(folders, bronze.store).select("file_path", "size_bytes")
    ingested = materialize(bronze_files.toDF("landed_key", "landed_bytes"))
    join_condition = col("object_key") == col("landed_key")
    if "size_bytes" in plan.columns:
        join_condition &= coalesce("size_bytes", "landed_bytes") == col("landed_bytes")
    return plan.join(ingested, join_condition, "left_anti")


def _year_offset_in_days(days: DayRange, year_offset: int) -> int:
    return (days.first - days.shift_in_step(year_offset).first).days


def _filter_wanted(plan: DataFrame) -> DataFrame:
    return plan.filter(col("status") == "wanted")


def _repartition_files(
    files: DataFrame, source: FileSource, tasks: int | None = None
) -> DataFrame:
    """Repartition files by key. Inline content is partitioned by its scan and needs no shuffle."""
    return (
        files
        if isinstance(source, InlineFileSource)
        else spread(files, "object_key", tasks)
    )
