"""Compact daily fact table partitions that repeated appends have fragmented into small files.

New files are written alongside the old ones and validated against them. Each partition's location
is then switched in one catalog update, so an interruption leaves every partition complete and
in-flight queries keep their files. Deleting the old directories is left to the retention policy.
"""

import uuid
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    count,
    pmod,
    regexp_replace,
    shiftright,
    when,
    xxhash64,
)

from meterlake.columns import LOAD_DATE, TRIP_ID
from meterlake.plans.facts import FactTable
from meterlake.scratch import materialize
from meterlake.sources.catalog import day_partition_filter

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Ids that differ only in these low bits go to the same file, keeping consecutive ids co-located.
_RUN_BITS = 10


def get_storage_stats_by_day(facts: DataFrame) -> DataFrame:
    """Return the file count, bytes and folder per day of a table scan, reading no data columns."""
    return (
        facts.filter(col("_metadata.row_index") == 0)
        .groupBy(LOAD_DATE)
        .agg(
            count("*").alias("files"),
            F.sum("_metadata.file_size").alias("bytes"),
            F.min(regexp_replace("_metadata.file_path", r"/[^/]*\z", "")).alias(
                "folder"
            ),
        )
    )


def compact(fact: FactTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions with more files than their size requires. Loads must not run concurrently.

    Returns every day with files_before, files_after and, if it was rewritten, its retired_folder.
    """
    warehouse = fact.warehouse
    if not warehouse.keeps_plain_files:
        raise ValueError(
            f"{warehouse.provider} tables are compacted by their own maintenance"
        )
    stats_before = materialize(get_storage_stats_by_day(fact.read()))
    target_files = ceil(col("bytes") / target_bytes)
    file_counts = dict(
        stats_before.filter(col("files") > target_files)
        .select(LOAD_DATE, target_files)
        .collect()
    )
    if file_counts:
        folder = f"{warehouse.location(fact.name)}/_compacted/{uuid.uuid4().hex}"
        _write_copy(fact.read(file_counts), file_counts, folder)
        warehouse.refresh(fact.name)
        _validate_copy(fact.read(file_counts), folder)
        for day in file_counts:
            warehouse.relocate_day(
                fact.name, LOAD_DATE, day, f"{folder}/{LOAD_DATE}={day}"
            )
    stats_after = get_storage_stats_by_day(fact.read()).select(
        LOAD_DATE, col("files").alias("files_after")
    )
    return stats_before.join(stats_after, LOAD_DATE).select(
        LOAD_DATE,
        col("files").alias("files_before"),
        "files_after",
        when(day_partition_filter(LOAD_DATE, file_counts), col("folder")).alias(
            "retired_folder"
        ),
    )


def _write_copy(facts: DataFrame, file_counts: dict[date, int], folder: str) -> None:
    """Write each daily partition as the given number of files, with one task per file."""
    counts = file_counts.values()
    file_layout = facts.sparkSession.createDataFrame(
        zip(file_counts, counts, accumulate(counts, initial=0)),
        f"{LOAD_DATE} DATE, _files INT, _first_file INT",
    )
    id_range_hash = xxhash64(shiftright(TRIP_ID, _RUN_BITS))
    partition_id = (col("_first_file") + pmod(id_range_hash, col("_files"))).cast("int")
    # The layout is safe to broadcast: it has one row per calendar day regardless of table size.
    repartitioned = facts.join(broadcast(file_layout), LOAD_DATE).repartitionById(
        sum(counts), partition_id
    )
    repartitioned.drop("_files", "_first_file").write.partitionBy(LOAD_DATE).parquet(
        folder
    )


def _validate_copy(facts: DataFrame, folder: str) -> None:
    """Raise if the copy's row count or id checksum differs from the original for any day."""
    compacted = facts.sparkSession.read.schema(facts.schema).parquet(folder)
    original_stats, compacted_stats = (
        set(df.groupBy(LOAD_DATE).agg(count("*"), bit_xor(xxhash64(TRIP_ID))).collect())
        for df in (facts, compacted)
    )
    if original_stats != compacted_stats:
        raise RuntimeError(
            f"the compacted copy in {folder} differs from the unchanged table"
        )
