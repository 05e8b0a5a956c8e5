"""Exactly-once streaming sinks for non-transactional tables.

After a restart, Spark replays the uncommitted micro-batch. A sink therefore saves its output to a
write-ahead journal before modifying the table. A replayed batch is written from its journal entry,
regardless of the state the first attempt left the table in.
"""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from meterlake.operators.joins import join_groups, upsert
from meterlake.scratch import RollingCheckpoint, materialized
from meterlake.sources.catalog import (
    collect_distinct_days,
    rebalance_by,
    day_partition_filter,
)
from meterlake.sources.folders import Folder, escape_glob
from meterlake.streaming.job import Sink, StreamJob

BATCH_ID = "batch_id"


class BatchJournal:
    """Write-ahead journal of one DataFrame per batch, with the lifetime of the stream checkpoint."""

    def __init__(self, job: StreamJob, table: str):
        self._spark = job.warehouse.spark
        self._folder = Folder(self._spark, job.journal_folder(table))
        self._notes = RollingCheckpoint(self._spark, self._folder.location)

    def find(self, batch_id: int) -> DataFrame | None:
        """Return the journaled rows for a batch, or None if it has no complete entry."""
        markers = self._folder.glob(f"{batch_id}-*/_SUCCESS")
        if not markers:
            return None
        entry_path = f"{self._folder.location}/{posixpath.dirname(markers[0])}"
        return self._spark.read.parquet(escape_glob(entry_path))

    def settle(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Return the batch's journal entry, creating it from `rows` if it does not exist."""
        journaled_df = self.find(batch_id)
        return (
            self._notes.write(rows, label=str(batch_id))
            if journaled_df is None
            else journaled_df
        )


def append_deduplicated(
    job: StreamJob, table: str, rows: DataFrame, day_col: str
) -> Sink:
    """Build a sink that deduplicates each batch against its days' stored rows and appends it.

    Rows for days not yet in the table cannot match a stored row, so they skip the anti join.
    Each batch writes its own partition under each `day_col` partition, which a retry overwrites.
    """
    warehouse = job.warehouse
    partition_by = [day_col, BATCH_ID]

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn(BATCH_ID, lit(batch_id).cast("long"))

    def write_new_rows(new_df: DataFrame, batch_id: int) -> None:
        output_df = rebalance_by(with_batch_id(new_df, batch_id), day_col)
        warehouse.replace_partitions(table, output_df, partition_by)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.keeps_plain_files:
            # The catalog does not list such a table's partitions, and scanning for them costs more.
            may_exist = lit(True)
        elif stored_days := warehouse.days(table, day_col):
            may_exist = coalesce(day_partition_filter(day_col, stored_days), lit(False))
        else:
            write_new_rows(batch_df.distinct(), batch_id)
            return
        with materialized(
            batch_df.filter(may_exist).distinct(), reader=warehouse.spark
        ) as candidates_df:
            prior_batch_filter = day_partition_filter(
                day_col, collect_distinct_days(candidates_df, day_col)
            ) & (col(BATCH_ID) < batch_id)
            existing_df = (
                warehouse.read(table).filter(prior_batch_filter).drop(BATCH_ID)
            )
            new_df = join_groups(
                candidates_df, existing_df, candidates_df.columns, "left_anti"
            )
            write_new_rows(
                new_df.unionByName(batch_df.filter(~may_exist).distinct()), batch_id
            )

    warehouse.ensure_table(table, with_batch_id(rows, 0).schema, partition_by)
    return Sink(table, rows, write_batch)


def merge_by_day(
    job: StreamJob,
    table: str,
    rows: DataFrame,
    day_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    then: Callable[[DataFrame], None] | None = None,
) -> Sink:
    """Build a sink that aggregates each batch to the table's schema and merges it with stored rows.

    The table is partitioned by `day_col`, and a batch reads and overwrites only the partitions it
    affects. The `then` callback receives all rows of those partitions, to update a derived table.
    """
    warehouse = job.warehouse
    journal = BatchJournal(job, table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark recomputes lost cache blocks, so only the journal needs a durable write.
        updates_df = aggregate(batch_df).persist()
        try:
            affected_days = collect_distinct_days(updates_df, day_col)
            if not affected_days:
                return
            existing_df = warehouse.read(table).filter(
                day_partition_filter(day_col, affected_days)
            )
            merged_df = journal.settle(batch_id, merge(existing_df, updates_df))
        finally:
            updates_df.unpersist()
        warehouse.replace_partitions(table, rebalance_by(merged_df, day_col), [day_col])
        if then:
            then(merged_df)

    warehouse.ensure_table(table, aggregate(rows).schema, [day_col])
    return Sink(table, rows, write_batch)


def upsert_by_day(
    job: StreamJob,
    table: str,
    updates_df: DataFrame,
    day_col: str,
    keys: Sequence[str],
    then: Callable[[DataFrame], None] | None = None,
) -> Sink:
    """Build a sink that upserts a streaming aggregation's results by `keys`. See merge_by_day."""
    return merge_by_day(
        job,
        table,
        updates_df,
        day_col,
        lambda batch_df: batch_df,
        partial(upsert, keys=keys),
        then,
    )
