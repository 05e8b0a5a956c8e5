"""Streaming loads from upstream to bronze and from bronze to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from meterlake.columns import FILE_KEY, LOAD_DATE, TRIP_ID
from meterlake.functions.measures import REVENUE_CENTS, TRIP_COUNT, trip_aggregates
from meterlake.functions.money import from_cents
from meterlake.functions.numbers import sum_where
from meterlake.operators.editions import PUBLISHED_AT
from meterlake.operators.row_ids import plan_id_blocks, with_origin
from meterlake.plans.facts import FACT_TRIP, FactTable, to_facts
from meterlake.plans.ingest import copy_planned, plan_copies
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import collect_distinct_days, rebalance_by
from meterlake.sources.stores import FileSource
from meterlake.streaming.job import Sink, StreamJob
from meterlake.streaming.sinks import BatchJournal, upsert_by_day

COPY_STATUSES = "copy_statuses"
FILE_EDITIONS = "file_editions"
CURRENT_FILES = "current_files"


def load_arriving_trips(
    job: StreamJob, bronze_stream: DataFrame, table: str = FACT_TRIP
) -> None:
    """Append the rows of each new bronze file to the fact table exactly once.

    Each batch's IDs are journaled before its rows are written. A replayed batch reuses the same
    IDs and appends only the rows missing from the fact table.
    """
    fact_table = FactTable(job.warehouse, table)
    fact_table.ensure(bronze_stream)
    journal = BatchJournal(job, table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips, _ = fact_table.fit([batch_df])
        id_blocks = journal.find(batch_id)
        if id_blocks is None:
            max_ids = fact_table.highest_ids(collect_distinct_days(trips, LOAD_DATE))
            id_blocks = journal.settle(
                batch_id, plan_id_blocks(trips, LOAD_DATE, max_ids)
            )
            facts = to_facts(trips, id_blocks)
        else:
            days = collect_distinct_days(id_blocks, LOAD_DATE)
            job.warehouse.register_days(table, LOAD_DATE, days)
            facts = to_facts(trips, id_blocks).join(
                fact_table.read(days), TRIP_ID, "left_anti"
            )
        with job.warehouse.without_sort(table, facts) as unsorted_df:
            job.warehouse.append(table, unsorted_df, [LOAD_DATE])
        job.warehouse.refresh(table)

    job.run(Sink(table, with_origin(bronze_stream), write_batch))


def mirror_arriving_files(
    job: StreamJob, listing: DataFrame, source: FileSource, bronze: Bronze
) -> None:
    """Copy eligible files to bronze as they are listed, even if late, and record their status."""
    job.run(Sink(COPY_STATUSES, copy_planned(plan_copies(listing), source, bronze)))


def compute_copy_totals(statuses: DataFrame) -> DataFrame:
    """Aggregate copy statuses by source date."""
    is_copied = col("status") == "copied"
    return statuses.groupBy("source_date").agg(
        count_if(is_copied).alias("files_copied"),
        count_if(~is_copied).alias("files_failed"),
        sum_where(is_copied, "bytes_copied").alias("bytes_copied"),
        F.max("modified_at").alias("last_modified"),
    )


def track_editions(job: StreamJob, resends: DataFrame) -> None:
    """Maintain one row per resent file, summarizing its latest edition.

    Editions may span batches and arrive out of order. Each has its own running totals, so a
    late-arriving older edition never overwrites a newer one.
    """
    date_col = "source_date"
    key_cols = (*FILE_KEY, PUBLISHED_AT)
    totals = resends.groupBy(*key_cols).agg(*trip_aggregates())
    job.warehouse.ensure_table(
        CURRENT_FILES, _summarize_latest_editions(totals).schema, [date_col]
    )

    def update_current_files(editions: DataFrame) -> None:
        job.warehouse.replace_partitions(
            CURRENT_FILES,
            rebalance_by(_summarize_latest_editions(editions), date_col),
            [date_col],
        )

    job.run(
        upsert_by_day(
            job, FILE_EDITIONS, totals, date_col, key_cols, then=update_current_files
        )
    )


def _summarize_latest_editions(editions: DataFrame) -> DataFrame:
    return editions.groupBy(*FILE_KEY).agg(
        count("*").alias("editions"),
        F.max(PUBLISHED_AT).alias(PUBLISHED_AT),
        max_by(TRIP_COUNT, PUBLISHED_AT).alias("row_count"),
        from_cents(max_by(REVENUE_CENTS, PUBLISHED_AT)).alias("revenue"),
    )
