"""Fact load with per-file reconciliation: each bronze file is fully loaded or marked unreadable."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from meterlake.columns import LOAD_DATE, TRIP_ID
from meterlake.functions.measures import revenue, trip_aggregates
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.row_ids import ORIGIN_FILE, number_files
from meterlake.plans.facts import FactTable, LoadMode
from meterlake.scratch import materialize, materialized
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import (
    collect_distinct_days,
    rebalance_by,
    day_partition_filter,
)

FILE_LEDGER = "file_ledger"


class LedgerError(RuntimeError):
    """Raised when fact table row counts do not match those of the loaded files."""


def load_with_ledger(
    bronze: Bronze,
    fact: FactTable,
    days: Collection[date],
    set_aside_unreadable: bool = False,
) -> DataFrame:
    """Overwrite the fact and ledger partitions for `days`, and return their ledger rows.

    The ledger records each file's object_key, layout, status (loaded or unreadable), reason (if
    unreadable), bronze_rows (from its footer), first_tripid and fact_rows (counted after the load).
    Raises LedgerError after writing the ledger if the two counts differ for any file.
    """
    warehouse = fact.warehouse
    delivery = bronze.open(
        bronze.present(days), set_aside_unreadable=set_aside_unreadable
    )
    fact.load_delivery(delivery, LoadMode.REPLACE_DAYS, days)
    id_blocks = number_files(
        delivery.files.withColumn(ORIGIN_FILE, col("object_key")), LOAD_DATE
    )
    files = id_blocks.select(
        "object_key",
        "layout",
        when(isnull("damage"), "loaded").otherwise("unreadable").alias("status"),
        col("damage").alias("reason"),
        col("row_count").alias("bronze_rows"),
        col("id_offset").alias("first_tripid"),
        LOAD_DATE,
    )
    fact_counts = (
        join_facts_to_ledger(_read_facts(fact, days), files)
        .groupBy("object_key")
        .count()
    )
    files_with_counts = files.join(
        fact_counts.toDF("object_key", "fact_rows"), "object_key", "left"
    )
    with materialized(files_with_counts.fillna(0, "fact_rows")) as ledger:
        warehouse.replace_partitions(
            FILE_LEDGER, rebalance_by(ledger, LOAD_DATE), [LOAD_DATE]
        )
        warehouse.clear_days(
            FILE_LEDGER, LOAD_DATE, set(days) - collect_distinct_days(ledger, LOAD_DATE)
        )
        if mismatch := ledger.filter("fact_rows != coalesce(bronze_rows, 0)").first():
            raise LedgerError(
                f"{mismatch.object_key} has {mismatch.bronze_rows} rows, but the fact {mismatch.fact_rows}"
            )
    return warehouse.read(FILE_LEDGER).filter(day_partition_filter(LOAD_DATE, days))


def join_facts_to_ledger(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the facts loaded from the ledger's files, each with its source object_key.

    Each file has a contiguous ID range. IDs are bucketed by the average file row count, which turns
    the range join into an equi-join with few candidates per fact.
    """
    id_ranges = ledger.filter("bronze_rows > 0").select(
        "object_key", "first_tripid", "bronze_rows"
    )
    bucket_size = lit(int(id_ranges.agg(avg("bronze_rows")).first()[0] or 1))
    first_id = col("first_tripid")
    last_id = first_id + col("bronze_rows") - 1
    buckets = sequence(
        *(call_function("div", bound, bucket_size) for bound in (first_id, last_id))
    )
    bucketed_ranges = broadcast_if_small(
        materialize(id_ranges.withColumn("id_bucket", explode(buckets)))
    )
    bucketed_facts = facts.withColumn(
        "id_bucket", call_function("div", TRIP_ID, bucket_size)
    )
    matched = bucketed_facts.join(bucketed_ranges, "id_bucket").filter(
        col(TRIP_ID).between(first_id, last_id)
    )
    return matched.drop("id_bucket", "first_tripid", "bronze_rows")


def with_file_totals(ledger: DataFrame, fact: FactTable) -> DataFrame:
    """Add revenue and zone_fees per file, for reconciliation against the publisher's totals."""
    facts = join_facts_to_ledger(
        _read_facts(fact, collect_distinct_days(ledger, LOAD_DATE)), ledger
    )
    totals = facts.groupBy("object_key").agg(
        *trip_aggregates(), F.sum("zone_fee").alias("zone_fees")
    )
    zone_fees = coalesce("zone_fees", lit(0)).cast("decimal(19,2)").alias("zone_fees")
    return ledger.join(totals, "object_key", "left").select(
        *ledger.columns, revenue(), zone_fees
    )


def _read_facts(fact: FactTable, days: Collection[date]) -> DataFrame:
    """Read facts for `days`, allowing a missing table (no readable files) or zone_fee (old files)."""
    required_schema = f"{TRIP_ID} BIGINT, total_amount DOUBLE, zone_fee DECIMAL(9,2)"
    empty_df = fact.warehouse.spark.createDataFrame([], required_schema).limit(0)
    return fact.read(days).unionByName(empty_df, True) if fact.exists() else empty_df
