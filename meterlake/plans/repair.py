"""Reload the star schema, or repair the duplicates and id collisions left by plain append loads.

Such loads re-append the dimensions on every run, load retried days twice, and restart row ids at 0.
The repair needs only the warehouse tables. It is idempotent and can be interrupted at any point
without data loss; a rerun completes any remaining work.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    to_date,
    unix_date,
    when,
)

from meterlake.columns import LOAD_DATE, TRIP_ID
from meterlake.operators.row_ids import (
    IDS_PER_DAY,
    ORIGIN_FILE,
    ORIGIN_ROW,
    assign_ids,
    plan_id_blocks,
)
from meterlake.plans.dimensions import DIM_LOCATION, DIMENSION_KEYS
from meterlake.plans.facts import REPAIR_COLUMNS, FactTable, LoadMode
from meterlake.plans.zones import apply_latest_revisions
from meterlake.scratch import materialized
from meterlake.sources.catalog import Warehouse

# monotonically_increasing_id() uses this many low bits for the row counter, below the partition id.
_COUNTER_BITS = 33
# A day's ids that differ only in this many low bits go to the same task and output file.
_RUN_BITS = 18


def reload_star(fact: FactTable, zone_revisions: DataFrame, trips: DataFrame) -> None:
    """Overwrite the location dimension with its revised rows, then the fact table with `trips`.

    `trips` must have a load_date. A failed write leaves its table unchanged, and a rerun completes
    the reload.
    """
    warehouse = fact.warehouse
    warehouse.overwrite(
        DIM_LOCATION,
        apply_latest_revisions(warehouse.read(DIM_LOCATION), zone_revisions),
    )
    fact.load([trips], LoadMode.OVERWRITE)


def repair_star(fact: FactTable) -> list[date]:
    """Deduplicate dimensions by key and facts by load date and trip id, and make trip ids unique.

    Returns the rewritten days. Their fact rows get old_tripid and copies populated.
    """
    for table, key in DIMENSION_KEYS.items():
        if fact.warehouse.exists(table):
            _deduplicate_table(fact.warehouse, table, key)
    fact.warehouse.add_columns(fact.name, REPAIR_COLUMNS)
    id_counts = fact.read().groupBy(LOAD_DATE, TRIP_ID).count()
    invalid_ids = id_counts.filter((col("count") > 1) | ~_is_id_in_day_range())
    max_copies = dict(
        invalid_ids.groupBy(to_date(LOAD_DATE)).agg(F.max("count")).collect()
    )
    days = sorted(max_copies)
    if days:
        _repair_days(fact, days, doubled={day for day in days if max_copies[day] > 1})
    return days


def _deduplicate_table(warehouse: Warehouse, table: str, key: str) -> None:
    existing = warehouse.read(table)
    deduplicated = (
        existing.groupBy(key).agg(F.min(struct("*")).alias("row")).select("row.*")
    )
    if deduplicated.count() < existing.count():
        warehouse.overwrite(table, deduplicated)


def _repair_days(fact: FactTable, days: list[date], doubled: Collection[date]) -> None:
    """Rewrite `days`, reassigning out-of-range ids to follow the highest id in each day's range.

    Only the `doubled` days contain duplicates. The other days are rewritten without a shuffle.
    """
    trip_id = col(TRIP_ID)
    facts = _with_id_as_origin(fact.read(days))
    if not facts.filter(trip_id.isNull()).isEmpty():
        raise ValueError(
            f"{fact.name} has rows without a {TRIP_ID}, whose copies cannot be told"
        )
    in_range = facts.filter(_is_id_in_day_range())
    out_of_range = facts.filter(~_is_id_in_day_range())
    max_ids = in_range.groupBy(LOAD_DATE).agg(F.max(trip_id).alias("highest_id"))
    unique_facts = fact.read(day for day in days if day not in doubled)
    deduplicated = unique_facts.unionByName(
        _deduplicate_facts(fact.read(doubled))
    ).withColumns(
        {
            "old_tripid": coalesce("old_tripid", trip_id),
            "copies": coalesce("copies", lit(1)),
        }
    )
    with materialized(plan_id_blocks(out_of_range, LOAD_DATE, max_ids)) as blocks:
        reassigned = assign_ids(
            _with_id_as_origin(deduplicated), blocks, LOAD_DATE, "moved_id"
        )
        new_id = when(_is_id_in_day_range(), trip_id).otherwise(col("moved_id"))
        repaired = reassigned.withColumn(TRIP_ID, new_id).drop("moved_id")
        with fact.warehouse.without_sort(fact.name, repaired) as unsorted:
            fact.warehouse.rewrite_days(fact.name, LOAD_DATE, unsorted, days)


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate by day and trip id, counting `copies`. The same shuffle partitions the write."""
    bucketed = facts.withColumn("id_run", shiftright(TRIP_ID, _RUN_BITS))
    # Duplicates tie in this ordering, so the sum covers them all and both columns share one sort.
    trip_window = Window.partitionBy(LOAD_DATE, "id_run", TRIP_ID).orderBy(TRIP_ID)
    counted = bucketed.repartition(LOAD_DATE, "id_run").withColumns(
        {
            "copies": F.sum(coalesce("copies", lit(1))).over(trip_window),
            "copy_number": row_number().over(trip_window),
        }
    )
    return counted.filter("copy_number = 1").drop("id_run", "copy_number")


def _with_id_as_origin(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            ORIGIN_FILE: shiftright(TRIP_ID, _COUNTER_BITS),
            ORIGIN_ROW: col(TRIP_ID).bitwiseAND(2**_COUNTER_BITS - 1),
        }
    )


def _is_id_in_day_range() -> Column:
    first_id = unix_date(LOAD_DATE).cast("long") * IDS_PER_DAY
    return col(TRIP_ID).between(first_id, first_id + IDS_PER_DAY - 1)
