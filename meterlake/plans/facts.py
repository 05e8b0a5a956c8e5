"""Trip fact table: one row per bronze row, with a row ID, minute keys and an integer rate code.

The table is partitioned by load_date, like bronze. A load from bronze is therefore a scan and a
write with no shuffle or sort of the trips, and it never reads or modifies other partitions.
"""

import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meterlake.columns import (
    DROPOFF,
    DROPOFF_MINUTE,
    LOAD_DATE,
    PICKUP,
    PICKUP_MINUTE,
    TRIP_ID,
)
from meterlake.days import DayRange
from meterlake.functions.clock import minute_key
from meterlake.functions.numbers import whole_code
from meterlake.operators.layouts import (
    SchemaDrift,
    compare_schemas,
    conform_to_schema,
    union_by_name,
)
from meterlake.operators.row_ids import (
    ORIGIN_FILE,
    ORIGIN_ROW,
    assign_ids,
    has_origin,
    number_files,
    plan_id_blocks,
    with_origin,
    without_origin,
)
from meterlake.scratch import materialized
from meterlake.sources.bronze import Bronze, Delivery
from meterlake.sources.catalog import (
    Warehouse,
    collect_distinct_days,
    rebalance_by,
    day_partition_filter,
)

FACT_TRIP = "facttrip"

# Columns added by a repair: each row's previous ID and the number of times it was stored.
REPAIR_COLUMNS = {"old_tripid": "BIGINT", "copies": "BIGINT"}
_ADDED_COLUMNS = (TRIP_ID, PICKUP_MINUTE, DROPOFF_MINUTE)

log = logging.getLogger(__name__)


class LoadMode(StrEnum):
    APPEND = "append"
    """Append all rows. Reloading a day duplicates its rows under new IDs."""

    OVERWRITE = "overwrite"
    """Overwrite the whole table, including other days, and keep its schema."""

    REPLACE_DAYS = "replace_days"
    """Overwrite only the partitions for the loaded days. Idempotent."""

    REBUILD = "rebuild"
    """Recreate the table with the merged schema of all input batches."""


def with_integer_rate_code(trips: DataFrame) -> DataFrame:
    """Cast the rate code to an integer, preserving the case of the source column name."""
    rate_col = next(
        (name for name in trips.columns if name.lower() == "ratecodeid"), None
    )
    return trips.withColumn(rate_col, whole_code(rate_col)) if rate_col else trips


def with_dimension_keys(trips: DataFrame) -> DataFrame:
    """Add the foreign keys for the rate code and calendar dimensions."""
    return with_integer_rate_code(trips).withColumns(
        {PICKUP_MINUTE: minute_key(PICKUP), DROPOFF_MINUTE: minute_key(DROPOFF)}
    )


def prepare_external_trips(trips: DataFrame) -> DataFrame:
    """Add origin columns to a Parquet scan from outside bronze, and set load_date to source_date."""
    return with_origin(trips).withColumn(LOAD_DATE, col("source_date"))


def to_facts(trips: DataFrame, id_blocks: DataFrame) -> DataFrame:
    """Convert trips with load_date and origin columns to fact rows. Other columns pass through."""
    return with_dimension_keys(assign_ids(trips, id_blocks, LOAD_DATE, TRIP_ID))


class FactTable:
    """A warehouse's fact table. The first load creates the table and sets its schema."""

    def __init__(self, warehouse: Warehouse, name: str = FACT_TRIP):
        self.warehouse = warehouse
        self.name = name

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        facts = self.warehouse.read(self.name)
        return (
            facts
            if days is None
            else facts.filter(day_partition_filter(LOAD_DATE, days))
        )

    def days(self) -> set[date]:
        """Return the days that have been loaded."""
        return self.warehouse.days(self.name, LOAD_DATE) if self.exists() else set()

    def ensure(self, trips: DataFrame) -> None:
        """Create the table if it does not exist, deriving its schema from `trips`."""
        facts = with_dimension_keys(
            without_origin(trips).withColumn(TRIP_ID, lit(0).cast("long"))
        )
        self.warehouse.ensure_table(self.name, facts.schema, [LOAD_DATE])

    def load(
        self,
        batches: Sequence[DataFrame],
        mode: LoadMode | str = LoadMode.APPEND,
        days: Collection[date] | None = None,
        file_row_counts: DataFrame | None = None,
        non_empty_days: set[date] | None = None,
    ) -> list[SchemaDrift]:
        """Write batches of trips that have a load_date, and return any schema drift from the table.

        Batches may have different schemas. `days` lists the date partitions they were read from.
        If omitted, rows are assumed to be unordered and are rebalanced by day before the write.
        `file_row_counts` optionally gives the row_count per origin_file, saving a scan of the trips.
        `non_empty_days` optionally gives the days that have rows, saving a scan of the file list.
        A batch without origin columns is materialized first so that they can be derived.
        """
        mode = LoadMode(mode)
        write = {
            LoadMode.APPEND: self.warehouse.append,
            LoadMode.OVERWRITE: self.warehouse.overwrite,
            LoadMode.REPLACE_DAYS: self.warehouse.replace_partitions,
            LoadMode.REBUILD: self.warehouse.replace,
        }[mode]
        with ExitStack() as stack:
            batches_with_origin = [
                (
                    df
                    if has_origin(df)
                    else with_origin(stack.enter_context(materialized(df)))
                )
                for df in batches
            ]
            trips, drift = self.fit(batches_with_origin, widen=mode is LoadMode.REBUILD)
            max_ids = None
            if mode is LoadMode.APPEND and self.exists():
                max_ids = self.highest_ids(
                    collect_distinct_days(trips, LOAD_DATE) if days is None else days
                )
            plan_ids, input_df = (
                (plan_id_blocks, trips)
                if file_row_counts is None
                else (number_files, file_row_counts)
            )
            id_blocks = stack.enter_context(
                materialized(plan_ids(input_df, LOAD_DATE, max_ids))
            )
            facts = to_facts(trips, id_blocks)
            if days is None:
                write(self.name, rebalance_by(facts, LOAD_DATE), [LOAD_DATE])
            else:
                with self.warehouse.without_sort(self.name, facts) as unsorted:
                    write(self.name, unsorted, [LOAD_DATE])
            if mode is LoadMode.REPLACE_DAYS and days:
                if non_empty_days is None:
                    non_empty_days = collect_distinct_days(id_blocks, LOAD_DATE)
                self.warehouse.clear_days(
                    self.name, LOAD_DATE, set(days) - non_empty_days
                )
        return drift

    def load_delivery(
        self, delivery: Delivery, mode: LoadMode | str, days: Collection[date]
    ) -> list[SchemaDrift]:
        """Load the readable bronze files for `days`. If there are none, load zero rows."""
        scans = delivery.scans
        if not scans and self.exists():
            origin_cols = {ORIGIN_FILE: lit(""), ORIGIN_ROW: lit(0).cast("long")}
            scans = [self.read([]).drop(*_ADDED_COLUMNS).withColumns(origin_cols)]
        file_row_counts = delivery.files.filter("row_count > 0").withColumnRenamed(
            "object_key", ORIGIN_FILE
        )
        return (
            self.load(scans, mode, days, file_row_counts, delivery.filled_days)
            if scans
            else []
        )

    def fit(
        self, batches: Sequence[DataFrame], widen: bool = False
    ) -> tuple[DataFrame, list[SchemaDrift]]:
        """Union batches in the table's schema, or in their merged schema if new or with `widen`."""
        typed_batches = [with_integer_rate_code(df) for df in batches]
        if widen or not self.exists():
            return union_by_name(typed_batches), []
        table_schema = self.read().drop(*_ADDED_COLUMNS).schema
        target_schema = StructType(
            [*table_schema, *typed_batches[0].select(ORIGIN_FILE, ORIGIN_ROW).schema]
        )
        expected_schema = StructType(
            [field for field in target_schema if field.name not in REPAIR_COLUMNS]
        )
        drift = [
            diff
            for df in typed_batches
            if (diff := compare_schemas(df.schema, expected_schema))
        ]
        for diff in drift:
            log.warning("a delivery differs from the layout of %s: %s", self.name, diff)
        return (
            union_by_name(conform_to_schema(df, target_schema) for df in typed_batches),
            drift,
        )

    def highest_ids(self, days: Iterable[date]) -> DataFrame:
        """Return the maximum trip ID, as highest_id, for each non-empty partition in `days`."""
        return (
            self.read(days).groupBy(LOAD_DATE).agg(F.max(TRIP_ID).alias("highest_id"))
        )


def load_days(
    bronze: Bronze,
    fact: FactTable,
    days: Iterable[date],
    mode: LoadMode | str = LoadMode.APPEND,
    *,
    skip_absent: bool = False,
    schema: StructType | str | None = None,
) -> list[SchemaDrift]:
    """Load bronze date partitions into the fact table and return any schema drift.

    The load fails before writing if a file is corrupt, or if a day is missing and `skip_absent` is
    False. If `schema` is omitted, each file is read with the schema in its footer.
    """
    available_days = bronze.present(days, skip_absent)
    log.info("loading %d days into %s in mode %s", len(available_days), fact.name, mode)
    is_full_refresh = LoadMode(mode) in (LoadMode.OVERWRITE, LoadMode.REBUILD)
    if not available_days and not is_full_refresh and fact.exists():
        return []
    return fact.load_delivery(bronze.open(available_days, schema), mode, available_days)


def load_range(
    bronze: Bronze,
    fact: FactTable,
    days: DayRange,
    year_offset: int = 0,
    mode: LoadMode | str = LoadMode.APPEND,
    **options,
) -> list[SchemaDrift]:
    """Load a date range with both ends shifted back by `year_offset`. See load_days for options."""
    return load_days(bronze, fact, days.shift_ends(year_offset), mode, **options)


def reload_resent_days(
    bronze: Bronze, fact: FactTable, resends: DataFrame, **options
) -> list[date]:
    """Overwrite the days that have resent files with current bronze data, and return those days."""
    days = sorted(collect_distinct_days(resends, "source_date"))
    load_days(bronze, fact, days, LoadMode.REPLACE_DAYS, **options)
    return days


def load_missing_days(bronze: Bronze, fact: FactTable, **options) -> list[date]:
    """Backfill the bronze days missing from the fact table, and return those days.

    Gaps come from outages and from the schedule itself: no run date maps to 29 February. The
    partitions are overwritten, which also removes any partial output from a failed load.
    """
    days = sorted(set(bronze.days()) - fact.days())
    load_days(bronze, fact, days, LoadMode.REPLACE_DAYS, **options)
    return days
