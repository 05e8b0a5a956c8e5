"""Load valid trips into the fact table and quarantine those that fail validation."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from meterlake.columns import (
    DROPOFF,
    DROPOFF_ZONE,
    LOAD_DATE,
    PICKUP,
    PICKUP_ZONE,
    ZONE_ID,
)
from meterlake.functions.numbers import is_finite, whole_code
from meterlake.operators.joins import with_label
from meterlake.operators.row_ids import without_origin
from meterlake.plans.dimensions import PAYMENT_TYPES, RATE_CODES
from meterlake.plans.facts import FactTable, LoadMode
from meterlake.sources.catalog import rebalance_by, day_partition_filter

QUARANTINE = "trip_quarantine"
REJECT_REASON = "reject_reason"
DELIVERED_CODE = "delivered_ratecodeid"

log = logging.getLogger(__name__)


def with_reject_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the first rule that each trip fails, if any. Refunds and zero durations are valid."""
    zone_ids = zones.select(ZONE_ID, lit(True)).distinct()
    joined = with_label(
        with_label(trips, PICKUP_ZONE, zone_ids, "_from"), DROPOFF_ZONE, zone_ids, "_to"
    )
    rules = {
        "missing_time": isnotnull(PICKUP) & isnotnull(DROPOFF),
        "negative_duration": col(DROPOFF) >= col(PICKUP),
        "unknown_zone": col("_from") & col("_to"),
        "unknown_payment": col("payment_type").isin(*PAYMENT_TYPES),
        "unknown_rate": whole_code("ratecodeid").isin(*RATE_CODES),
        "missing_amount": is_finite("total_amount"),
    }
    violations = (
        when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items()
    )
    return joined.withColumn(REJECT_REASON, coalesce(*violations)).drop("_from", "_to")


def load_validated(
    trips: DataFrame,
    zones: DataFrame,
    fact: FactTable,
    days: Collection[date] | None = None,
    keep_delivered_code: bool = False,
) -> None:
    """Write each trip to either the fact or the quarantine table, then reconcile row counts.

    `trips` must have a load_date; `days` lists the date folders they were read from, if any. Their
    partitions are replaced in both tables, so a load can be rerun, for example after adding a
    missing zone. Rejected trips are stored unchanged. The fact table truncates the rate code;
    `keep_delivered_code` also stores the original value as delivered_ratecodeid.
    """
    warehouse = fact.warehouse
    validated = with_reject_reason(trips, zones)
    is_valid = isnull(REJECT_REASON)
    count_exprs = (
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("rejected"),
    )
    day_counts = {
        row[LOAD_DATE]: row
        for row in validated.groupBy(LOAD_DATE).agg(*count_exprs).collect()
    }

    accepted = validated.filter(is_valid).drop(REJECT_REASON)
    if keep_delivered_code:
        accepted = accepted.withColumn(DELIVERED_CODE, col("ratecodeid"))
    fact.load([accepted], LoadMode.REPLACE_DAYS, days)
    rejected = without_origin(validated.filter(~is_valid))
    warehouse.replace_partitions(
        QUARANTINE, rebalance_by(rejected, LOAD_DATE), [LOAD_DATE]
    )

    for table, status in ((fact.name, "accepted"), (QUARANTINE, "rejected")):
        warehouse.clear_days(
            table, LOAD_DATE, [day for day in day_counts if not day_counts[day][status]]
        )
        expected = sum(row[status] for row in day_counts.values())
        written = (
            warehouse.read(table)
            .filter(day_partition_filter(LOAD_DATE, day_counts))
            .count()
        )
        if written != expected:
            raise RuntimeError(
                f"{expected} trips were {status}, but {table} holds {written}"
            )
        log.info("%d trips were %s", written, status)
