"""Denormalized mart for dashboards: all facts with dimension labels, partitioned by pickup day.

Each run is a numbered publication of the days loaded since the previous run. It gets its own
subpartition within each pickup day, so late-arriving trips are added without rewriting old days. A
publication is logged only once complete; until then, a rerun overwrites its partial output.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql.functions import lit, to_date

from meterlake.columns import PICKUP
from meterlake.plans.dimensions import DIMENSION_ROLES
from meterlake.plans.facts import FactTable
from meterlake.plans.lookups import with_dimension_attributes
from meterlake.sources.catalog import rebalance_by

TRIP_MART = "trip_mart"
PUBLICATION = "publication"

MART_LABELS = {
    "pickup_borough": ("pickup_zone", "borough"),
    "pickup_zone": ("pickup_zone", "zone_name"),
    "dropoff_borough": ("dropoff_zone", "borough"),
    "dropoff_zone": ("dropoff_zone", "zone_name"),
    "paymenttype": ("payment", "paymenttype"),
    "ratedescription": ("rate", "ratedescription"),
}


def publish_mart(
    fact: FactTable, reloaded: Collection[date] = (), table: str = TRIP_MART
) -> list[date]:
    """Publish the fact table's unpublished days to the mart, and return those days.

    Pass any days reloaded since they were published in `reloaded` to rebuild their publications.
    """
    warehouse = fact.warehouse
    log_table = f"{table}_publications"
    publications = (
        dict(warehouse.read(log_table).collect()) if warehouse.exists(log_table) else {}
    )
    for publication_id, days in publications.items():
        if set(days) & set(reloaded):
            _write_publication(fact, table, publication_id, days)
    pending_days = sorted(fact.days().difference(*publications.values()))
    publication_id = max(publications, default=0) + 1
    if pending_days or not warehouse.exists(table):
        _write_publication(fact, table, publication_id, pending_days)
    if pending_days:
        log_entry = lit(publication_id).alias(PUBLICATION), lit(pending_days).alias(
            "load_dates"
        )
        warehouse.append(
            log_table, warehouse.spark.range(1, numPartitions=1).select(*log_entry)
        )
    return pending_days


def _write_publication(
    fact: FactTable, table: str, publication_id: int, days: Collection[date]
) -> None:
    dimension_names = {
        DIMENSION_ROLES[role].dimension for role, _ in MART_LABELS.values()
    }
    dimensions = {name: fact.warehouse.read(name) for name in dimension_names}
    mart_df = with_dimension_attributes(
        fact.read(days), dimensions, MART_LABELS
    ).withColumns({"pickup_day": to_date(PICKUP), PUBLICATION: lit(publication_id)})
    fact.warehouse.overwrite(
        table,
        rebalance_by(mart_df, "pickup_day"),
        ["pickup_day", PUBLICATION],
        {PUBLICATION: publication_id},
    )
