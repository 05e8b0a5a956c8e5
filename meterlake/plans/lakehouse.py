"""End-to-end pipeline from upstream to the star schema: initial load and scheduled daily run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StructType

from meterlake.concurrency import side_by_side
from meterlake.days import SCHEDULED_YEAR_OFFSET, DayRange, get_processing_date
from meterlake.operators.layouts import union_by_name
from meterlake.plans.dimensions import extend_calendar, load_dimensions
from meterlake.plans.facts import FactTable, LoadMode
from meterlake.plans.ingest import ingest_range
from meterlake.sources.bronze import Bronze
from meterlake.sources.stores import Upstream


@dataclass(frozen=True)
class Lakehouse:
    """Sources and targets of the trip and zone pipeline.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """

    upstream: Upstream
    zone_file: str
    bronze: Bronze
    fact: FactTable
    schema: StructType | str | None = None
    """Schema for all trip files. If None, each file's schema is read from its footer."""

    def load(self, days: DayRange, cover_all_trips: bool = False) -> None:
        """Ingest `days`, then load the dimensions, then the fact table. Missing days add no facts.

        The calendar covers `days`, plus every pickup and dropoff date if `cover_all_trips` is set.
        """
        ingest_range(self.upstream, self.bronze, days)
        available_days = self.bronze.present(days, skip_absent=True)
        _, delivery = side_by_side(
            self.bronze.spark,
            lambda: load_dimensions(self.fact.warehouse, self.zone_file, days),
            lambda: self.bronze.open(available_days, self.schema),
        )
        if cover_all_trips and delivery.scans:
            extend_calendar(self.fact.warehouse, union_by_name(delivery.scans))
        self.fact.load_delivery(delivery, LoadMode.REPLACE_DAYS, available_days)

    def run_daily(
        self, run_date: date | str, year_offset: int = SCHEDULED_YEAR_OFFSET
    ) -> date:
        """Load the processing date for a scheduled run, and return that date."""
        processing_date = get_processing_date(run_date, year_offset)
        self.load(DayRange(processing_date, processing_date), cover_all_trips=True)
        return processing_date
