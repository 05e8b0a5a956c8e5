"""Processing date ranges and year offset rules.

The lakehouse replays historical data: a run in 2026 processes data from 2024. Loads and backfills
apply the year offset differently, but the results only differ around 29 February. Apply the offset
only once per pipeline, at either ingestion or load time.
"""

import calendar
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit

from meterlake.functions.clock import start_of_day

# Number of years between a scheduled run and the historical data it loads.
SCHEDULED_YEAR_OFFSET = 2


def parse_day(value: date | str | None) -> date:
    """Parse a date or a strict yyyy-MM-dd string, rejecting any other input."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not value or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def subtract_years(day: date, years: int) -> date:
    """Subtract calendar years from a date, clamping 29 February to the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def get_processing_date(
    run_date: date | str, year_offset: int = SCHEDULED_YEAR_OFFSET
) -> date:
    """Return a scheduled run's processing date: the day before run_date, minus the year offset."""
    return subtract_years(parse_day(run_date) - timedelta(days=1), year_offset)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range. Raises ValueError if the start is after the end."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the start {self.first} is after the end {self.last}")

    @classmethod
    def of(cls, start: date | str, end: date | str) -> "DayRange":
        return cls(parse_day(start), parse_day(end))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def shift_ends(self, years: int) -> "DayRange":
        """Shift both bounds back by `years`, for loads. The range may gain or lose a leap day."""
        return DayRange(
            subtract_years(self.first, years), subtract_years(self.last, years)
        )

    def shift_in_step(self, years: int) -> "DayRange":
        """Shift the start back by `years`, for backfills. The range length is preserved."""
        start = subtract_years(self.first, years)
        return DayRange(start, start + (self.last - self.first))

    def covers(self, day: Column) -> Column:
        """Return a predicate that checks whether a date column is within the range."""
        return day.between(self.first, self.last)

    def covers_time(self, timestamp: Column) -> Column:
        """Return a range predicate on a wall-clock timestamp, using simple bounds for pushdown."""
        end = date_add(lit(self.last), 1)
        return (timestamp >= start_of_day(lit(self.first))) & (
            timestamp < start_of_day(end)
        )


# Default date range for queries that run against a data directory.
REPORTING_PERIOD = DayRange(date(2024, 1, 1), date(2024, 3, 31))
