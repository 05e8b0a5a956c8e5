"""The two folder layouts: year=2024/month=3/day=7/NAME upstream, 2024/03/07/NAME in bronze."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    format_string,
    lit,
    month,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
    year,
)

from meterlake.functions import ColumnOrName, as_column

_UPSTREAM_FILE_PATTERN = (
    r"\Ayear=([1-9][0-9]{3})/month=([1-9][0-9]?)/day=([1-9][0-9]?)/[^/]+\z"
)


def upstream_folder(day: ColumnOrName) -> Column:
    """Return the upstream partition path for a date."""
    return format_string(
        "year=%d/month=%d/day=%d", year(day), month(day), dayofmonth(day)
    )


def parse_upstream_date(path: ColumnOrName) -> Column:
    """Parse the partition date from an upstream file path.

    Returns null unless the file is directly under a valid date partition with no zero padding.
    """
    day = regexp_replace(path, _UPSTREAM_FILE_PATTERN, "$1-$2-$3").try_cast("date")
    return when(as_column(path).rlike(_UPSTREAM_FILE_PATTERN), day)


def bronze_folder(day: ColumnOrName) -> Column:
    """Return the bronze partition path for a date."""
    return replace(as_column(day).cast("string"), lit("-"), lit("/"))


def bronze_key(day: ColumnOrName, path: ColumnOrName) -> Column:
    """Build a bronze object key from the partition date and the original file name."""
    return concat(bronze_folder(day), lit("/"), substring_index(path, "/", -1))


def parse_bronze_date(key: ColumnOrName) -> Column:
    """Parse the partition date from a bronze key's prefix, or return null if there is none."""
    return replace(substring(key, 1, 10), lit("/"), lit("-")).try_cast("date")
