"""Parse, validate and resolve the raw run parameters in the scheduler's run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    lit,
    nullif,
    when,
)

from meterlake.columns import LOAD_DATE
from meterlake.days import SCHEDULED_YEAR_OFFSET
from meterlake.functions.dates import each_day, shift_years, strict_date

# Daily ingests in the log look back a fixed number of days, whereas loads shift by calendar years.
DAILY_INGEST_DAYS_BACK = 731


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Apply defaults, validate parameters, and add each run's status and source date range.

    The status is ok, bad_mode, bad_date, bad_offset or reversed. Valid runs get a first_day and
    last_day. Empty run_mode and write_mode get defaults, and requested_start is the unshifted start.
    """
    is_ingest = col("job_name") == "ingest"
    start = col("requested_start")
    end = col("requested_end")
    offset = col("years_back")
    is_daily_ingest = is_ingest & (col("run_mode") == "daily")
    is_valid_mode = when(is_ingest, col("run_mode") == "batch").otherwise(
        col("write_mode").isin("append", "overwrite")
    )
    status = (
        when(is_daily_ingest, "ok")
        .when(~is_valid_mode, "bad_mode")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(offset.isNull(), "bad_offset")
        .when(start > end, "reversed")
        .otherwise("ok")
    )
    first_day = when(
        is_daily_ingest, date_sub("run_date", DAILY_INGEST_DAYS_BACK)
    ).otherwise(shift_years(start, offset))
    last_day = (
        when(is_daily_ingest, col("first_day"))
        .when(is_ingest, date_add("first_day", datediff(end, start)))
        .otherwise(shift_years(end, offset))
    )
    is_ok = col("status") == "ok"
    return (
        _with_parsed_parameters(runs)
        .withColumn("status", status)
        .withColumn("first_day", when(is_ok, first_day))
        .withColumn("last_day", when(is_ok, last_day))
    )


def expand_backfill_days(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per valid backfill and requested day, with its source date and row count."""
    backfills = resolve_runs(runs).filter(
        (col("job_name") == "ingest")
        & (col("run_mode") == "batch")
        & (col("status") == "ok")
    )
    days = backfills.withColumn("source_date", each_day("first_day", "last_day"))
    return days.join(
        trips.groupBy("source_date").count(), "source_date", "left"
    ).select(
        "run_id",
        date_add("requested_start", datediff("source_date", "first_day")).alias(
            LOAD_DATE
        ),
        "source_date",
        coalesce("count", lit(0)).alias("row_count"),
    )


def filter_successful_fact_loads(runs: DataFrame) -> DataFrame:
    """Return the fact load runs that completed successfully."""
    return runs.filter((col("job_name") == "facts") & (col("run_state") == "success"))


def days_loaded_on_schedule(runs: DataFrame) -> DataFrame:
    """Return each source_date covered by a successful fact load with default dates and offset."""
    uses_defaults = coalesce(
        *map(_parameter_or_null, ("start_date", "end_date", "year_offset"))
    ).isNull()
    source_date = shift_years(date_sub("run_date", 1), SCHEDULED_YEAR_OFFSET)
    return (
        filter_successful_fact_loads(runs)
        .filter(uses_defaults)
        .select(source_date.alias("source_date"))
        .distinct()
    )


def _with_parsed_parameters(runs: DataFrame) -> DataFrame:
    """Apply defaults and parse the parameters. Malformed or missing required values become null."""
    default_date = when(col("job_name") != "ingest", date_sub("run_date", 1))

    def resolve_date(name: str) -> Column:
        return when(_parameter_or_null(name).isNull(), default_date).otherwise(
            strict_date(name)
        )

    offset = coalesce(
        _parameter_or_null("year_offset"), lit(str(SCHEDULED_YEAR_OFFSET))
    )
    return runs.withColumns(
        {
            "run_mode": coalesce(_parameter_or_null("run_mode"), lit("daily")),
            "write_mode": coalesce(_parameter_or_null("write_mode"), lit("append")),
            "requested_start": resolve_date("start_date"),
            "requested_end": resolve_date("end_date"),
            "years_back": when(offset.rlike(r"\A[0-9]{1,2}\z"), offset.try_cast("int")),
        }
    )


def _parameter_or_null(parameter: str) -> Column:
    """Return a parameter's raw string value, or null if it is empty."""
    return nullif(parameter, lit(""))
