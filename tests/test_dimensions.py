from pathlib import Path

import pytest

from meterlake.days import DayRange
from meterlake.plans import dimensions
from meterlake.plans.dimensions import DIM_LOCATION, DIM_PAYMENT, DIM_RATECODE, DIM_TIME
from meterlake.plans.zones import merge_zone_revisions
from meterlake.sources.datasets import SCHEMAS
from tests.rows import (
    at,
    make_df,
    make_trip,
    make_trips_df,
    collect_sorted_tuples,
    values,
)

DST_END_DAY = DayRange.of("2024-11-03", "2024-11-03")


@pytest.fixture
def zone_file(tmp_path) -> str:
    path = tmp_path / "zones.txt"
    path.write_text(
        '"LocationID",Borough,Zone,service_zone\n1,North," Quay, ""old""",\n2,,Field,n/a\n'
    )
    return str(path)


def count_dimension_rows(warehouse) -> list[int]:
    return [df.count() for df in dimensions.read_dimensions(warehouse).values()]


def test_load_writes_all_four_dimensions(warehouse, zone_file):
    dimensions.load_dimensions(
        warehouse, zone_file, DayRange.of("2026-12-30", "2026-12-30"), year_offset=2
    )
    assert collect_sorted_tuples(warehouse.read(DIM_LOCATION)) == [
        (1, "North", ' Quay, "old"', None),
        (2, None, "Field", "n/a"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(DIM_PAYMENT), "paymenttypeid", "paymenttype"
    )[0] == (1, "Credit card")
    assert collect_sorted_tuples(
        warehouse.read(DIM_RATECODE), "ratecodeid", "ratedescription"
    )[-1] == (6, "Group ride")
    assert collect_sorted_tuples(warehouse.read(DIM_TIME))[-1] == (
        202412302359,
        at("2024-12-30 23:59"),
        30,
        1,
        12,
        2024,
        23,
        59,
    )


def test_time_dimension_can_end_at_start_of_last_day(warehouse, zone_file):
    dimensions.load_dimensions(
        warehouse,
        zone_file,
        DayRange.of("2024-03-10", "2024-03-11"),
        whole_last_day=False,
    )
    assert count_dimension_rows(warehouse) == [2, 6, 6, 1441]


@pytest.mark.parametrize(("mode", "calendar_days"), [("append", 3), ("overwrite", 2)])
def test_overlapping_load_does_not_duplicate_keys(
    warehouse, zone_file, mode, calendar_days
):
    dimensions.load_dimensions(
        warehouse, zone_file, DayRange.of("2024-11-02", "2024-11-03")
    )
    dimensions.load_dimensions(
        warehouse, zone_file, DayRange.of("2024-11-03", "2024-11-04"), mode=mode
    )
    assert count_dimension_rows(warehouse) == [2, 6, 6, calendar_days * 1440]
    assert (
        warehouse.read(DIM_TIME).select("timeid").distinct().count()
        == calendar_days * 1440
    )


def test_load_rejects_unknown_mode(warehouse, zone_file):
    with pytest.raises(ValueError, match="upsert"):
        dimensions.load_dimensions(warehouse, zone_file, DST_END_DAY, mode="upsert")


def test_extend_calendar_adds_only_trip_dates_and_is_idempotent(
    spark, warehouse, zone_file
):
    dimensions.load_dimensions(warehouse, zone_file, DST_END_DAY, whole_last_day=False)
    outlier_trip = make_trip(
        tpep_pickup_datetime=at("2024-11-03 01:30"),
        tpep_dropoff_datetime=at("2087-06-14 10:00"),
    )
    dimensions.extend_calendar(warehouse, make_trips_df(spark, [outlier_trip, {}]))
    files_before = warehouse.read(DIM_TIME).inputFiles()
    dimensions.extend_calendar(warehouse, make_trips_df(spark, [outlier_trip, {}]))
    expected_time_ids = [
        date_key * 10_000 + hour * 100 + minute
        for date_key in (20241103, 20870614)
        for hour in range(24)
        for minute in range(60)
    ]
    assert values(warehouse.read(DIM_TIME), "timeid") == expected_time_ids
    assert sorted(warehouse.read(DIM_TIME).inputFiles()) == sorted(files_before)


def test_merge_zone_revisions_upserts_idempotently(spark, warehouse, zone_file):
    dimensions.load_dimensions(warehouse, zone_file, DST_END_DAY)
    older_ts = at("2024-01-01")
    newer_ts = at("2024-02-01")
    rows = [
        (1, 1, newer_ts, "tied"),
        (2, 1, newer_ts, None),
        (3, 1, older_ts, "stale"),
        (4, 2**40, older_ts, "new"),
    ]
    revisions_df = make_df(
        spark, SCHEMAS["zone_revisions"], [(*row, None, None) for row in rows]
    )
    assert values(merge_zone_revisions(warehouse, revisions_df), "change") == [
        "inserted",
        "unchanged",
        "updated",
    ]
    assert (
        values(merge_zone_revisions(warehouse, revisions_df), "change")
        == ["unchanged"] * 3
    )
    assert collect_sorted_tuples(warehouse.read(DIM_LOCATION)) == [
        (1, None, None, None),
        (2, None, "Field", "n/a"),
        (2**40, "new", None, None),
    ]


def test_reload_applies_lookup_changes_and_preserves_revisions(
    spark, warehouse, zone_file
):
    dimensions.load_dimensions(warehouse, zone_file, DST_END_DAY)
    revision_rows = [(1, 1, at("2024-01-01"), "North", "New Quay", None)]
    merge_zone_revisions(
        warehouse, make_df(spark, SCHEMAS["zone_revisions"], revision_rows)
    )
    Path(zone_file).write_text(Path(zone_file).read_text().replace("Field", "Meadow"))
    dimensions.load_dimensions(warehouse, zone_file, DST_END_DAY)
    assert values(warehouse.read(DIM_LOCATION), "zone_name") == ["Meadow", "New Quay"]
