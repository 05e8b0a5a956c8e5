"""Test in-place refreshes of snapshot and summary tables."""

from meterlake.operators.editions import ResentFileVersions
from meterlake.plans.snapshots import sync_table
from meterlake.plans.summaries import ZONE_DAY_SUMMARY, build_summary, refresh_summary
from meterlake.sources.datasets import SCHEMAS
from tests.rows import (
    at,
    day,
    make_df,
    make_trip,
    make_trips_df,
    collect_sorted_tuples,
    values,
)

BOOK_SCHEMA = "id BIGINT, name STRING"


def test_sync_matches_source_and_skips_rewrite_when_unchanged(spark, warehouse):
    warehouse.append(
        "books",
        make_df(spark, BOOK_SCHEMA, [(1, None), (1, None), (2, None), (3, "gone")]),
    )
    source_df = make_df(spark, BOOK_SCHEMA, [(1, None), (2, ""), (4, None)])
    changes_df = sync_table(warehouse, "books", source_df, "id")
    assert collect_sorted_tuples(changes_df, "id", "change") == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "deleted"),
        (4, "inserted"),
    ]
    assert collect_sorted_tuples(warehouse.read("books")) == collect_sorted_tuples(
        source_df
    )
    files = warehouse.read("books").inputFiles()
    assert (
        values(sync_table(warehouse, "books", source_df, "id"), "change")
        == ["unchanged"] * 3
    )
    assert warehouse.read("books").inputFiles() == files


def test_sync_removes_duplicates_even_if_nothing_changed(spark, warehouse):
    warehouse.append("books", make_df(spark, BOOK_SCHEMA, [(1, "a"), (1, "a")]))
    sync_table(warehouse, "books", make_df(spark, BOOK_SCHEMA, [(1, "a")]), "id")
    assert collect_sorted_tuples(warehouse.read("books")) == [(1, "a")]


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    def make_file_trip(source_file, pickup_time, total):
        return make_trip(
            source_file=source_file,
            tpep_pickup_datetime=pickup_time and at(pickup_time),
            total_amount=total,
        )

    def collect_summary(*columns):
        return collect_sorted_tuples(
            warehouse.read(ZONE_DAY_SUMMARY), "pickup_day", *columns
        )

    initial_rows = [
        ("a", "2024-01-08", 1.0),
        ("a", "2024-01-09", 2.0),
        ("b", "2024-01-09", 9.0),
        ("b", None, 1.0),
    ]
    initial_df = make_trips_df(spark, [make_file_trip(*row) for row in initial_rows])
    build_summary(warehouse, initial_df)
    unaffected_partition = collect_summary("_metadata.file_path")[1]

    versions = [
        make_file_trip("b", "2024-01-05", 5.0) | {"published_at": at("2024-02-01")}
    ]
    refresh_summary(
        warehouse, ResentFileVersions(make_df(spark, SCHEMAS["trip_resends"], versions))
    )
    versions.append(
        make_file_trip("b", "2024-01-09", 3.0) | {"published_at": at("2024-02-02")}
    )
    for resent_rows in (versions, versions, versions[:1]):
        refresh_summary(
            warehouse,
            ResentFileVersions(make_df(spark, SCHEMAS["trip_resends"], resent_rows)),
        )
        assert collect_summary("revenue", "max_total") == [
            (day("2024-01-08"), 1.0, 1.0),
            (day("2024-01-09"), 5.0, 3.0),
        ]
    assert unaffected_partition in collect_summary("_metadata.file_path")
