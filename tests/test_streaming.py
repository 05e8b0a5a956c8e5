"""Test the streaming jobs across restarts and micro-batch replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from math import nan
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterlake.columns import LOAD_DATE, TRIP_ID, TRIP_SCHEMA
from meterlake.sources.datasets import SCHEMAS
from meterlake.sources.stores import InlineFileSource
from meterlake.streaming import loads, sinks, trips
from meterlake.streaming.job import StreamJob
from tests.rows import (
    at,
    day,
    read_file_tree,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
    write_parquet,
)


@pytest.fixture
def job(warehouse, tmp_path) -> StreamJob:
    return StreamJob(warehouse, str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, job, tmp_path):
    """Return a helper that writes rows to one input file and runs a job until it is processed."""

    def write_and_process(rows, run, *args, schema=TRIP_SCHEMA):
        input_dir = tmp_path / "inbox"
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, schema
        )
        run(job, spark.readStream.schema(schema).parquet(str(input_dir)), *args)

    return write_and_process


@pytest.fixture
def stop_once_after(warehouse, monkeypatch):
    """Return a helper that fails the batch after the next call to a warehouse method completes."""

    def inject_failure_after(method_name: str):
        original_method = getattr(warehouse, method_name)

        def call_then_fail(*args):
            monkeypatch.setattr(warehouse, method_name, original_method)
            original_method(*args)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(warehouse, method_name, call_then_fail)
        return pytest.raises(StreamingQueryException, match="stopped by the test")

    return inject_failure_after


def make_pickup(pickup_time: str, source_date: str | None = None, **overrides) -> dict:
    return make_trip(
        tpep_pickup_datetime=at(pickup_time),
        source_date=day(source_date or pickup_time[:10]),
        **overrides,
    )


def test_files_are_loaded_into_fact_table_exactly_once(
    job, bronze, tmp_path, stop_once_after
):
    def ingest_files(*keys: str):
        for key in keys:
            write_parquet(
                tmp_path / f"bronze/2024/01/{key}.parquet",
                [make_trip(source_file=key)] * 2,
            )
        loads.load_arriving_trips(job, bronze.stream(TRIP_SCHEMA))

    ingest_files("10/a")
    initial_rows = collect_sorted_tuples(job.warehouse.read("facttrip"))
    with stop_once_after("append"):
        ingest_files("10/deeper/b", "11/_a")
    ingest_files("10/c")

    facts_df = job.warehouse.read("facttrip")
    assert values(facts_df, "source_file") == sorted(
        ["10/a", "10/deeper/b", "10/c", "11/_a"] * 2
    )
    assert (
        values(facts_df, LOAD_DATE) == [day("2024-01-10")] * 6 + [day("2024-01-11")] * 2
    )
    assert len(set(values(facts_df, TRIP_ID))) == 8 and set(initial_rows) <= set(
        collect_sorted_tuples(facts_df)
    )


def test_partially_committed_batch_is_completed_on_restart(
    job, bronze, tmp_path, monkeypatch
):
    def fail_after_partial_write(table, facts_df, partition_by):
        facts_df.filter("vendorid = 1").write.parquet(
            job.warehouse.location(table), "append", partition_by
        )
        raise InterruptedError

    write_parquet(
        tmp_path / "bronze/2024/01/10/a.parquet",
        [make_trip(vendorid=1), make_trip(vendorid=2)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.warehouse, "append", fail_after_partial_write)
        loads.load_arriving_trips(job, bronze.stream(TRIP_SCHEMA))
    loads.load_arriving_trips(job, bronze.stream(TRIP_SCHEMA))
    assert values(job.warehouse.read("facttrip"), "vendorid") == [1, 2]


def test_listed_files_are_mirrored_regardless_of_lateness(
    job, deliver, bronze, tmp_path
):
    batches = {
        "2024-01-02": {"a.parquet": b"aa", "b.parquet": None, "c.txt": b"c"},
        "2025-06-01": {"d.parquet": b"d"},
    }
    for modified_at, files in batches.items():
        rows = [
            (f"year=2024/month=1/day=1/{name}", "", 0, at(modified_at), body)
            for name, body in files.items()
        ]
        deliver(
            rows,
            loads.mirror_arriving_files,
            InlineFileSource(),
            bronze,
            schema=SCHEMAS["upstream_files"],
        )
    assert read_file_tree(tmp_path / "bronze") == {
        "2024/01/01/a.parquet": b"aa",
        "2024/01/01/d.parquet": b"d",
    }
    totals_df = loads.compute_copy_totals(job.warehouse.read(loads.COPY_STATUSES))
    assert collect_sorted_tuples(totals_df) == [
        (day("2024-01-01"), 2, 1, 3, at("2025-06-01"))
    ]


def test_out_of_order_version_does_not_overwrite_latest(job, deliver, stop_once_after):
    def ingest_versions(*publish_times: str):
        rows = [
            make_trip(published_at=at(publish_time)) for publish_time in publish_times
        ]
        deliver(rows, loads.track_editions, schema=SCHEMAS["trip_resends"])

    ingest_versions("2024-02-02")
    with stop_once_after("replace_partitions"):
        ingest_versions("2024-02-02", "2024-02-01")
    ingest_versions("2024-02-01", "2024-02-01")
    current_df = job.warehouse.read(loads.CURRENT_FILES)
    assert collect_sorted_tuples(
        current_df, "editions", "published_at", "row_count", "revenue"
    ) == [(2, at("2024-02-02"), 2, 20.0)]


def test_late_trips_update_summary_and_batch_replay_is_idempotent(
    spark, job, deliver, stop_once_after
):
    zones_df = make_df(spark, "locationid BIGINT, borough STRING", [(1, "North")])
    undated_trip = make_trip(
        tpep_pickup_datetime=None,
        pulocationid=None,
        payment_type=None,
        total_amount=nan,
    )
    deliver(
        [
            make_pickup("2024-01-10 08:00"),
            make_pickup("2024-01-10 09:00", pulocationid=9),
            undated_trip,
        ],
        trips.keep_daily_summary,
        zones_df,
    )
    with stop_once_after("replace_partitions"):
        deliver(
            [make_pickup("2024-01-10 10:00", "2024-06-01"), undated_trip],
            trips.keep_daily_summary,
            zones_df,
        )
    deliver([], trips.keep_daily_summary, zones_df)
    summary_df = job.warehouse.read(trips.DAILY_SUMMARY)
    columns = ("pickup_day", "borough", "trip_count", "revenue", "last_source_date")
    assert collect_sorted_tuples(summary_df, *columns) == [
        (None, None, 2, 0.0, day("2024-01-10")),
        (day("2024-01-10"), None, 1, 10.0, day("2024-01-10")),
        (day("2024-01-10"), "North", 2, 20.0, day("2024-06-01")),
    ]


def test_windows_accept_trips_one_week_late_and_quarantine_out_of_range_timestamps(
    job, deliver
):
    deliver(
        [
            make_pickup("2024-03-10 00:00"),
            make_pickup("2087-06-14 10:00", "2024-03-10"),
        ],
        trips.keep_zone_windows,
    )
    deliver([make_pickup("2024-03-17 23:59:59.999999")], trips.keep_zone_windows)
    deliver(
        [
            make_pickup("2024-03-10 00:00", "2024-03-17"),
            make_pickup("2024-03-09 23:59", "2024-03-17"),
        ],
        trips.keep_zone_windows,
    )
    windows = collect_sorted_tuples(
        job.warehouse.read(trips.ZONE_WINDOWS),
        "window_start",
        "window_end",
        "trip_count",
    )
    assert windows[0] == (at("2024-03-09 23:15"), at("2024-03-10 00:15"), 2)
    assert [count for *_, count in windows] == [2, 2, 2, 2, 1, 1, 1, 1]
    quarantined_df = job.warehouse.read(trips.quarantine_table_name(trips.ZONE_WINDOWS))
    assert values(quarantined_df, "tpep_pickup_datetime") == [
        at("2024-03-09 23:59"),
        at("2087-06-14 10:00"),
    ]


@pytest.mark.parametrize(
    ("run", "table", "total", "expected"),
    [
        (trips.keep_zone_windows, trips.ZONE_WINDOWS, "sum(trip_count)", 5 * 4),
        (trips.keep_unique_trips, trips.UNIQUE_TRIPS, "count(*)", 4),
    ],
)
def test_day_backfilled_months_late_is_counted_once(
    job, deliver, stop_once_after, run, table, total, expected
):
    deliver([make_pickup("2024-01-10 08:00"), make_pickup("2024-03-20 08:00")], run)
    deliver([make_pickup("2024-03-21 08:00")], run)
    with stop_once_after("replace_partitions"):
        deliver([make_pickup("2024-01-10 08:00"), make_pickup("2024-01-10 08:01")], run)
    deliver([], run)
    assert collect_sorted_tuples(job.warehouse.read(table).selectExpr(total)) == [
        (expected,)
    ]


def test_late_duplicates_are_dropped_across_restarts(job, deliver):
    record = make_pickup(
        "2024-01-10 00:00", trip_distance=nan, extra=0.0, vendorid=None
    )
    deliver([record, record], trips.keep_unique_trips)
    deliver(
        [make_pickup("2024-01-17 23:59:59.999999", total_amount=1.0)],
        trips.keep_unique_trips,
    )
    duplicate = record | {
        "source_date": day("2024-01-17"),
        "source_file": "b",
        "trip_distance": -nan,
        "extra": -0.0,
    }
    deliver([duplicate, duplicate | {"total_amount": -10.0}], trips.keep_unique_trips)
    assert values(job.warehouse.read(trips.UNIQUE_TRIPS), "total_amount") == [
        -10.0,
        1.0,
        10.0,
    ]


def test_deduplication_joins_only_overlapping_partitions(job, deliver, monkeypatch):
    join_inputs, original_join = [], sinks.join_groups

    def join_groups_spy(incoming_df, existing_df, *args):
        join_inputs.append(
            [values(df, "vendorid") for df in (incoming_df, existing_df)]
        )
        return original_join(incoming_df, existing_df, *args)

    monkeypatch.setattr(sinks, "join_groups", join_groups_spy)
    existing_trip = make_pickup("2024-01-10 08:00", vendorid=2)
    new_trip = make_pickup("2024-01-11 08:00", vendorid=4)
    late_trip = make_pickup("2024-01-10 09:00", "2024-01-11", vendorid=3)
    backfilled_trip = make_pickup("2024-01-02 08:00", vendorid=5)
    deliver([make_pickup("2024-01-09 08:00"), existing_trip], trips.keep_unique_trips)
    deliver(
        [existing_trip, late_trip, new_trip, new_trip, backfilled_trip],
        trips.keep_unique_trips,
    )
    assert join_inputs == [[[2, 3], [2]]]
    assert values(job.warehouse.read(trips.UNIQUE_TRIPS), "vendorid") == [1, 2, 3, 4, 5]


def test_rows_with_null_date_or_text_are_appended_once(job, deliver, stop_once_after):
    def run_notes_job(job, notes_df):
        job.run(sinks.append_deduplicated(job, "notes", notes_df, "noted_on"))

    def ingest_with_duplicates(*rows: tuple):
        deliver(rows * 2, run_notes_job, schema="text STRING, noted_on DATE")

    first_day = day("2024-01-10")
    second_day = day("2024-01-11")
    ingest_with_duplicates()
    ingest_with_duplicates((None, first_day))
    with stop_once_after("replace_partitions"):
        ingest_with_duplicates((None, first_day), (None, None), ("", second_day))
    ingest_with_duplicates((None, None), ("", None), ("", first_day), ("", second_day))
    ingest_with_duplicates()
    assert collect_sorted_tuples(
        job.warehouse.read("notes"), "text", "noted_on", sinks.BATCH_ID
    ) == [
        (None, None, 2),
        (None, first_day, 1),
        ("", None, 3),
        ("", first_day, 3),
        ("", second_day, 2),
    ]


def test_late_trip_merges_two_busy_periods_across_midnight(
    job, deliver, stop_once_after
):
    def collect_periods():
        return collect_sorted_tuples(
            job.warehouse.read(trips.BUSY_PERIODS),
            "first_pickup",
            "last_pickup",
            "trip_count",
            "revenue",
        )

    before_midnight = "2024-01-10 23:50"
    after_midnight = "2024-01-11 00:10"
    beyond_gap = "2024-01-11 00:20:00.000001"
    deliver(
        [
            make_pickup(before_midnight),
            make_pickup(after_midnight),
            make_pickup(beyond_gap),
            make_pickup(after_midnight, pulocationid=None),
        ],
        trips.keep_busy_periods,
    )
    assert len(collect_periods()) == 3
    with stop_once_after("replace_partitions"):
        deliver(
            [make_pickup("2024-01-11 00:00", "2024-01-15")], trips.keep_busy_periods
        )
    deliver([], trips.keep_busy_periods)
    assert collect_periods() == [
        (at(before_midnight), at(after_midnight), 3, 30.0),
        (at(beyond_gap), at(beyond_gap), 1, 10.0),
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, job, bronze, tmp_path):
    interval_job = replace(job, interval="0 seconds")
    stream_df = bronze.stream(TRIP_SCHEMA)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(loads.load_arriving_trips, interval_job, stream_df)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for count, name in enumerate(("a", "b"), start=1):
                body = write_parquet(tmp_path / name, [make_trip()]).read_bytes()
                bronze.store.put(f"2024/01/10/{name}.parquet", [body])
                # The first call may return based on a directory listing that predates the file.
                for _ in range(2):
                    query.processAllAvailable()
                assert job.warehouse.read("facttrip").count() == count
        finally:
            query.stop()
        future.result()


def test_multi_batch_run_retains_only_latest_journal_entry(job, bronze, tmp_path):
    for minute in range(3):
        write_parquet(
            tmp_path / f"bronze/2024/01/10/{minute}.parquet",
            [make_pickup(f"2024-01-10 08:0{minute}")],
        )
    trips.keep_busy_periods(job, bronze.stream(TRIP_SCHEMA, files_per_batch=1))
    assert values(job.warehouse.read(trips.BUSY_PERIODS), "trip_count") == [3]
    assert [
        entry.name.partition("-")[0]
        for entry in Path(job.journal_folder(trips.BUSY_PERIODS)).iterdir()
    ] == ["2"]


def test_streaming_load_writes_trips_without_sorting(
    job, bronze, tmp_path, fact_writes
):
    for folder in ("2024/01/10", "2024/01/11"):
        write_parquet(tmp_path / f"bronze/{folder}/a.parquet", [make_trip()])
    loads.load_arriving_trips(job, bronze.stream(TRIP_SCHEMA))
    [plan] = fact_writes
    assert "Sort [" not in plan and job.warehouse.read("facttrip").count() == 2
