"""Test the reconciliation and recovery jobs. All failures and data corruption are simulated."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, isnull, substring

from meterlake.columns import LOAD_DATE, TRIP_ID, TRIP_SCHEMA
from meterlake.days import DayRange
from meterlake.plans import ingest, mart
from meterlake.plans.dimensions import DIM_LOCATION, build_dimensions
from meterlake.plans.facts import FactTable, LoadMode, with_dimension_keys
from meterlake.plans.ledger import LedgerError, load_with_ledger, with_file_totals
from meterlake.plans.refiling import relocate_shifted_objects
from meterlake.plans.repair import repair_star
from meterlake.session import session_setting
from meterlake.sources.bronze import UnreadableFileError
from meterlake.sources.datasets import SCHEMAS
from meterlake.sources.objects import RetryPolicy
from meterlake.sources.stores import InlineFileSource, open_store
from tests.rows import (
    at,
    read_file_tree,
    make_df,
    make_trip,
    make_trips_df,
    collect_sorted_tuples,
    values,
    write_parquet,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONDAY, TUESDAY = DAYS = DayRange.of("2024-01-08", "2024-01-09")


@dataclass
class FlakyUpstream(InlineFileSource):
    """File source that raises the HTTP errors configured for a body before a fetch succeeds."""

    refusals: dict[bytes, list[int]] = field(default_factory=dict)

    def chunks(self, body: bytes) -> Iterator[bytes]:
        yield body[:1]
        if self.refusals.get(body):
            raise HTTPError("", self.refusals[body].pop(), "refused", None, None)
        yield body[1:]


@pytest.fixture
def fact(spark, warehouse) -> FactTable:
    """Create the dimension tables and return a fact table that has not been written yet."""
    zones_df = make_df(spark, SCHEMAS["zone_lookup"], [(1, "North", "Quay", None)])
    for name, dimension_df in build_dimensions(zones_df, DAYS).items():
        warehouse.append(name, dimension_df)
    return FactTable(warehouse)


def load(fact: FactTable, rows: list[dict], mode: LoadMode = LoadMode.APPEND) -> None:
    trips_df = make_trips_df(fact.warehouse.spark, rows)
    fact.load([trips_df.withColumn(LOAD_DATE, col("source_date"))], mode)


def stop(*arguments):
    raise InterruptedError


def test_transient_errors_are_retried_and_rerun_fetches_only_missing_files(
    spark, bronze, warehouse, tmp_path
):
    error_codes = {b"fine": [], b"busy": [429, 503], b"down": [500] * 3, b"gone": [404]}
    files = [
        (f"year=2024/month=1/day=8/{body.decode()}.parquet", body)
        for body in error_codes
    ]
    listing_df = make_df(spark, "file_path STRING, body BINARY", files)
    retry_policy = RetryPolicy(2, 0)
    with pytest.raises(ingest.LandingError, match="2 files of 4"):
        ingest.run_transfers(
            listing_df,
            FlakyUpstream(error_codes),
            bronze,
            warehouse,
            retry=retry_policy,
        )
    assert sorted(read_file_tree(tmp_path / "bronze").values()) == [b"busy", b"fine"]
    ingest.run_transfers(
        listing_df, FlakyUpstream(), bronze, warehouse, retry=retry_policy
    )
    history_df = ingest.get_transfer_history(warehouse, bronze)
    assert collect_sorted_tuples(
        history_df, substring("object_key", 12, 4), "attempts", "landed_in_run"
    ) == [
        ("busy", 3, 1),
        ("down", 4, 2),
        ("fine", 1, 1),
        ("gone", 2, 2),
    ]


def test_retry_backoff_doubles_up_to_max_delay():
    assert [RetryPolicy(9, 2, 10).wait_after(attempt) for attempt in range(1, 5)] == [
        2,
        4,
        8,
        10,
    ]


def test_store_uses_http_when_s3a_ssl_is_disabled(spark, tmp_path):
    assert "scheme" not in open_store(spark, str(tmp_path)).s3_options
    with session_setting(spark, "spark.hadoop.fs.s3a.connection.ssl.enabled", "false"):
        assert open_store(spark, str(tmp_path)).s3_options["scheme"] == "http"


def test_ledger_records_valid_empty_and_corrupt_files(bronze, warehouse, tmp_path):
    fact = FactTable(warehouse)
    folder = tmp_path / "bronze/2024/01/08"
    for name, count in (("_a", 3), ("b", 0), ("c", 2), ("d", 1)):
        write_parquet(
            folder / f"{name}.parquet", [make_trip(total_amount=count)] * count
        )
    (folder / "c.parquet").write_bytes((folder / "c.parquet").read_bytes()[:100])
    with pytest.raises(UnreadableFileError, match="c.parquet"):
        load_with_ledger(bronze, fact, [MONDAY])
    assert not fact.exists()
    ledger_df = load_with_ledger(bronze, fact, [MONDAY], set_aside_unreadable=True)
    columns = ("object_key", isnull("reason"), "bronze_rows", "fact_rows", "revenue")
    assert collect_sorted_tuples(with_file_totals(ledger_df, fact), *columns) == [
        ("2024/01/08/_a.parquet", True, 3, 3, 9.0),
        ("2024/01/08/b.parquet", True, 0, 0, 0.0),
        ("2024/01/08/c.parquet", False, None, 0, 0.0),
        ("2024/01/08/d.parquet", True, 1, 1, 1.0),
    ]


def test_ledger_detects_rows_missing_from_fact_table(bronze, warehouse, tmp_path):
    class LossyFactTable(FactTable):
        def load(self, batches, *arguments):
            return super().load(
                [df.filter("vendorid = 1") for df in batches], *arguments
            )

    write_parquet(
        tmp_path / "bronze/2024/01/08/a.parquet",
        [make_trip(vendorid=1), make_trip(vendorid=2)],
    )
    with pytest.raises(LedgerError, match="a.parquet has 2 rows, but the fact 1"):
        load_with_ledger(bronze, LossyFactTable(warehouse), [MONDAY])


def test_repair_resumes_after_interruption_and_is_idempotent(spark, fact, monkeypatch):
    warehouse, large_id = fact.warehouse, 2000 << 33
    stored_keys = [
        (MONDAY, 0),
        (MONDAY, 0),
        (MONDAY, 1),
        (MONDAY, 1),
        (TUESDAY, 0),
        (TUESDAY, large_id),
    ]
    rows = [
        make_trip(load_date=load_date, tripid=trip_id)
        for load_date, trip_id in stored_keys
    ]
    corrupt_df = make_df(spark, f"{TRIP_SCHEMA}, tripid BIGINT, load_date DATE", rows)
    warehouse.append(fact.name, with_dimension_keys(corrupt_df), [LOAD_DATE])
    warehouse.append(DIM_LOCATION, warehouse.read(DIM_LOCATION))

    original_relocate = warehouse.relocate_day
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            warehouse,
            "relocate_day",
            lambda *arguments: stop(original_relocate(*arguments)),
        )
        repair_star(fact)
    assert repair_star(fact) == [TUESDAY] and warehouse.read(DIM_LOCATION).count() == 1
    assert collect_sorted_tuples(fact.read(), LOAD_DATE, "old_tripid", "copies") == [
        (MONDAY, 0, 2),
        (MONDAY, 1, 2),
        (TUESDAY, 0, 1),
        (TUESDAY, large_id, 1),
    ]
    load(fact, [make_trip(source_date=MONDAY)])
    assert len(set(values(fact.read(), TRIP_ID))) == 5 and repair_star(fact) == []


def test_mart_partitions_late_trips_by_pickup_day_without_duplicates(fact, monkeypatch):
    def make_dated_trip(source_date, pickup_time):
        return make_trip(
            source_date=source_date,
            tpep_pickup_datetime=pickup_time and at(pickup_time),
        )

    def collect_mart_rows():
        return collect_sorted_tuples(
            fact.warehouse.read(mart.TRIP_MART), "pickup_day", LOAD_DATE, "pickup_zone"
        )

    load(fact, [make_dated_trip(MONDAY, "2024-01-08")])
    assert mart.publish_mart(fact) == [MONDAY]
    initial_files = fact.warehouse.read(mart.TRIP_MART).inputFiles()
    load(fact, [make_dated_trip(TUESDAY, "2024-01-08"), make_dated_trip(TUESDAY, None)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact.warehouse, "append", stop)
        mart.publish_mart(fact)
    assert [mart.publish_mart(fact) for _ in range(2)] == [[TUESDAY], []]
    assert collect_mart_rows() == [
        (None, TUESDAY, "Quay"),
        (MONDAY, MONDAY, "Quay"),
        (MONDAY, TUESDAY, "Quay"),
    ]
    assert set(initial_files) < set(fact.warehouse.read(mart.TRIP_MART).inputFiles())

    load(fact, [make_dated_trip(TUESDAY, "2024-01-09")], LoadMode.REPLACE_DAYS)
    mart.publish_mart(fact, reloaded=[TUESDAY])
    assert collect_mart_rows() == [(MONDAY, MONDAY, "Quay"), (TUESDAY, TUESDAY, "Quay")]


def test_relocation_copies_to_missing_targets_without_overwriting(bronze, tmp_path):
    initial_objects = {
        "2026/03/01/deep/free": b"1",
        "2026/03/01/same": b"2",
        "2026/03/01/other": b"3",
        "2026/03/01x/outside": b"4",
        "2024/02/29/same": b"2",
        "2024/02/29/other": b"5",
    }
    for key, body in initial_objects.items():
        bronze.store.put(key, [body])
    for expected_action in ("moved", "merged"):
        result_df = relocate_shifted_objects(
            bronze, DayRange.of("2026-01-01", "2026-03-31"), year_offset=2
        )
        misplaced_df = result_df.filter("action != 'untouched'")
        assert collect_sorted_tuples(
            misplaced_df, "final_key", "action", "removable"
        ) == [
            ("2024/02/29/deep/free", expected_action, True),
            ("2024/02/29/same", "merged", True),
            ("2026/03/01/other", "conflict", False),
        ]
        assert read_file_tree(tmp_path / "bronze") == initial_objects | {
            "2024/02/29/deep/free": b"1"
        }
    with pytest.raises(ValueError, match="overlap"):
        relocate_shifted_objects(bronze, DAYS, year_offset=0)


def test_repair_shuffles_once_and_only_for_days_with_duplicates(
    spark, fact, monkeypatch, capsys
):
    warehouse = fact.warehouse
    original_rewrite = fact.warehouse.rewrite_days
    shuffle_counts = []

    def rewrite_days_spy(name, column, df, days):
        df.explain()
        shuffle_counts.append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
        )
        original_rewrite(name, column, df, days)

    monkeypatch.setattr(warehouse, "rewrite_days", rewrite_days_spy)
    schema = f"{TRIP_SCHEMA}, tripid BIGINT, old_tripid BIGINT, copies BIGINT, load_date DATE"
    for load_date, trip_ids in (
        (MONDAY, [0, 1]),
        (TUESDAY, [0, 0, 0, 1, 2**20, 2**20]),
    ):
        corrupt_df = make_df(
            spark,
            schema,
            [make_trip(load_date=load_date, tripid=trip_id) for trip_id in trip_ids],
        )
        warehouse.append(fact.name, with_dimension_keys(corrupt_df), [LOAD_DATE])
        assert repair_star(fact) == [load_date]
    assert collect_sorted_tuples(fact.read(), LOAD_DATE, "old_tripid", "copies") == [
        (MONDAY, 0, 1),
        (MONDAY, 1, 1),
        (TUESDAY, 0, 3),
        (TUESDAY, 1, 1),
        (TUESDAY, 2**20, 2),
    ]
    assert shuffle_counts == [0, 1]
