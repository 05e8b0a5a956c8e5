from dataclasses import replace
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import bit_xor, col, count, count_distinct, lit, xxhash64

from meterlake.columns import (
    DROPOFF_MINUTE,
    LOAD_DATE,
    PICKUP_MINUTE,
    TRIP_ID,
    TRIP_SCHEMA,
)
from meterlake.days import DayRange
from meterlake.operators.layouts import SchemaDrift
from meterlake.operators.queries import trip_ids
from meterlake.plans import facts
from meterlake.plans.facts import FactTable, LoadMode
from meterlake.plans.validation import QUARANTINE, load_validated
from meterlake.quality.integrity import loaded_days
from meterlake.session import session_setting
from meterlake.sources import catalog
from tests.awkward_data import NEWER_TRIP_SCHEMA
from tests.rows import (
    at,
    day,
    read_file_tree,
    make_df,
    make_trip,
    make_trips_df,
    collect_sorted_tuples,
    values,
    write_parquet,
)

FEBRUARY_28, LEAP_DAY, MARCH_1 = DAYS = DayRange.of("2024-02-28", "2024-03-01")


@pytest.fixture
def fact(warehouse, tmp_path) -> FactTable:
    """Return an empty fact table; seed three bronze days with two files of two identical trips."""
    for date in DAYS:
        for name in ("a.parquet", "deeper/b.parquet"):
            write_parquet(
                tmp_path / f"bronze/{date:%Y/%m/%d}/{name}",
                [make_trip(source_date=date, source_file=name)] * 2,
            )
    return FactTable(warehouse)


def count_rows_per_day(fact: FactTable) -> dict:
    ids = values(fact.read(), TRIP_ID)
    assert None not in ids and len(set(ids)) == len(ids)
    return dict(fact.read().groupBy(LOAD_DATE).count().collect())


def test_load_preserves_source_columns_and_adds_keys(bronze, warehouse, tmp_path):
    schema = (
        TRIP_SCHEMA.replace("ratecodeid", "RatecodeID")
        + ", `odd.name` MAP<STRING, INT>"
    )
    dst_gap_trip = {
        "tpep_pickup_datetime": at("2024-03-10 02:30:59"),
        "RatecodeID": 1.9,
        "odd.name": [("a", 1)],
    }
    write_parquet(
        tmp_path / "bronze/2024/03/07/a.parquet",
        [dst_gap_trip, {"RatecodeID": nan}],
        schema,
    )
    fact = FactTable(warehouse, "rides")
    facts.load_days(bronze, fact, [day("2024-03-07")])
    rows = (
        fact.read()
        .orderBy(TRIP_ID)
        .select("RatecodeID", PICKUP_MINUTE, DROPOFF_MINUTE, "`odd.name`")
        .collect()
    )
    assert rows == [(1, 202403100230, None, {"a": 1}), (None, None, None, None)]
    assert fact.read().columns == [
        *bronze.read().columns[:-1],
        TRIP_ID,
        PICKUP_MINUTE,
        DROPOFF_MINUTE,
        LOAD_DATE,
    ]


def test_load_range_with_year_offset_includes_leap_day(bronze, fact):
    facts.load_range(
        bronze, fact, DayRange.of("2026-02-28", "2026-03-01"), year_offset=2
    )
    assert count_rows_per_day(fact) == dict.fromkeys(DAYS, 4)


def test_missing_partition_fails_before_writing_unless_skipped(bronze, fact):
    days = DayRange.of("2024-03-01", "2024-03-02")
    with pytest.raises(FileNotFoundError):
        facts.load_range(bronze, fact, days)
    assert not fact.exists()
    facts.load_range(bronze, fact, days, skip_absent=True)
    assert count_rows_per_day(fact) == {MARCH_1: 4}


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", {FEBRUARY_28: 4, LEAP_DAY: 8, MARCH_1: 4}),
        ("overwrite", {LEAP_DAY: 4, MARCH_1: 4}),
        ("replace_days", {FEBRUARY_28: 4, LEAP_DAY: 4, MARCH_1: 4}),
        ("rebuild", {LEAP_DAY: 4, MARCH_1: 4}),
    ],
)
def test_overlapping_load_respects_load_mode(bronze, fact, mode, expected):
    facts.load_days(bronze, fact, [FEBRUARY_28, LEAP_DAY])
    rows_before = set(collect_sorted_tuples(fact.read(expected)))
    facts.load_days(bronze, fact, [LEAP_DAY, MARCH_1], mode)
    assert count_rows_per_day(fact) == expected
    assert rows_before <= set(collect_sorted_tuples(fact.read()))


def test_trip_ids_are_independent_of_input_partitioning(spark, data_root):
    checksums = []
    for split_size in ("128m", "1m"):
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_size):
            ids_df = trip_ids(spark, str(data_root / "sf0.1"))
            checksums.append(
                ids_df.agg(
                    count("*"),
                    count_distinct(TRIP_ID),
                    bit_xor(xxhash64(*ids_df.columns)),
                ).first()
            )
    assert checksums[0] == checksums[1] and checksums[0][0] == checksums[0][1]


@pytest.mark.parametrize("mode", [LoadMode.OVERWRITE, LoadMode.REBUILD])
def test_failed_overwrite_preserves_existing_rows_and_can_be_retried(
    bronze, fact, tmp_path, mode
):
    facts.load_days(bronze, fact, DAYS)
    rows_before = collect_sorted_tuples(fact.read())
    incompatible_file = write_parquet(
        tmp_path / "bronze/2024/03/01/c.parquet", [("ten",)], "fare_amount STRING"
    )
    with pytest.raises(Exception, match="c.parquet"):
        facts.load_days(bronze, fact, [MARCH_1], mode, schema=TRIP_SCHEMA)
    fact.warehouse.refresh(fact.name)
    assert collect_sorted_tuples(fact.read()) == rows_before and list(
        fact.warehouse.read_all()
    ) == [fact.name]
    write_parquet(incompatible_file, [make_trip()])
    facts.load_days(bronze, fact, [MARCH_1], mode)
    assert count_rows_per_day(fact) == {MARCH_1: 5} and fact.days() == {MARCH_1}


def test_overwrite_with_only_missing_partitions_truncates_table(bronze, fact):
    facts.load_days(bronze, fact, DAYS)
    schema = fact.read().schema
    facts.load_days(
        bronze, fact, [day("2024-06-01")], LoadMode.OVERWRITE, skip_absent=True
    )
    assert fact.read().isEmpty() and fact.read().schema == schema


@pytest.mark.parametrize("schema", [None, TRIP_SCHEMA])
def test_hidden_and_special_character_file_names_load_with_stable_ids(
    bronze, warehouse, tmp_path, schema
):
    names = [".c", "_b", "_old/v d+%41é", "_x=1", "a b+%41é"]
    for name in names:
        write_parquet(
            tmp_path / f"bronze/2024/03/01/{name}.parquet",
            [make_trip(source_file=name)],
        )
    fact = FactTable(warehouse)
    files_before = read_file_tree(tmp_path / "bronze")
    for _ in range(2):
        facts.load_days(bronze, fact, [MARCH_1], LoadMode.REPLACE_DAYS, schema=schema)
        assert collect_sorted_tuples(
            fact.read(), col(TRIP_ID) % 1000, "source_file"
        ) == list(enumerate(names))
    assert read_file_tree(tmp_path / "bronze") == files_before


def test_load_fails_if_file_is_added_or_grows_after_row_count(bronze, fact):
    batch = bronze.open([MARCH_1])
    partial_files_df = batch.files.filter("object_key LIKE '%a.parquet'")
    for stale_files_df in (
        partial_files_df,
        batch.files.withColumn("row_count", lit(1)),
    ):
        with pytest.raises(Exception, match="changed after it was counted"):
            fact.load_delivery(
                replace(batch, files=stale_files_df), LoadMode.APPEND, [MARCH_1]
            )
    assert fact.read().isEmpty()


def test_load_missing_days_backfills_cleared_partition(bronze, fact):
    facts.load_days(bronze, fact, DAYS)
    fact.warehouse.clear_days(fact.name, LOAD_DATE, [LEAP_DAY])
    assert facts.load_missing_days(bronze, fact) == [LEAP_DAY]
    assert count_rows_per_day(fact) == dict.fromkeys(DAYS, 4)


def test_failed_append_or_partition_overwrite_leaves_table_unchanged(
    bronze, fact, tmp_path
):
    facts.load_days(bronze, fact, DAYS)
    rows_before = collect_sorted_tuples(fact.read())
    write_parquet(
        tmp_path / "bronze/2024/03/01/c.parquet", [("ten",)], "fare_amount STRING"
    )
    for mode in (LoadMode.APPEND, LoadMode.REPLACE_DAYS):
        with pytest.raises(Exception, match="c.parquet"):
            facts.load_days(bronze, fact, DAYS, mode, schema=TRIP_SCHEMA)
        fact.warehouse.refresh(fact.name)
        assert collect_sorted_tuples(fact.read()) == rows_before


def test_reload_overwrites_resent_partitions_even_if_source_is_empty(
    spark, bronze, fact, tmp_path
):
    facts.load_days(bronze, fact, DAYS)
    unaffected_rows = collect_sorted_tuples(
        fact.read([MARCH_1]).select("*", "_metadata.file_path")
    )
    for name in ("02/28/a", "02/29/a", "02/29/deeper/b"):
        write_parquet(tmp_path / f"bronze/2024/{name}.parquet", [])
    resent_df = make_trips_df(
        spark, [make_trip(source_date=FEBRUARY_28), make_trip(source_date=LEAP_DAY)]
    )
    for _ in range(2):
        assert facts.reload_resent_days(bronze, fact, resent_df) == [
            FEBRUARY_28,
            LEAP_DAY,
        ]
        assert count_rows_per_day(fact) == {FEBRUARY_28: 2, MARCH_1: 4}
    assert (
        collect_sorted_tuples(fact.read([MARCH_1]).select("*", "_metadata.file_path"))
        == unaffected_rows
    )


def test_reload_collects_from_each_table_only_once(
    spark, bronze, fact, collected_scans
):
    resent_df = make_trips_df(spark, [make_trip(source_date=LEAP_DAY)] * 2)
    facts.reload_resent_days(bronze, fact, resent_df)
    file_list_scan, id_blocks_scan = collected_scans
    assert file_list_scan != id_blocks_scan and count_rows_per_day(fact) == {
        LEAP_DAY: 4
    }


def test_replace_days_clears_only_partitions_without_readable_rows(
    bronze, fact, tmp_path
):
    facts.load_days(bronze, fact, DAYS)
    for path in list((tmp_path / "bronze").rglob("*.parquet")):
        write_parquet(path, [])
    write_parquet(tmp_path / "bronze/2024/02/28/_nulls.parquet", [{}, {}])
    # Simulate a corrupt Parquet file.
    (tmp_path / "bronze/2024/02/29/_c.parquet").write_bytes(b"cut short")
    fact.load_delivery(
        bronze.open(DAYS, set_aside_unreadable=True), LoadMode.REPLACE_DAYS, DAYS
    )
    assert count_rows_per_day(fact) == {FEBRUARY_28: 2} and fact.days() == {FEBRUARY_28}


def test_load_missing_days_is_idempotent(bronze, fact):
    facts.load_days(bronze, fact, [FEBRUARY_28, MARCH_1])
    assert facts.load_missing_days(bronze, fact) == [LEAP_DAY]
    assert facts.load_missing_days(bronze, fact) == []
    assert count_rows_per_day(fact) == dict.fromkeys(DAYS, 4)


def test_schema_drift_is_reported_and_table_schema_evolves_only_on_rebuild(
    bronze, fact, tmp_path
):
    facts.load_days(bronze, fact, [FEBRUARY_28])
    original_schema = fact.read().schema
    drifted_trip = make_trip(
        passenger_count=3,
        ratecodeid=2**40,
        zone_fee=Decimal("0.75"),
        toll_gates=["b", None],
        meter={},
    )
    write_parquet(
        tmp_path / "bronze/2024/03/01/newer.parquet", [drifted_trip], NEWER_TRIP_SCHEMA
    )

    drift = facts.load_days(bronze, fact, [MARCH_1])
    assert drift == [
        SchemaDrift(
            ["airport_fee"],
            ["zone_fee", "toll_gates", "meter"],
            {"passenger_count": ("bigint", "double")},
        )
    ]
    assert fact.read().schema == original_schema
    assert collect_sorted_tuples(
        fact.read([MARCH_1]), "passenger_count", "ratecodeid"
    ) == [(1.0, 1)] * 4 + [(3.0, None)]

    facts.load_days(bronze, fact, DAYS, LoadMode.REBUILD)
    assert count_rows_per_day(fact) == {FEBRUARY_28: 4, LEAP_DAY: 4, MARCH_1: 5}
    evolved_df = fact.read().dropna(
        how="all", subset=["zone_fee", "toll_gates", "meter"]
    )
    assert collect_sorted_tuples(evolved_df, "zone_fee", "toll_gates", "meter") == [
        (Decimal("0.75"), ["b", None], (None, None, None))
    ]


def test_validated_load_can_be_rerun_after_zone_changes(spark, warehouse):
    rows = [make_trip(), make_trip(source_date=day("2024-01-11"), dolocationid=3)]
    trips_df = make_trips_df(spark, rows).withColumn(LOAD_DATE, col("source_date"))
    fact = FactTable(warehouse)
    for known_id, unknown_id in ((2, 3), (3, 2)):
        zones_df = make_df(spark, "locationid BIGINT", [(1,), (known_id,)])
        load_validated(trips_df, zones_df, fact, keep_delivered_code=True)
        assert set(warehouse.read(QUARANTINE).columns) == {
            *trips_df.columns,
            "reject_reason",
        }
        assert collect_sorted_tuples(fact.read(), "dolocationid", PICKUP_MINUTE) == [
            (known_id, 202401100800)
        ]
        assert collect_sorted_tuples(
            warehouse.read(QUARANTINE), "dolocationid", "reject_reason"
        ) == [(unknown_id, "unknown_zone")]


def test_daily_summary_detects_duplicate_and_null_ids(spark):
    rows = [
        (LEAP_DAY, 1, 1.0),
        (LEAP_DAY, 2, nan),
        (MARCH_1, 2, 0.005),
        (MARCH_1, None, None),
    ]
    summary_df = loaded_days(
        make_df(spark, "source_date DATE, tripid BIGINT, total_amount DOUBLE", rows)
    )
    assert collect_sorted_tuples(summary_df) == [
        (LEAP_DAY, 2, 1, 1.0),
        (MARCH_1, 2, 0, 0.01),
    ]


@pytest.mark.parametrize("mode", LoadMode)
def test_write_plan_has_no_sort_in_any_load_mode(bronze, fact, fact_writes, mode):
    facts.load_days(bronze, fact, [LEAP_DAY])
    assert count_rows_per_day(fact) == {LEAP_DAY: 4}
    facts.load_range(bronze, fact, DAYS, mode=mode)
    assert ["Sort [" in plan for plan in fact_writes] == [False, False]
    leap_day_count = 8 if mode is LoadMode.APPEND else 4
    assert count_rows_per_day(fact) == {
        FEBRUARY_28: 4,
        LEAP_DAY: leap_day_count,
        MARCH_1: 4,
    }


def test_task_can_write_more_partitions_than_max_open_files(
    spark, bronze, fact, monkeypatch
):
    monkeypatch.setattr(catalog, "MAX_OPEN_FILES", 2)
    with session_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        facts.load_range(bronze, fact, DAYS)
    assert count_rows_per_day(fact) == dict.fromkeys(DAYS, 4)
