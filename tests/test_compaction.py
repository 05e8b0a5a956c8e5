import pytest
from pyspark.sql.functions import lit

from meterlake.columns import LOAD_DATE
from meterlake.days import DayRange
from meterlake.plans import compaction
from meterlake.plans.compaction import compact, get_storage_stats_by_day
from meterlake.plans.facts import FactTable, prepare_external_trips, load_days
from meterlake.session import session_setting
from meterlake.sources.datasets import read_dataset
from tests.rows import make_trip, collect_sorted_tuples, values, write_parquet

FIRST, SECOND, THIRD = DAYS = DayRange.of("2024-01-01", "2024-01-03")


@pytest.fixture
def fact(bronze, warehouse, tmp_path) -> FactTable:
    """Create a fact table with the first two days appended twice and the third appended once."""
    for date in DAYS:
        write_parquet(
            tmp_path / f"bronze/{date:%Y/%m/%d}/a.parquet",
            [make_trip(source_date=date)],
        )
    fact = FactTable(warehouse)
    for days in (DAYS, [FIRST, SECOND]):
        load_days(bronze, fact, days)
    return fact


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(fact):
    rows_before = collect_sorted_tuples(fact.read())
    report_df = compact(fact)
    assert collect_sorted_tuples(
        report_df, LOAD_DATE, "files_before", "files_after"
    ) == [
        (FIRST, 2, 1),
        (SECOND, 2, 1),
        (THIRD, 1, 1),
    ]
    assert values(report_df.dropna(), LOAD_DATE) == [FIRST, SECOND]
    assert collect_sorted_tuples(fact.read()) == rows_before
    assert values(get_storage_stats_by_day(fact.read()), "files") == [1, 1, 1]
    assert compact(fact).dropna().isEmpty()


def test_compaction_interrupted_between_partitions_loses_no_rows(fact, monkeypatch):
    rows_before = collect_sorted_tuples(fact.read())
    original_relocate = fact.warehouse.relocate_day

    def relocate_and_interrupt(*args):
        original_relocate(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact.warehouse, "relocate_day", relocate_and_interrupt)
        compact(fact)
    assert values(get_storage_stats_by_day(fact.read()), "files") == [1, 1, 2]
    assert collect_sorted_tuples(fact.read()) == rows_before
    assert values(compact(fact), "files_after") == [1, 1, 1]
    assert collect_sorted_tuples(fact.read()) == rows_before


def test_concurrent_append_aborts_compaction_without_data_loss(
    bronze, fact, monkeypatch
):
    original_write_copy = compaction._write_copy

    def write_copy_and_append(*args):
        original_write_copy(*args)
        load_days(bronze, fact, [FIRST])

    monkeypatch.setattr(compaction, "_write_copy", write_copy_and_append)
    with pytest.raises(RuntimeError, match="differs"):
        compact(fact)
    assert fact.read().count() == 6


@pytest.mark.parametrize(
    ("mode", "rows"), [("append", 6), ("replace_days", 4), ("overwrite", 1)]
)
def test_loads_after_compaction_do_not_restore_stale_files(bronze, fact, mode, rows):
    compact(fact)
    load_days(bronze, fact, [FIRST], mode)
    assert fact.read().count() == rows
    load_days(bronze, fact, [SECOND])
    assert fact.read().count() == rows + 1


def test_compaction_splits_large_partition_by_target_file_size(
    spark, warehouse, data_root
):
    trips_df = read_dataset(spark, str(data_root / "sf0.01"), "trips")
    fact = FactTable(warehouse)
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "2000"):
        fact.load([prepare_external_trips(trips_df).withColumn(LOAD_DATE, lit(FIRST))])
    (partition_bytes,) = values(get_storage_stats_by_day(fact.read()), "bytes")
    assert values(
        compact(fact, target_bytes=partition_bytes // 3 + 1), "files_after"
    ) == [3]
    assert fact.read().count() == trips_df.count()
