import re
from math import nan

import pytest

from meterlake.operators import repeats, task_sizes
from meterlake.quality.integrity import loaded_days
from tests.rows import day, make_df, collect_sorted_tuples

MONDAY = day("2024-01-08")
TUESDAY = day("2024-01-09")
SCHEMA = "day DATE, file STRING, fare DOUBLE"
FACT_SCHEMA = "source_date DATE, tripid BIGINT, total_amount DOUBLE"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 100)


def test_deduplication_limits_partition_size(spark):
    df = make_df(spark, SCHEMA, [(MONDAY, "a", fare) for fare in range(2000)]).coalesce(
        1
    )
    partition_sizes = (
        repeats.deduplicate_deliveries(df, "day", "file").rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 150


def test_duplicate_counts_are_exact_for_rare_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT_COPIES", 100)
    early_rows = [(MONDAY, "b", fare) for fare in (None, nan, 0.0, 7.0)]
    late_rows = [(TUESDAY, "a", fare) for fare in (None, -nan, -0.0, 1.0, *[7.0] * 999)]
    df = make_df(spark, SCHEMA, late_rows + early_rows)
    assert repeats._sample_hot_hashes(df.select("fare")).count() == 1
    deduped_df = repeats.deduplicate_deliveries(df, "day", "file")
    assert collect_sorted_tuples(
        deduped_df, deduped_df.fare.cast("string"), "day", "file", "copies"
    ) == [
        (None, MONDAY, "b", 2),
        ("0.0", MONDAY, "b", 2),
        ("1.0", TUESDAY, "a", 1),
        ("7.0", MONDAY, "b", 1000),
        ("NaN", MONDAY, "b", 2),
    ]


def test_hash_collisions_do_not_merge_distinct_records(spark):
    tagged_rows = [(MONDAY, "a", [("gate", i % 2)]) for i in range(201)]
    df = make_df(spark, "day DATE, file STRING, tags MAP<STRING, INT>", tagged_rows)
    deduped_df = repeats.deduplicate_deliveries(df, "day", "file")
    assert collect_sorted_tuples(deduped_df, "tags.gate", "copies") == [
        (0, 101),
        (1, 100),
    ]


@pytest.mark.parametrize("count", [20_000, 40_000])
def test_loaded_days_repartitions_ids_before_aggregating(spark, capsys, count):
    facts_df = make_df(
        spark, FACT_SCHEMA, [(MONDAY, trip_id, 1.0) for trip_id in range(count)]
    )
    loaded_days(facts_df).explain()
    _, *plan_parts = re.split(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert plan_parts, "a task holds every id that it reads"
    num_partitions, upstream_plan = plan_parts
    assert int(num_partitions) * task_sizes.ROWS_PER_TASK >= count
    assert "Aggregate" not in upstream_plan.partition("Scan")[0]


def test_loaded_days_detects_rare_and_hot_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT_COPIES", 100)
    sunday = day("2024-01-07")
    ids_by_day = {
        sunday: [0, 800],
        MONDAY: range(500),
        TUESDAY: [*range(498, 800), *[7] * 999, None],
    }
    rows = [
        (source_date, trip_id, 1.0)
        for source_date, trip_ids in ids_by_day.items()
        for trip_id in trip_ids
    ]
    assert collect_sorted_tuples(loaded_days(make_df(spark, FACT_SCHEMA, rows))) == [
        (sunday, 2, 1, 2.0),
        (MONDAY, 500, 496, 500.0),
        (TUESDAY, 1302, 300, 1302.0),
    ]
