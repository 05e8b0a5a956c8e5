"""Check physical plans for pruned scans, minimal shuffles and no reliance on broadcast joins."""

import inspect
import re

import pytest

from meterlake.columns import LOAD_DATE, TRIP_ID
from meterlake.operators import row_ids
from meterlake.plans import queries as plans
from meterlake.plans.facts import FactTable, load_days, load_missing_days, to_facts
from meterlake.quality import queries as quality
from meterlake.quality.integrity import orphan_keys
from meterlake.reports import queries as reports
from meterlake.scratch import materialize
from meterlake.session import session_setting
from tests.rows import at, day, make_trip, collect_sorted_tuples, values, write_parquet

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

READ_ONLY_QUERIES = [
    query
    for module in (quality, reports)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def two_days(bronze, tmp_path):
    for folder in ("2024/01/10", "2024/01/11"):
        write_parquet(
            tmp_path / f"bronze/{folder}/a.parquet", [make_trip(), make_trip()]
        )
    return bronze


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_filters_are_pushed_down_to_scan(spark, awkward_dir, plan_of):
    plan = plan_of(reports.tip_rate_by_distance(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(payment_type,1\)", plan)


def test_ingest_manifest_prunes_body_column(spark, awkward_dir, plan_of):
    assert "body" not in plan_of(plans.ingest_manifest(spark, awkward_dir))


def test_load_shuffles_trips_only_when_id_blocks_exceed_broadcast_limit(
    spark, two_days, plan_of, monkeypatch
):
    trips_df = row_ids.with_origin(two_days.read())
    id_blocks_df = materialize(row_ids.plan_id_blocks(trips_df, LOAD_DATE))
    with session_setting(spark, BROADCAST_THRESHOLD, "-1"):
        broadcast_join_df = to_facts(trips_df, id_blocks_df)
        monkeypatch.setattr(row_ids, "MAX_BROADCAST_BYTES", 10)
        shuffle_join_df = to_facts(trips_df, id_blocks_df)
        assert "hashpartitioning" not in plan_of(
            broadcast_join_df
        ) and "Broadcast" not in plan_of(shuffle_join_df)
        assert values(broadcast_join_df, TRIP_ID) == values(shuffle_join_df, TRIP_ID)


def test_reading_fact_table_by_day_prunes_partitions(warehouse, two_days, plan_of):
    fact = FactTable(warehouse)
    load_days(two_days, fact, two_days.days())
    assert re.search(
        "PartitionFilters: .*2024-01-11", plan_of(fact.read([day("2024-01-11")]))
    )


def test_incremental_load_does_not_sort_or_shuffle_trips(
    warehouse, two_days, fact_writes
):
    fact = FactTable(warehouse)
    load_days(two_days, fact, [day("2024-01-10")])
    assert load_missing_days(two_days, fact) == [day("2024-01-11")]
    assert load_missing_days(two_days, fact) == [] and fact.read().count() == 4
    _, incremental_plan = fact_writes
    assert not re.search(r"Sort \[|hashpartitioning", incremental_plan)
