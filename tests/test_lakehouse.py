from dataclasses import replace

import pytest

from meterlake.days import DayRange
from meterlake.plans.dimensions import DIM_TIME, read_dimensions
from meterlake.plans.facts import FactTable
from meterlake.plans.ingest import LandingError
from meterlake.plans.lakehouse import Lakehouse
from meterlake.quality.integrity import orphan_keys
from meterlake.sources.catalog import Warehouse
from meterlake.sources.stores import open_upstream
from tests.rows import at, day, make_trip, collect_sorted_tuples, values, write_parquet

DAYS = DayRange.of("2024-01-10", "2024-01-12")


@pytest.fixture
def lakehouse(spark, bronze, warehouse, tmp_path) -> Lakehouse:
    """Create a lakehouse with upstream trips for 10 and 12 January and none for the 11th."""
    write_parquet(
        tmp_path / "upstream/year=2024/month=1/day=10/a.parquet",
        [make_trip(), make_trip()],
    )
    write_parquet(
        tmp_path / "upstream/year=2024/month=1/day=12/a.parquet",
        [make_trip(tpep_pickup_datetime=at("2002-12-31"))],
    )
    (tmp_path / "zones.csv").write_text(
        "locationid,borough,zone_name,service_zone\n1,North,Quay,Core\n"
    )
    upstream = open_upstream(spark, str(tmp_path / "upstream"))
    return Lakehouse(
        upstream, str(tmp_path / "zones.csv"), bronze, FactTable(warehouse)
    )


def test_daily_runs_with_retry_match_full_load(spark, lakehouse):
    for run_date in ("2026-01-11", "2026-01-12", "2026-01-13", "2026-01-11"):
        lakehouse.run_daily(run_date)
    baseline = replace(lakehouse, fact=FactTable(Warehouse.scratch(spark)))
    baseline.load(DAYS, cover_all_trips=True)
    assert collect_sorted_tuples(lakehouse.fact.read()) == collect_sorted_tuples(
        baseline.fact.read()
    )
    for name, dim_df in read_dimensions(lakehouse.fact.warehouse).items():
        assert collect_sorted_tuples(dim_df) == collect_sorted_tuples(
            baseline.fact.warehouse.read(name)
        )


def test_incomplete_ingestion_aborts_fact_load(lakehouse, tmp_path):
    (tmp_path / "bronze/2024/01/10/a.parquet/in-the-way").mkdir(parents=True)
    with pytest.raises(LandingError):
        lakehouse.load(DAYS)
    assert not lakehouse.fact.exists()


def test_daily_run_leaves_no_orphan_time_keys(lakehouse):
    lakehouse.run_daily("2026-01-13")
    orphans_df = orphan_keys(
        lakehouse.fact.read(), read_dimensions(lakehouse.fact.warehouse)
    )
    assert values(orphans_df, "role") == ["dropoff_zone"]


def test_initial_load_writes_trips_without_sorting(lakehouse, fact_writes):
    lakehouse.load(DAYS)
    [plan] = fact_writes
    assert "Sort [" not in plan and lakehouse.fact.read().count() == 3
