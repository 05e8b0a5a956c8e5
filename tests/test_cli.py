import uuid

import pytest

from meterlake import cli
from meterlake.sources.catalog import Warehouse
from meterlake.sources.datasets import SCHEMAS
from tests.rows import (
    at,
    read_file_tree,
    make_trip,
    collect_sorted_tuples,
    values,
    write_parquet,
)

WEEK_ARGS = "--start 2024-01-08 --end 2024-01-14"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Create a directory with a zone lookup CSV and one upstream trip per day for 8-11 January."""
    root = tmp_path_factory.mktemp("lake")
    for day_of_month in range(8, 12):
        write_parquet(
            root / f"upstream/year=2024/month=1/day={day_of_month}/a.parquet",
            [make_trip(vendorid=day_of_month, tip_amount=1.0)],
        )
    (root / "zones.csv").write_text(
        "locationid,borough,zone_name,service_zone\n1,North,Quay,Core\n2,South,Field,Outer\n"
    )
    return root


@pytest.fixture(scope="module")
def star(root) -> str:
    """Load the star schema into a new namespace and return its --namespace option."""
    namespace_arg = f"--namespace silver_{uuid.uuid4().hex}"
    run(
        f"initial-load --upstream {root}/upstream --bronze {root}/bronze "
        f"--zones {root}/zones.csv {namespace_arg} {WEEK_ARGS}"
    )
    return namespace_arg


def run(command: str, *extra_args: str) -> None:
    cli.main([*command.split(), *extra_args])


def test_commands_build_lakehouse_end_to_end(spark, root, tmp_path):
    namespace = f"silver_{uuid.uuid4().hex}"
    upstream = f"--upstream {root}/upstream"
    zones = f"--zones {root}/zones.csv"
    bronze = f"--bronze {tmp_path}/bronze"
    silver = f"--namespace {namespace} --location {tmp_path}/silver"
    run(f"land {upstream} {bronze} --start 2024-01-08")
    run(f"resume {upstream} {bronze} --start 2024-01-08 --end 2024-01-10")
    run(f"load-dimensions {zones} {silver} --start 2026-01-08 --year-offset 2")
    for _ in range(2):
        run(
            f"load-facts {bronze} {silver} --start 2026-01-07 --end 2026-01-08 --year-offset 2 "
            "--mode append --skip-absent"
        )
    run(f"catch-up {bronze} {silver}")
    run(f"daily {upstream} {bronze} {zones} {silver} --run-date 2026-01-12")
    rows = [(1, 2, at("2024-01-01"), "West", "Field", "Outer")]
    revisions_path = write_parquet(
        tmp_path / "revisions.parquet", rows, SCHEMAS["zone_revisions"]
    )
    run(f"merge-zones {silver} --revisions {revisions_path}")
    run(f"load-validated {bronze} {silver} --start 2024-01-11")
    run(f"extend-calendar {silver}")
    run(f"compact {silver} --output {tmp_path}/compacted")

    warehouse = Warehouse(spark, namespace)
    assert values(warehouse.read("facttrip"), "vendorid") == [8, 8, 9, 10, 11]
    assert values(warehouse.read("dimlocation"), "borough") == ["North", "West"]
    assert values(
        warehouse.read("dimtime").select("dayofmonth").distinct(), "dayofmonth"
    ) == [8, 10, 11]
    assert values(spark.read.parquet(f"{tmp_path}/compacted"), "files_before") == [
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("name", cli.commands.STAR_REPORTS)
def test_report_runs_against_star_schema(star, capsys, name):
    run(f"report {name} {star} {WEEK_ARGS}")
    assert capsys.readouterr().out.startswith("root")


@pytest.mark.parametrize(
    ("name", "table"),
    [("daily-summary", "daily_summary"), ("busy-periods", "busy_periods")],
)
def test_stream_processes_available_bronze_files(
    spark, root, star, tmp_path, name, table
):
    run(f"stream {name} --bronze {root}/bronze {star} --checkpoint {tmp_path}")
    assert values(Warehouse(spark, star.split()[1]).read(table), "trip_count") == [4]


def test_load_typed_csv_reports_rejected_rows(spark, star, tmp_path):
    (tmp_path / "ages.csv").write_text("age\n41\nforty\n", encoding="utf-8-sig")
    command = f"load-typed-csv {star} --table ages --csv {tmp_path}/ages.csv"
    run(command, "--schema", "age INT", "--output", f"{tmp_path}/misfits")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/misfits"), "line_no", "problem"
    ) == [(3, "age")]


def test_listed_files_are_downloaded(spark, root, tmp_path):
    rows = [("year=2024/month=1/day=8/a.parquet", (root / "zones.csv").as_uri())]
    listing_path = write_parquet(
        tmp_path / "listing.parquet", rows, "file_path STRING, download_url STRING"
    )
    run(f"download --listing {listing_path} --bronze {tmp_path}/bronze {WEEK_ARGS}")
    assert list(read_file_tree(tmp_path / "bronze")) == ["2024/01/08/a.parquet"]


def test_results_are_printed_with_schema(spark, data_root, capsys):
    run(f"query late_rows_by_day --data {data_root}/sf0.001 --rows 2")
    run("smoke --rows 1")
    stdout = capsys.readouterr().out
    assert "max_days_late: integer" in stdout and "|0  |10     |20     |" in stdout


@pytest.mark.parametrize(
    "days", ["", "--start 8.1.2024", "--start 2024-01-09 --end 2024-01-08"]
)
def test_invalid_dates_exit_before_writing(root, tmp_path, days):
    with pytest.raises(SystemExit):
        run(f"land --upstream {root}/upstream --bronze {tmp_path}/bronze {days}")
    assert not (tmp_path / "bronze").exists()


def test_sql_file_output_is_not_truncated(spark, star, tmp_path):
    run(f"sql {star} --output {tmp_path}/answer", "SELECT * FROM range(6000)")
    assert spark.read.parquet(f"{tmp_path}/answer").count() == 6000


def test_ledger_load_can_be_repaired_and_published(spark, root, star, tmp_path):
    fact = f"{star} --fact-table audited"
    run(
        f"load-with-ledger --bronze {root}/bronze {fact} {WEEK_ARGS} --output {tmp_path}/ledger"
    )
    assert values(spark.read.parquet(f"{tmp_path}/ledger"), "fact_rows") == [1] * 4
    run(f"repair-star {fact}")
    run(f"publish-mart {fact}")
    mart_df = Warehouse(spark, star.split()[1]).read("trip_mart")
    assert values(mart_df, "pickup_zone") == ["Quay"] * 4
