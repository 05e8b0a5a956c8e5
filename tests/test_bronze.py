import pytest

from meterlake.columns import TRIP_SCHEMA
from meterlake.days import DayRange
from meterlake.plans.ingest import ingest_day
from meterlake.sources.bronze import Bronze, UnreadableFileError, with_file_key
from meterlake.sources.stores import open_upstream
from tests.awkward_data import FILE_NAMES
from tests.rows import (
    day,
    read_file_tree,
    make_trip,
    make_trips_df,
    collect_sorted_tuples,
    values,
    write_parquet,
)


def test_load_date_comes_from_partition_path_regardless_of_root(spark, tmp_path):
    root = tmp_path / "2020/01/01/a b%20[ü]"
    for vendor_id, key in enumerate(
        ["2024/03/06/a", "2024/03/07/a", "2024/03/07/2019/05/05/a", "2024/03/08/a"]
    ):
        write_parquet(root / f"{key}.parquet", [make_trip(vendorid=vendor_id)])
    (root / "2024/03/07/notes.txt").write_text("not a trip")
    (root / "2024/02/30").mkdir(parents=True)
    bronze = Bronze(spark, str(root))
    assert bronze.days() == list(DayRange.of("2024-03-06", "2024-03-08"))
    df = bronze.read(DayRange.of("2024-03-07", "2024-03-08"))
    assert collect_sorted_tuples(df, "vendorid", "load_date") == [
        (1, day("2024-03-07")),
        (2, day("2024-03-07")),
        (3, day("2024-03-08")),
    ]
    assert len(df.inputFiles()) == 3


def test_missing_partition_raises_unless_skip_absent_is_set(bronze, tmp_path):
    write_parquet(tmp_path / "bronze/2024/03/07/a.parquet", [make_trip()])
    days = DayRange.of("2024-03-07", "2024-03-08")
    with pytest.raises(FileNotFoundError, match="2024-03-08"):
        bronze.read(days)
    assert bronze.read(days, skip_absent=True).count() == 1
    assert bronze.read([days.last], skip_absent=True, schema=TRIP_SCHEMA).isEmpty()


def test_put_files_overwrites_only_files_with_same_name(spark, bronze, tmp_path):
    write_parquet(tmp_path / "bronze/2024/01/10/a.parquet", [make_trip(vendorid=0)])
    bronze.put_files(
        make_trips_df(
            spark, [make_trip(source_file=name, vendorid=1) for name in FILE_NAMES * 2]
        )
    )
    for _ in range(2):
        bronze.put_files(
            make_trips_df(
                spark,
                [
                    make_trip(source_file=name, vendorid=2)
                    for name in ("", "new.parquet")
                ],
            )
        )
    unchanged_rows = [(name, 1) for name in FILE_NAMES * 2 if name]
    assert collect_sorted_tuples(bronze.read(), "source_file", "vendorid") == sorted(
        [*unchanged_rows, ("", 2), ("new.parquet", 2)]
    )
    assert not spark.catalog.listTables("default")


def test_read_layouts_groups_files_by_schema(bronze, tmp_path):
    file_schemas = {
        "06/a": "code DOUBLE",
        "07/a": "code DOUBLE",
        "07/b [1]": "code BIGINT",
        "08/deeper/b": "code BIGINT",
    }
    for name, schema in file_schemas.items():
        write_parquet(tmp_path / f"bronze/2024/03/{name}.parquet", [(1,)], schema)
    older_df, newer_df = bronze.read_layouts(bronze.days())
    assert (older_df.dtypes[0], newer_df.dtypes[0]) == (
        ("code", "double"),
        ("code", "bigint"),
    )
    assert values(older_df, "load_date") == [day("2024-03-06"), day("2024-03-07")]
    assert values(newer_df, "load_date") == [day("2024-03-07"), day("2024-03-08")]


@pytest.mark.parametrize("schema", [None, TRIP_SCHEMA])
def test_missing_file_key_is_derived_from_file_path(bronze, tmp_path, schema):
    write_parquet(tmp_path / "bronze/2024/03/07/a.parquet", [(1,)], "vendorid BIGINT")
    df = with_file_key(bronze.read(schema=schema))
    assert collect_sorted_tuples(df, "source_date", "source_file") == [
        (day("2024-03-07"), "a.parquet")
    ]


def test_read_without_schema_includes_all_files_and_merges_schemas(bronze, tmp_path):
    write_parquet(tmp_path / "bronze/2024/03/07/a.parquet", [(1,)], "code BIGINT")
    write_parquet(
        tmp_path / "bronze/2024/03/08/_b.parquet", [(2, "x")], "code BIGINT, fee STRING"
    )
    assert collect_sorted_tuples(bronze.read(), "code", "fee") == [(1, None), (2, "x")]


def test_ingested_and_resent_files_overwrite_each_other(spark, bronze, tmp_path):
    names = ["_b.parquet", "a.parquet"]
    for name in names:
        write_parquet(
            tmp_path / f"upstream/year=2024/month=1/day=10/{name}",
            [make_trip(vendorid=1)],
        )
    upstream = open_upstream(spark, str(tmp_path / "upstream"))
    ingest_day(upstream, bronze, "2024-01-10")
    bronze.put_files(
        make_trips_df(
            spark, [make_trip(source_file=name, vendorid=2) for name in names]
        )
    )
    assert values(bronze.read(schema=TRIP_SCHEMA), "vendorid") == [2, 2]
    ingest_day(upstream, bronze, "2024-01-10")
    assert values(bronze.read(schema=TRIP_SCHEMA), "vendorid") == [1, 1]
    assert sorted(read_file_tree(tmp_path / "bronze")) == [
        f"2024/01/10/{name}" for name in names
    ]


@pytest.mark.parametrize("schema", [None, TRIP_SCHEMA])
def test_opening_valid_partitions_scans_file_list_once(
    bronze, tmp_path, collected_scans, schema
):
    for partition_dir in ("2024/03/07", "2024/03/08"):
        write_parquet(tmp_path / f"bronze/{partition_dir}/a.parquet", [make_trip()])
    batch = bronze.open(bronze.days(), schema)
    assert collected_scans == [set(batch.files.inputFiles())]


@pytest.mark.parametrize(("name", "schema"), [("07/b", TRIP_SCHEMA), ("08/_a", None)])
def test_error_names_corrupt_file_with_or_without_sibling_files(
    bronze, tmp_path, name, schema
):
    write_parquet(tmp_path / "bronze/2024/03/07/a.parquet", [{}, {}])
    write_parquet(tmp_path / "bronze/2024/03/07/empty.parquet", [])
    # Simulate a corrupt Parquet file.
    write_parquet(tmp_path / f"bronze/2024/03/{name}.parquet", []).write_bytes(
        b"cut short"
    )
    with pytest.raises(
        UnreadableFileError, match=f"2024/03/{name}.parquet cannot be read"
    ):
        bronze.open(bronze.days(), schema)
    [readable_df] = bronze.open(bronze.days(), schema, set_aside_unreadable=True).scans
    assert values(readable_df, "source_file") == [None, None]
