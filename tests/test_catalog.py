import uuid

import pytest

from meterlake.session import session_setting
from meterlake.sources.catalog import OVERWRITE_MODE_SETTING, Warehouse
from tests.rows import day, make_df, collect_sorted_tuples, values

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")
SCHEMA = "day DATE, note STRING"


@pytest.fixture
def notes(spark, warehouse) -> Warehouse:
    warehouse.append(
        "notes",
        make_df(spark, SCHEMA, [(MONDAY, "a"), (TUESDAY, "b"), (None, "c")]),
        ["day"],
    )
    return warehouse


def test_namespace_resolves_with_or_without_catalog_prefix(spark, tmp_path):
    namespace = f"silver_{uuid.uuid4().hex}"
    Warehouse(spark, f"spark_catalog.{namespace}", str(tmp_path / "it's here")).append(
        "numbers", spark.range(3)
    )
    assert Warehouse(spark, namespace).read("numbers").count() == 3
    assert (tmp_path / "it's here/numbers").is_dir()


def test_namespace_is_created_only_on_write(spark, warehouse):
    assert not warehouse.exists("numbers")
    assert not spark.catalog.databaseExists(warehouse.namespace)
    warehouse.append("numbers", spark.range(3))
    assert list(warehouse.read_all()) == ["numbers"]


def test_ensure_table_preserves_existing_schema(spark, warehouse):
    for schema in (SCHEMA, "other INT"):
        warehouse.ensure_table("notes", make_df(spark, schema, []).schema)
    assert warehouse.read("notes").dtypes == [("day", "date"), ("note", "string")]
    assert warehouse.read("notes").isEmpty()


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, notes):
    notes.append("notes", make_df(spark, "NOTE STRING, day DATE", [("a", MONDAY)]))
    assert collect_sorted_tuples(notes.read("notes"), "note", "day") == [
        ("a", MONDAY),
        ("a", MONDAY),
        ("b", TUESDAY),
        ("c", None),
    ]
    with pytest.raises(ValueError, match="remark"):
        notes.append("notes", make_df(spark, "day DATE, remark STRING", []))


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
@pytest.mark.parametrize(
    ("write", "left"),
    [(Warehouse.overwrite, ["new"]), (Warehouse.replace_partitions, ["b", "c", "new"])],
)
def test_overwrite_scope_ignores_session_partition_overwrite_mode(
    spark, notes, session_mode, write, left
):
    with session_setting(spark, OVERWRITE_MODE_SETTING, session_mode):
        write(notes, "notes", make_df(spark, SCHEMA, [(MONDAY, "new")]), ["day"])
        assert spark.conf.get(OVERWRITE_MODE_SETTING) == session_mode
    assert values(notes.read("notes"), "note") == left


def test_replacing_a_table_changes_its_schema(spark, notes):
    notes.replace("notes", spark.range(2))
    assert collect_sorted_tuples(notes.read("notes")) == [(0,), (1,)]


def test_clear_days_removes_partitions_including_null_partition(notes):
    assert notes.days("notes", "day") == {MONDAY, TUESDAY, None}
    notes.clear_days("notes", "day", [MONDAY, None, day("2030-01-01")])
    assert values(notes.read("notes"), "note") == ["b"]
    assert notes.days("notes", "day") == {TUESDAY}


def test_overwrite_can_read_from_target_table_and_preserves_data_on_failure(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, f"silver_{uuid.uuid4().hex}", str(tmp_path / "50% it's")
    )
    warehouse.append("numbers", spark.range(100))
    numbers = warehouse.read("numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite("numbers", numbers.selectExpr("1 div (id - 99) AS id"))
    assert values(warehouse.read("numbers"), "id") == list(range(100))
    warehouse.overwrite("numbers", numbers.filter("id < 2").selectExpr("int(id) id"))
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,), (1,)]
    assert warehouse.read("numbers").dtypes == [("id", "bigint")]
    assert list(tmp_path.glob("*/*")) == [tmp_path / "50% it's/numbers"]
    warehouse.replace("numbers", make_df(spark, SCHEMA, [(MONDAY, "a")]), ["day"])
    assert collect_sorted_tuples(warehouse.read("numbers")) == [("a", MONDAY)]
