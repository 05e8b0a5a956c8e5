import csv

import pytest
from pyspark.sql.types import StructType
from meterlake.plans.csv_loads import load_typed_csv, replace_table_from_csv
from tests.rows import day, make_df, collect_sorted_tuples


def make_lines_df(spark, *lines: str):
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return make_df(spark, "file_name STRING, line_no BIGINT, line_text STRING", rows)


def test_replace_table_from_csv_preserves_raw_strings(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        'code,name\n007," x, ""y"" "\n\n   \nshort\n1,"",surplus\n#2, é\\\n',
        encoding="utf-8",
    )
    (tmp_path / "b.csv").write_text("code,name\r\nshort\r\n", encoding="utf-8-sig")
    warehouse.append("codes", spark.range(1))
    for _ in range(2):
        codes_df = replace_table_from_csv(warehouse, "codes", str(tmp_path))
        assert codes_df.dtypes == [("code", "string"), ("name", "string")]
        assert collect_sorted_tuples(codes_df) == [
            ("#2", " é\\"),
            ("007", ' x, "y" '),
            ("1", None),
            ("short", None),
            ("short", None),
        ]


def test_malformed_lines_are_quarantined_with_raw_text(spark, warehouse):
    lines_df = make_lines_df(spark, "age,name", '"41","a,b"', "+41,a", "", "41", ",")
    load_typed_csv(
        warehouse,
        "people",
        "rejects",
        lines_df,
        StructType.fromDDL("age INT, name STRING"),
    )
    assert collect_sorted_tuples(warehouse.read("people")) == [
        ("a.csv", 2, 41, "a,b"),
        ("a.csv", 6, None, None),
    ]
    assert collect_sorted_tuples(warehouse.read("rejects")) == [
        ("a.csv", 3, "+41,a", "age"),
        ("a.csv", 5, "41", "field_count"),
    ]


@pytest.mark.parametrize("header", ["name,age", "age", "age,name,more", ""])
def test_header_mismatch_raises_before_writing(spark, warehouse, header):
    with pytest.raises(ValueError, match="a.csv"):
        load_typed_csv(
            warehouse,
            "people",
            "rejects",
            make_lines_df(spark, header),
            StructType.fromDDL("age INT, name STRING"),
        )
    assert not warehouse.exists("people")
