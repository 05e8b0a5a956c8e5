"""Generate test datasets in which nearly every row is an edge case.

All data is synthetic, including the customers and the deliberately corrupted values.
"""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import product
from math import inf, nan
from pathlib import Path

from pyspark.sql.types import StructType

from meterlake.columns import CHARGES, CUSTOMER_SCHEMA, TRIP_SCHEMA
from meterlake.sources.datasets import SCHEMAS
from tests.rows import at, day, make_trip, write_parquet

NEWER_TRIP_SCHEMA = (
    TRIP_SCHEMA.replace("passenger_count DOUBLE", "passenger_count BIGINT")
    .replace("ratecodeid DOUBLE", "ratecodeid BIGINT")
    .replace("airport_fee DOUBLE,", "")
    + ", zone_fee DECIMAL(9,2), toll_gates ARRAY<STRING>"
    + ", meter STRUCT<model STRING, firmware STRING, gps_fixes INT>"
)

DAYS = """
    2023-12-31 2024-01-01 2024-01-02 2024-02-14 2024-02-15
    2024-02-29 2024-03-07 2024-03-10 2024-03-29 2024-03-31
"""
FILE_NAMES = [
    "a.parquet",
    "A.parquet",
    "_b.parquet",
    "",
    "x/y:z",
    "50% 'ü' ${n} [1]*.parquet",
]
ZONES = [None, -1, 0, 1, 1, 1, 1, 2, 2, 3, 4, 5, 99, 2**40]
AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    0.005,
    -0.005,
    1.005,
    2.675,
    0.001,
    7.5,
    -7.5,
    12.3,
    999_999_999.99,
    1e9,
]
CLOCK_TIMES = [
    timedelta(seconds=s)
    for s in (0, 1e-6, 59.999999, 600, 600.000001, 1200, 3600, 9000, 86399.999999)
]
DURATIONS = [
    timedelta(seconds=s)
    for s in (-5, 0, 1e-6, 0.999999, 60, 61.5, 600, 3600, 10_800.5, 10_801, 4e7)
]
EDGE_CASE_TIMESTAMPS = [
    "1500-02-28 23:59:59",
    "1969-12-31 23:59:59.5",
    "2008-12-29",
    "2023-11-05 01:30",
    "2087-06-14",
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "n/a",
    'x,"y"',
    "line\r\nbreak\r",
    "back\\slash\\",
    "NULL",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "😀" * 255,
]


def write_edge_case_data(folder: Path) -> Path:
    """Write every dataset as Parquet. Parsing the DDL schemas requires an active Spark session."""
    rng = random.Random(7)
    trips = [_random_trip(rng) for _ in range(900)]
    trips += [
        row | {"source_date": row["source_date"] + timedelta(days=1)}
        for row in trips[:60]
    ]
    trips += [
        row | {"total_amount": -row["total_amount"]}
        for row in trips[:120]
        if row["total_amount"]
    ]
    trips += [make_trip(source_date=day("2024-01-10"))] * (len(trips) // 2)
    upstream_files = _random_upstream_files(rng)
    books = [(key, rng.choice(TEXTS)) for key in [-5, *range(60), 2**40]]
    datasets = {
        "trips": trips,
        "trip_resends": _random_resends(rng, trips),
        "upstream_files": upstream_files,
        "bronze_objects": _random_bronze_objects(rng),
        "zone_lookup": [
            (1, "North", 'x,"y"', "Core"),
            (2, None, " a ", ""),
            (3, "north", None, None),
            (4, "", "a\nb", "n/a"),
        ],
        "zone_revisions": [
            _random_revision(rng, revision_id) for revision_id in range(60)
        ],
        "load_runs": [_random_run(rng, run_id) for run_id in range(600)],
        "churn_lines": _random_customer_lines(rng),
        "books": books,
        "book_exports": 2 * [(key + 20, rng.choice(TEXTS)) for key, _ in books],
    }
    for name, rows in datasets.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    write_parquet(
        folder / "trips_newer.parquet",
        [_random_newer_trip(rng) for _ in range(80)],
        NEWER_TRIP_SCHEMA,
    )
    return folder


def _moment(rng: random.Random, date_str: str):
    return at(date_str) + rng.choice(CLOCK_TIMES)


def _random_trip(rng: random.Random) -> dict:
    source_date = rng.choice(DAYS.split())
    pickup = _moment(rng, source_date) - timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 7, 8, -1])
    )
    if rng.random() < 0.05:
        pickup = at(rng.choice(EDGE_CASE_TIMESTAMPS))
    charges = {
        name: rng.choice(AMOUNTS if rng.random() < 0.1 else [0.0, 0.0, 0.0, 2.5])
        for name in CHARGES
    }
    return make_trip(
        source_date=day(source_date),
        source_file=rng.choice(FILE_NAMES),
        vendorid=rng.choice([None, 1, 2]),
        tpep_pickup_datetime=pickup if rng.random() < 0.95 else None,
        tpep_dropoff_datetime=(
            pickup + rng.choice(DURATIONS) if rng.random() < 0.95 else None
        ),
        passenger_count=rng.choice([None, nan, 1.0]),
        trip_distance=rng.choice(
            [None, nan, inf, -1.0, 0.0, 0.99, 1.0, 19.99, 20.0, 1e12]
        ),
        ratecodeid=rng.choice(
            [
                None,
                nan,
                -inf,
                1e20,
                2.0**31,
                2.0**31 - 0.5,
                -1.9,
                -0.5,
                0.9,
                1.0,
                1.9,
                6.9,
                7.0,
            ]
        ),
        store_and_fwd_flag=rng.choice([None, "", "N", " N", "n"]),
        pulocationid=rng.choice(ZONES),
        dolocationid=rng.choice(ZONES),
        payment_type=rng.choice([None, -1, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7]),
        total_amount=rng.choice(AMOUNTS),
        **charges | {"fare_amount": rng.choice(AMOUNTS + [10.0, 10.5] * 20)},
    )


def _random_newer_trip(rng: random.Random) -> dict:
    return _random_trip(rng) | {
        "passenger_count": rng.choice([None, 2]),
        "ratecodeid": rng.choice([None, 1, 2**31, -(2**31)]),
        "zone_fee": rng.choice([None, Decimal("0.75")]),
        "toll_gates": rng.choice([None, [], [None], ["b", None, "a"]]),
        "meter": rng.choice([None, {}, {"model": "m", "gps_fixes": 3}]),
    }


def _random_resends(rng: random.Random, trips: list[dict]) -> list[dict]:
    resent_rows = [
        row
        for row in trips
        if row["source_file"] in ("", "A.parquet") and rng.random() < 0.8
    ]
    resent_rows += [
        _random_trip(rng)
        | {"source_file": "new.parquet", "source_date": day("2024-01-20")}
        for _ in range(10)
    ]
    return [
        row | {"published_at": _moment(rng, "2024-03-10")} for row in resent_rows * 4
    ]


def _random_upstream_files(rng: random.Random) -> list[tuple]:
    dates = [
        "2024 1 1",
        "2024 2 29",
        "2024 3 30",
        "2024 3 31",
        "2024 2 30",
        "2024 03 7",
        "2023 12 31",
        "9999 1 1",
        "24 1 1",
    ]
    folders = [
        "year={}/month={}/day={}/".format(*date_str.split()) for date_str in dates
    ] + [
        "",
        "x/year=2024/month=1/day=1/",
    ]
    names = [
        "a.parquet",
        "_b.parquet",
        ".parquet",
        "c +%20[*]:ü.parquet",
        "d.PARQUET",
        "e.parquet\n",
        "deep/f.parquet",
    ]
    return [
        (
            folder + name,
            "https://files.invalid/",
            1,
            _moment(rng, rng.choice(DAYS.split())),
            _random_body(rng, None),
        )
        for folder, name in product(folders, names)
    ]


def _random_bronze_objects(rng: random.Random) -> list[tuple]:
    folders = [
        "2024/01/01/",
        "2024/02/29/",
        "2026/01/01/",
        "2024/01/01/deep/er/",
        "2024/",
        "",
    ]
    names = ["a.parquet", "_b.parquet", "c +%20[*]:ü.parquet", ".hidden", "log.gz"]
    return [
        (folder + name, _moment(rng, "2024-03-10"), _random_body(rng, b""))
        for folder, name in product(folders, names)
    ]


def _random_body(rng: random.Random, extra_choice: bytes | None) -> bytes | None:
    return rng.choice([extra_choice, b"", b"one", b"two", b"\x00\xff" * 999])


def _random_revision(rng: random.Random, revision_id: int) -> tuple:
    revised_at = _moment(rng, rng.choice(["2024-01-02", "2024-02-20", "2024-03-10"]))
    return (
        revision_id,
        rng.choice([1, 1, 2, 5, 77]),
        revised_at,
        rng.choice([None, "North", "north "]),
        None,
        rng.choice([None, ""]),
    )


def _random_run(rng: random.Random, run_id: int) -> tuple:
    dates = [
        None,
        None,
        None,
        "",
        "2026-01-01",
        "2026-03-10",
        "2024-02-29",
        "2028-02-29",
        "2026-02-29",
        "2026-1-1",
        " 2026-01-01",
    ]
    return (
        run_id,
        rng.choice(["ingest", "facts", "facts", "dimensions", "Facts"]),
        day(rng.choice(["2026-01-02", "2026-03-01", "2026-03-11", "2028-03-01"])),
        rng.choice([None, "", "daily", "batch", "batch", "Batch"]),
        rng.choice(dates),
        rng.choice([*dates, "2026-01-01\n"]),
        rng.choice([None, None, "", "0", "02", "4", "-1", "100", "٢", "2\n"]),
        rng.choice(
            [None, "", "append", "upsert", "overwrite" if run_id < 200 else "append"]
        ),
        rng.choice([None, "success", "success", "failed"]),
    )


def _random_customer_lines(rng: random.Random) -> list[tuple]:
    field_choices = [
        ["3000000001", "007", "-1", "", "+5", "9223372036854775807"],
        ["Ane", '"Wen, the younger"', '"a ""b"" c"', " padded ", '""', "é\\", "#tag"],
        ["600", '"650"', "", "2147483647"],
        ["Avrenia", " avrenia ", ""],
        ["35", "0041", "60", "2147483648"],
        ["3", "3", "3", " 3"],
        ["0", "12.5", "-500.00", "1.234", "1e3", ".5", "1000000000000.00"],
        ["1", "2", "3"],
        ["true", "FALSE", "True", ""],
        ["1000", "1000.50", "1000", "n/a", "NaN"],
        ["2020-02-29", "1999-12-31", ""],
        ["0", "1", "1", "01", ""],
    ]
    header = ",".join(StructType.fromDDL(CUSTOMER_SCHEMA).names)
    lines = [",".join(map(rng.choice, field_choices)) for _ in range(300)]
    lines += [
        "",
        "   ",
        "1,short",
        lines[0] + ",surplus",
        lines[0] + ",",
        "," * 11,
        lines[1],
    ]
    files = {"one.csv": lines[:100], "_two ü.csv": lines[100:], "empty.csv": []}
    return [
        (name, line_number, line)
        for name, body in files.items()
        for line_number, line in enumerate([header, *body], start=1)
    ]
