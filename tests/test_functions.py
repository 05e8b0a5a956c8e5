from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from meterlake.functions import clock
from meterlake.functions.money import from_cents, to_cents, whole_cents
from meterlake.functions.numbers import floor_div, whole_code
from meterlake.functions.paths import (
    parse_bronze_date,
    bronze_key,
    parse_upstream_date,
    upstream_folder,
)
from meterlake.session import session_setting
from tests.rows import at, day, make_df


def evaluate_expression(spark, expression, data_type, inputs) -> list:
    df = make_df(spark, f"position INT, x {data_type}", enumerate(inputs))
    return [row[0] for row in df.orderBy("position").select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        at("2024-03-10 02:30:59.999999"),
        at("2023-11-05 01:30"),
        at("1969-12-31 23:59:59.5"),
        None,
    ]
    with session_setting(spark, "spark.sql.session.timeZone", zone):

        def evaluate(expression):
            return evaluate_expression(spark, expression, "TIMESTAMP_NTZ", timestamps)

        assert evaluate(clock.minute_key("x")) == [
            202403100230,
            202311050130,
            196912312359,
            None,
        ]
        assert evaluate(clock.hour_start("x")) == [
            at("2024-03-10 02"),
            at("2023-11-05 01"),
            at("1969-12-31 23"),
            None,
        ]
        assert evaluate(clock.from_micros(clock.to_micros("x"))) == timestamps
        assert evaluate(clock.seconds_between(clock.start_of_day("x"), "x")) == [
            9059.999999,
            5400,
            86399.5,
            None,
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_codes_are_truncated_to_int_or_null_if_invalid(spark, ansi):
    codes = [1.9, -1.9, 2.0**31 - 0.5, -(2.0**31), 2.0**31, 1e20, nan, inf, None]
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            evaluate_expression(spark, whole_code("x"), "DOUBLE", codes)
            == [1, -1, 2**31 - 1, -(2**31)] + [None] * 5
        )


def test_floor_div_rounds_toward_negative_infinity(spark):
    numbers = [-61, -60, -1, 0, 59, 2**63 - 1]
    assert evaluate_expression(spark, floor_div("x", 60), "BIGINT", numbers) == [
        number // 60 for number in numbers
    ]


def test_whole_cents_uses_decimal_half_up_rounding(spark):
    amounts = [1.005, -1.005, 2.675, 0.004999, 0.29, 999_999_999.995, 1e300, nan, None]
    assert evaluate_expression(spark, whole_cents("x"), "DOUBLE", amounts) == [
        101,
        -101,
        268,
        0,
        29,
        10**11,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_matches_decimal_sum(spark, partitions):
    rng = Random(1)
    amounts = [
        (group, Decimal(rng.randint(-(10**7), 10**7)) / 1000)
        for group in range(200)
        for _ in range(20)
    ]
    df = make_df(
        spark,
        "group INT, amount DOUBLE",
        [(group, float(amount)) for group, amount in amounts],
    )
    totals_by_group = dict(
        df.repartition(partitions)
        .groupBy("group")
        .agg(from_cents(F.sum(to_cents("amount"))))
        .collect()
    )
    for group, total in totals_by_group.items():
        exact_total = sum(amount for group_key, amount in amounts if group_key == group)
        assert total == float(exact_total.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("amounts", "total"), [([], 0), ([nan, inf, -inf, None], 0), ([1e200, nan], 1e200)]
)
def test_money_sum_skips_non_finite_values_but_keeps_outliers(spark, amounts, total):
    df = make_df(spark, "amount DOUBLE", [(amount,) for amount in amounts])
    assert df.agg(from_cents(F.sum(to_cents("amount")))).first()[0] == pytest.approx(
        total
    )


def test_money_sum_preserves_precision_when_large_amounts_cancel(spark):
    df = make_df(
        spark, "amount DOUBLE", [(1e9,), (0.001,), (-1e9,), (-0.001,), (-0.005,)]
    )
    assert df.coalesce(1).agg(from_cents(F.sum(to_cents("amount")))).first()[0] == -0.01


def test_paths_convert_between_upstream_and_bronze_layouts(spark):
    paths = [
        "year=2024/month=3/day=7/a b%.parquet",
        "year=2024/month=03/day=7/a",
        "year=2023/month=2/day=29/a",
    ]
    key = bronze_key(parse_upstream_date("x"), "x")
    assert evaluate_expression(spark, key, "STRING", paths) == [
        "2024/03/07/a b%.parquet",
        None,
        None,
    ]
    assert evaluate_expression(
        spark, upstream_folder(parse_bronze_date(key)), "STRING", paths[:1]
    ) == ["year=2024/month=3/day=7"]
