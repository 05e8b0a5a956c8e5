"""Test that approximate aggregates and samples are within their error bounds of exact results."""

from collections import Counter

import pytest

from meterlake.reports import queries
from meterlake.sql_files import read_named_sql
from tests.comparison import connect
from tests.rows import collect_sorted_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = read_named_sql(queries.approx_distinct_routes, "exact_distinct_routes")
    exact_rows = connect(data_dir).sql(exact_sql).fetchall()
    approx_rows = collect_sorted_tuples(queries.approx_distinct_routes(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "awkward"])
def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_root, awkward_dir, scale
):
    data_dir = awkward_dir if scale == "awkward" else str(data_root / scale)
    conn = connect(data_dir)
    conn.register("estimates", queries.approx_fare_quantiles(spark, data_dir).toArrow())
    ranks = conn.sql("""
        SELECT t.pulocationid, percentile, trip_count, count(*),
               count(*) FILTER (total_amount < estimate), count(*) FILTER (total_amount <= estimate)
        FROM trips t LEFT JOIN estimates e ON e.pulocationid IS NOT DISTINCT FROM t.pulocationid
        WHERE isfinite(total_amount)
        GROUP BY ALL
    """).fetchall()
    assert set(Counter(zone for zone, *_ in ranks).values()) == {4}
    for (
        _,
        percentile,
        reported_count,
        exact_count,
        count_below,
        count_at_or_below,
    ) in ranks:
        assert reported_count == exact_count and count_below < count_at_or_below
        assert (
            count_below <= (percentile / 100 + 0.002) * exact_count
            and count_at_or_below >= (percentile / 100 - 0.002) * exact_count
        )


def test_stratified_sample_is_subset_with_weights_summing_to_stratum_size(
    spark, data_dir
):
    conn = connect(data_dir)
    conn.register("drawn", queries.stratified_trip_sample(spark, data_dir).toArrow())
    columns = (
        "pulocationid, source_date, tpep_pickup_datetime, dolocationid, total_amount"
    )
    assert not conn.sql(
        f"SELECT {columns} FROM drawn EXCEPT ALL SELECT {columns} FROM trips"
    ).fetchall()
    strata_sql = "SELECT pulocationid, count(*), least(count(*), 20), count(*) FROM trips GROUP BY ALL"
    sample_sql = "SELECT pulocationid, stratum_rows, count(*), sum(weight)::INT FROM drawn GROUP BY ALL"
    assert Counter(conn.sql(sample_sql).fetchall()) == Counter(
        conn.sql(strata_sql).fetchall()
    )
