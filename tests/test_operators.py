"""Test the operators against brute-force results on random data with a skewed key."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, floor

from meterlake.operators.asof import asof_join_backward, asof_join_forward
from meterlake.operators.joins import upsert
from meterlake.operators.order_statistics import (
    count_value_frequencies,
    ceil_fraction_position,
    compute_percentiles,
    select_values_at_positions,
)
from meterlake.operators.peaks import find_peak_windows
from meterlake.operators.preview import preview, generate_smoke_test_rows
from meterlake.operators.running import with_running_total
from meterlake.operators.sampling import sample_per_stratum
from meterlake.operators.top import get_top_rows
from tests.rows import make_df, collect_sorted_tuples

PAIR_SCHEMA = "key INT, number BIGINT"


def make_skewed_pairs(seed: int, count: int, spread: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    return [
        (rng.choice([0, rng.randrange(30)]), rng.randint(-spread, spread))
        for _ in range(count)
    ]


def group_by_key(pairs) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for key, number in pairs:
        groups[key].append(number)
    return defaultdict(list, {key: sorted(numbers) for key, numbers in groups.items()})


@pytest.mark.parametrize("spread", [3, 3000, 2**62])
def test_values_at_positions_are_exact(spark, spread):
    pairs = (
        make_skewed_pairs(1, 4000, spread)
        + [(None, 5), (None, 2)]
        + [(99, 2**60 + n) for n in range(9)]
    )
    counts_df = count_value_frequencies(
        make_df(spark, PAIR_SCHEMA, pairs), ["key"], col("number")
    )
    result_df = select_values_at_positions(
        counts_df,
        ["key"],
        {"third": ceil_fraction_position(1, 3), "last": ceil_fraction_position(1, 1)},
    )
    expected = {
        (key, len(numbers), numbers[-(-len(numbers) // 3) - 1], numbers[-1])
        for key, numbers in group_by_key(pairs).items()
    }
    assert set(collect_sorted_tuples(result_df)) == expected


def test_percentiles_interpolate(spark):
    pairs = [*make_skewed_pairs(2, 3000, 10**6), (77, 1)]
    counts_df = count_value_frequencies(
        make_df(spark, PAIR_SCHEMA, pairs), ["key"], col("number")
    )
    actual = collect_sorted_tuples(
        compute_percentiles(counts_df, ["key"], {"a": 0, "b": 50, "c": 99, "d": 100})
    )
    assert len(actual) == len(group_by_key(pairs))
    for key, _, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.percentile(group_by_key(pairs)[key], [0, 50, 99, 100])
        )


@pytest.mark.parametrize("slot", [1, 7, 10_000])
def test_backward_asof_join_matches_across_empty_buckets(spark, slot):
    left_rows = [*make_skewed_pairs(3, 600, 300), (None, 1), (0, None)]
    right_rows = make_skewed_pairs(4, 80, 300)
    joined_df = asof_join_backward(
        make_df(spark, PAIR_SCHEMA, left_rows),
        make_df(spark, PAIR_SCHEMA, right_rows),
        "key",
        "number",
        "found",
        slot,
    )
    times_by_key = group_by_key(right_rows)
    expected = [
        (
            key,
            ts,
            max(
                (t for t in times_by_key[key] if ts is not None and t <= ts),
                default=None,
            ),
        )
        for key, ts in left_rows
    ]
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(expected)


@pytest.mark.parametrize("slot", [1, 7, 10_000])
def test_forward_asof_join_matches_strictly_later_timestamp(spark, slot):
    left_rows = make_skewed_pairs(5, 900, 300)
    right_rows = make_skewed_pairs(6, 200, 300)
    joined_df = asof_join_forward(
        make_df(spark, PAIR_SCHEMA, left_rows),
        make_df(spark, PAIR_SCHEMA, right_rows),
        "key",
        "number",
        "found",
        slot,
    )
    times_by_key = group_by_key(right_rows)
    expected = [
        (key, ts, min((t for t in times_by_key[key] if t > ts), default=None))
        for key, ts in left_rows
    ]
    assert Counter(collect_sorted_tuples(joined_df)) == Counter(expected)


@pytest.mark.parametrize("limit", [1, 50, 100, 1000])
def test_get_top_rows_breaks_ties_at_limit(spark, limit):
    pairs = make_skewed_pairs(10, 300, 3) + [(0, 9)] * 50
    expected = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))[:limit]
    top_df = get_top_rows(
        make_df(spark, PAIR_SCHEMA, pairs), "number", [asc("key")], limit
    )
    assert collect_sorted_tuples(top_df) == [
        (position, *pair) for position, pair in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(("slot", "slots_per_span"), [(60, 1), (10, 6), (1, 60)])
def test_peak_window_is_independent_of_bucket_size(spark, slot, slots_per_span):
    pairs = make_skewed_pairs(7, 900, 500) + [(50, 30 * n) for n in range(20)]
    expected = []
    for key, times in sorted(group_by_key(pairs).items()):
        counts = [sum(start <= time < start + 60 for time in times) for start in times]
        expected.append(
            (key, times[counts.index(max(counts))], max(counts), len(times))
        )
    assert (
        collect_sorted_tuples(
            find_peak_windows(
                make_df(spark, PAIR_SCHEMA, pairs),
                "key",
                "number",
                slot,
                slots_per_span,
            )
        )
        == expected
    )


def test_running_totals_carry_over_between_segments(spark):
    pairs = [*make_skewed_pairs(8, 500, 100), (None, 3), (None, 40)]
    number_col = col("number")
    totals_df = with_running_total(
        make_df(spark, PAIR_SCHEMA, pairs),
        "total",
        number_col,
        "number",
        floor(number_col / 9),
        ["key"],
    )
    groups = group_by_key(pairs)
    assert Counter(collect_sorted_tuples(totals_df)) == Counter(
        (key, n, sum(m for m in groups[key] if m <= n)) for key, n in pairs
    )


def test_upsert_matches_null_keys(spark):
    target_df = make_df(spark, PAIR_SCHEMA, [(None, 1), (1, 1), (2, 1)])
    updates_df = make_df(spark, PAIR_SCHEMA, [(None, 2), (2, 2), (3, 2)])
    assert collect_sorted_tuples(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    pairs = make_skewed_pairs(9, 400, 20) + [(None, None)] * 9 + [(40, 1)]

    def collect_sample(rows, num_partitions, seed):
        return collect_sorted_tuples(
            sample_per_stratum(
                make_df(spark, PAIR_SCHEMA, rows).repartition(num_partitions),
                "key",
                5,
                seed,
            )
        )

    sample = collect_sample(pairs, 1, seed=0)
    assert (
        sample
        == collect_sample(pairs[::-1], 5, seed=0)
        != collect_sample(pairs, 1, seed=1)
    )
    assert not Counter(row[:2] for row in sample) - Counter(pairs)
    assert Counter(row[0] for row in sample) == {
        key: min(5, n) for key, n in Counter(key for key, _ in pairs).items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(len(pairs))


def test_duplicate_rows_have_equal_sampling_probability(spark):
    stratum = [0] * 12 + [1] * 4 + [2, 3, 4, 5]
    df = make_df(
        spark, PAIR_SCHEMA, [(key, number) for key in range(4000) for number in stratum]
    )
    sample_counts = dict(
        sample_per_stratum(df, "key", 5, seed=0).groupBy("number").count().collect()
    )
    assert sample_counts == pytest.approx(
        {number: 1000 * frequency for number, frequency in Counter(stratum).items()},
        rel=0.1,
    )


def test_smoke_test_rows_are_sequential(spark):
    assert collect_sorted_tuples(
        preview(generate_smoke_test_rows(spark), 100, ["id"])
    ) == [(n, n + 10, n + 20) for n in range(100)]
