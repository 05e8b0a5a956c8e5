import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterlake.operators.order_statistics import (
    count_value_frequencies,
    compute_percentiles,
)
from tests.rows import make_df


@pytest.mark.parametrize(
    "max_sorted_values", [0, 100, 10_000], ids=["banded", "both", "whole"]
)
def test_percentiles_are_exact_for_every_sort_strategy(spark, max_sorted_values):
    rng = random.Random(0)
    sizes = {None: 3000, 1: 1, 2: 2, 3: 90, 4: 700}
    groups = {
        key: [rng.randint(-50, 4000) for _ in range(size)]
        for key, size in sizes.items()
    }
    df = make_df(
        spark, "key INT, n BIGINT", [(key, n) for key in groups for n in groups[key]]
    )
    counts_df = count_value_frequencies(
        df, ["key"], col("n"), F.sum("n").alias("total")
    )
    percentiles = {"lowest": 0, "median": 50, "high": 99, "highest": 100}
    actual = compute_percentiles(
        counts_df, ["key"], percentiles, max_sorted_values
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert (row.group_size, row.total) == (sizes[row.key], sum(groups[row.key]))
        expected = np.percentile(groups[row.key], list(percentiles.values()))
        assert [row[name] for name in percentiles] == pytest.approx(expected)
