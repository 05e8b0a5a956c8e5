import random
from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from meterlake.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from meterlake.session import session_setting
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, split_words
from tests.rows import make_df, collect_sorted_tuples

SIZE_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def planned(spark, rows, weights, **overrides) -> list[dict]:
    docs = documents(spark, rows, SIZE_SCHEMA).withColumn(
        "draw", xxhash64(lit(0), "doc_id")
    )
    weights = make_df(spark, WEIGHT_SCHEMA, weights)
    settings = MixSettings(**overrides)
    return collect(
        plan_mix(docs, weights, col("size"), col("doc_id"), settings=settings)
    )


def test_source_shortfall_is_redistributed_until_targets_are_feasible(spark):
    sizes = {
        "tiny": 10,
        "small": 110,
        "large": 700,
        None: 130,
        "empty": None,
        "unweighted": 50,
    }
    weights = [
        ("tiny", 3.0),
        ("small", 3.0),
        ("large", 2.0),
        ("large", 1.0),
        (None, 2.0),
    ]
    weights += [("empty", 1.0), ("absent", 9.0)]
    weights += [("unweighted", weight) for weight in (nan, inf, -1.0, None)]
    plan = planned(spark, [(None, *row) for row in sizes.items()], weights)
    assert {row["source"]: (row["target"], row["taken"]) for row in plan} == {
        "tiny": (30, 30),
        "small": (330, 330),
        "large": (320, 320),
        None: (320, 320),
        "empty": (0, 0),
        "unweighted": (0, 0),
    }


@pytest.mark.parametrize("range_bits", [2, 12])
def test_plan_matches_sequential_allocation_in_hash_order(spark, range_bits):
    rng = random.Random(0)
    rows = [(n // 2, rng.choice("aaabc"), rng.randrange(40)) for n in range(1500)]
    weights = [("a", 1.0), ("b", 1.0), ("c", 1.0)]
    plan = planned(spark, rows, weights, total_tokens=40_000, range_bits=range_bits)
    assert len(plan) == len(rows)
    for source in "abc":
        source_rows = [row for row in plan if row["source"] == source]
        source_rows.sort(key=lambda row: (row["draw"], row["size"], row["offset"]))
        remaining = 13_333
        expected = [0] * len(source_rows)
        for position in list(range(len(source_rows))) * 3:
            n_words = min(source_rows[position]["size"], remaining)
            expected[position] += n_words
            remaining -= n_words
        assert remaining == 0 and [row["taken"] for row in source_rows] == expected


def test_mix_repeats_documents_and_truncates_at_token_budget(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, " one\t two\nthree four ", "b")
    ]
    docs = documents(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    weights = make_df(spark, WEIGHT_SCHEMA, [(None, 4000.0), ("b", 1.0)])
    mix = collect(mix_documents(docs, weights, MixSettings(total_tokens=40_010)))
    assert all(len(split_words(row["text"])) == row["n_words"] > 0 for row in mix)
    assert sum(row["n_words"] for row in mix) == 40_010
    assert Counter((row["epoch"], row["text"]) for row in mix if row["source"]) == {
        (0, rows[-1][1]): 1,
        (1, rows[-1][1]): 1,
        (2, " one\t two"): 1,
    }


def test_texts_are_shuffled_once_with_auto_broadcast_disabled(spark, capsys):
    docs = make_df(
        spark, "doc_id BIGINT, text STRING, source STRING", [(1, "one", "a")]
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mix_documents(docs, assign_round_robin_weights(docs)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = make_df(
        spark, "source STRING", zip([None, "a", "a", "B", "😀", "\uffff"])
    )
    weights = collect_sorted_tuples(assign_round_robin_weights(sources))
    assert weights == [(None, 2), ("B", 1), ("a", 2), ("\uffff", 3), ("😀", 1)]
