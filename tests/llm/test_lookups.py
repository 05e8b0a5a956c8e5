from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from meterlake.llm.lookups import join_lookup
from meterlake.scratch import materialize
from meterlake.session import session_setting
from tests.llm.texts import collect, documents
from tests.rows import make_df


@pytest.fixture
def shuffling(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to simulate large tables."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    keys = [*[1] * 40, *[2] * 40, *[None] * 40, *range(3, 9)]
    df = documents(shuffling, [(key, "same") for key in keys]).repartition(6)
    lookup = make_df(
        shuffling, "doc_id BIGINT, name STRING", [(1, "a"), (3, "b"), (None, "c")]
    )
    salted, unsalted = (
        Counter(tuple(row.items()) for row in collect(joined))
        for joined in (
            join_lookup(df, lookup, "doc_id", how, 0),
            df.join(lookup, "doc_id", how),
        )
    )
    assert salted == unsalted


def test_salting_spreads_skewed_key_across_partitions(shuffling):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = shuffling.range(30_000, numPartitions=32).select(key)
    lookup = shuffling.range(100).toDF("key")
    with session_setting(shuffling, "spark.sql.shuffle.partitions", "32"):
        joined = join_lookup(skewed_df, lookup, "key", max_broadcast_rows=0)
        partition_sizes = Counter(
            pid for (pid,) in joined.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 5_000


def test_salting_preserves_column_pruning(shuffling, capsys):
    df = materialize(make_df(shuffling, "key INT, html STRING", [(1, "<p>")]))
    lookup = make_df(shuffling, "key INT, name STRING", [(1, "a")])
    join_lookup(df, lookup, "key", max_broadcast_rows=0).drop("html").explain(
        "formatted"
    )
    assert "html" not in capsys.readouterr().out
