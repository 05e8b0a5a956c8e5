"""Skew-aware joins to a lookup table with unique keys, where one key may match a third of the rows.

A small lookup table is broadcast. A large one requires a shuffle, so every key with more rows than
an average partition is salted: its rows are spread across salt buckets, and its lookup row is
replicated for each bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from meterlake.llm.frames import compact_partitions, unique_column_name
from meterlake.operators.joins import MAX_BROADCAST_ROWS
from meterlake.scratch import materialize


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a materialized lookup table with an inner, left, semi or anti join.

    The lookup size affects only the join strategy, not the result. The default `max_broadcast_rows`
    assumes rows of a few numeric columns. For rows of arbitrary width, pass 0 to let Spark decide
    whether to broadcast based on size in bytes.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    key_hash, n_salts, salt = (
        unique_column_name(df, name) for name in ("digest", "parts", "salt")
    )
    skewed_keys = broadcast(_find_skewed_keys(df, key).toDF(key_hash, n_salts))

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.join(skewed_keys, xxhash64(key) == col(key_hash), "left")
        return joined.withColumn(n_salts, coalesce(n_salts, lit(1))).drop(key_hash)

    # Salt by partition id: unlike a row hash it spreads out duplicate rows, and unlike a random
    # number it is stable across task retries.
    salted = with_salt_count(df).withColumn(salt, spark_partition_id() % col(n_salts))
    replicated = with_salt_count(lookup).withColumn(
        salt, explode(sequence(lit(0), col(n_salts) - 1))
    )
    return (
        salted.drop(n_salts).join(replicated.drop(n_salts), [key, salt], how).drop(salt)
    )


def _find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize each skewed key's hash and salt count (at most one row per shuffle partition)."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = ceil(count("*") / max(df.count() / n_partitions, 1)).cast("int")
    salt_counts = df.groupBy(xxhash64(key).alias("digest")).agg(n_salts.alias("parts"))
    return materialize(compact_partitions(salt_counts.filter("parts > 1")))
