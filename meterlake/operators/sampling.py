"""Deterministic sampling based on a seed and row values, independent of partitioning and order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from meterlake.functions import quoted
from meterlake.operators.joins import join_groups


def sample_per_stratum(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement, keeping smaller strata in full.

    Adds stratum_rows and a weight that scales the sample to the population. Each row gets an
    exponentially distributed sort key and the smallest are selected, so all rows are equally
    likely, including each duplicate. Spark applies the top-k limit per task before the shuffle.
    """
    columns = [quoted(name) for name in df.columns]
    copies = col("_copies")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    record_hash = xxhash64(lit(seed), *columns, *map(isnull, columns))
    records = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_id", record_hash)
    )

    # Only a record's `sample_size` smallest keys can be selected. Generate them as order
    # statistics: with n duplicates remaining, the gap to the next key is Exp(n).
    candidates = records.withColumn(
        "_place", explode(sequence(lit(1), least(copies, lit(sample_size))))
    )
    sort_key = aggregate(
        sequence(lit(1), "_place"),
        lit(0.0),
        lambda acc, i: acc + _hash_to_exponential(col("_id"), i) / (copies - i + 1),
    )
    stratum_window = Window.partitionBy(stratum_col).orderBy("_finish", "_id", "_place")
    sampled = (
        candidates.withColumn("_finish", sort_key)
        .withColumn("_rank", row_number().over(stratum_window))
        .filter(col("_rank") <= sample_size)
        .select(*columns)
    )
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return join_groups(sampled, stratum_sizes, [stratum_col]).withColumn(
        "weight", weight
    )


def _hash_to_exponential(*cols: Column) -> Column:
    """Derive a deterministic standard exponential variate from the hash of `cols`."""
    uniform = (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52
    return -log(uniform)
