"""Deduplicate redelivered records. They have no id, so they are compared on all values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    shiftleft,
    unix_date,
)

from meterlake.functions import quoted
from meterlake.operators.joins import broadcast_if_small, join_groups
from meterlake.operators.task_sizes import repartition_by_row_count
from meterlake.scratch import materialize

# A record with about FREQUENT_COPIES duplicates is a hot key, and is expected to appear
# _MIN_SAMPLED_DUPLICATES times in the sample used to detect it.
FREQUENT_COPIES = 20_000
_MIN_SAMPLED_DUPLICATES = 20


def deduplicate_deliveries(rows: DataFrame, day_col: str, file_col: str) -> DataFrame:
    """Return one row per record, with its first delivery's day and file and its `copies` count.

    All other columns form the deduplication key; null equals null and NaN equals NaN. Records are
    repartitioned into bounded-size partitions before comparison. Only hot keys are pre-aggregated
    map-side, so they are shuffled once per task. Files are numbered in order because taking the
    minimum avoids a sort-based aggregate only when the value is numeric.
    """
    day_offset = shiftleft(coalesce(unix_date(day_col), lit(-(2**31))).cast("long"), 32)
    delivery_id = day_offset + row_number().over(
        Window.partitionBy(day_col).orderBy(file_col)
    )
    numbered_files = (
        rows.select(day_col, file_col).distinct().withColumn("_delivery", delivery_id)
    )
    files = broadcast_if_small(materialize(numbered_files))
    deduplicated = _aggregate_by_record(
        join_groups(rows, files, [day_col, file_col]),
        rows.drop(day_col, file_col),
        F.min("_delivery").alias("_delivery"),
        count("*").alias("copies"),
    )
    return deduplicated.join(files, "_delivery").select(
        *map(quoted, rows.columns), "copies"
    )


def aggregate_by_high_cardinality_key(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by a high-cardinality column, with a bounded number of keys per task.

    A plain groupBy first builds a hash table of every key in each scan task. That partial
    aggregation saves nothing when keys rarely repeat.
    """
    return _aggregate_by_record(rows, rows.select(quoted(key)), *aggregates)


def _aggregate_by_record(
    rows: DataFrame, records: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate `rows` by the columns of `records`, its projection onto the grouping columns."""
    hashed = rows.withColumn("_hash", _record_hash(records))
    hot_hashes = _sample_hot_hashes(records)

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("_hash", *map(quoted, records.columns))
            .agg(*aggregates)
            .drop("_hash")
        )

    unskewed = repartition_by_row_count(
        hashed.join(hot_hashes, "_hash", "left_anti"), records.count(), "_hash"
    )
    return aggregate(unskewed).union(
        aggregate(hashed.join(hot_hashes, "_hash", "left_semi"))
    )


def _record_hash(records: DataFrame) -> Column:
    """Return a hash shared by duplicate records. Skips map columns, which Spark cannot hash."""
    return F.hash(
        lit(0), *(quoted(name) for name, dtype in records.dtypes if "map<" not in dtype)
    )


def _sample_hot_hashes(records: DataFrame) -> DataFrame:
    """Find hot-key hashes by sampling. They only affect where a record is aggregated."""
    sample = records.sample(_MIN_SAMPLED_DUPLICATES / FREQUENT_COPIES, seed=0)
    hash_counts = sample.groupBy(_record_hash(records).alias("_hash")).count()
    hot_hashes = hash_counts.filter(col("count") >= _MIN_SAMPLED_DUPLICATES).select(
        "_hash"
    )
    return broadcast_if_small(materialize(hot_hashes))
