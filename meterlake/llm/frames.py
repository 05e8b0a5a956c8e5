"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_expr)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with duplicate or null ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small intermediate DataFrame, if needed, to write one file per core.

    The shuffle partition count is tuned for full texts and is far too high for their keys alone.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_overpartitioned = int(spark.conf.get("spark.sql.shuffle.partitions")) > 4 * cores
    return df.repartition(cores) if is_overpartitioned else df


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows for model fitting, based on the hash of `key`.

    Rows are prefiltered so that the final sort sees about 2 * `max_rows` rows at any input size.
    """
    bucket = pmod(xxhash64(key), lit(max(df.count(), 1)))
    return (
        df.filter(bucket < 2 * max_rows).distinct().orderBy(bucket, key).limit(max_rows)
    )
