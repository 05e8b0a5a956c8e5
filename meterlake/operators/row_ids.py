"""Deterministic row ids that are stable across task retries and require no sort of the rows.

A row is identified by its source Parquet file and row index. Each day has a reserved id range, and
each of the day's files is allocated a block of that range in file path order. Only the blocks are
numbered, one row per file; a row's id is its block offset plus its row index. Ids are therefore
independent of how Spark splits the files, and loads of different days can never collide.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    lit,
    raise_error,
    struct,
    unix_date,
    when,
    xxhash64,
)

from meterlake.functions import quoted

ORIGIN_FILE = "origin_file"
ORIGIN_ROW = "origin_row"

# An id is the days since the Unix epoch followed by 13 digits, which fits until the year 4495.
IDS_PER_DAY = 10**13

# Broadcast the block table up to this size (about two million files) to avoid shuffling the rows.
# Larger block tables use a shuffle join.
MAX_BROADCAST_BYTES = 48 * 1024 * 1024
_BLOCK_BYTES = 24
_BLOCK_KEY = "origin_key"


def with_origin(df: DataFrame) -> DataFrame:
    """Add each row's source file and row index if not already present. Call before any join."""
    if has_origin(df):
        return df
    return df.withColumns(
        {
            ORIGIN_FILE: col("_metadata.file_path"),
            ORIGIN_ROW: col("_metadata.row_index"),
        }
    )


def without_origin(rows: DataFrame) -> DataFrame:
    return rows.drop(ORIGIN_FILE, ORIGIN_ROW)


def has_origin(rows: DataFrame) -> bool:
    return ORIGIN_FILE in rows.columns


def plan_id_blocks(
    rows: DataFrame, day: str, highest_ids: DataFrame | None = None
) -> DataFrame:
    """Allocate id blocks like number_files, scanning `rows` to find the files and row ranges."""
    files = rows.groupBy(day, ORIGIN_FILE).agg(
        F.min(ORIGIN_ROW).alias("first_row"),
        (F.max(ORIGIN_ROW) - F.min(ORIGIN_ROW) + 1).alias("row_count"),
    )
    id_offset = (col("id_offset") - col("first_row")).alias("id_offset")
    return number_files(files, day, highest_ids).select(day, ORIGIN_FILE, id_offset)


def number_files(
    files: DataFrame, day: str, highest_ids: DataFrame | None = None
) -> DataFrame:
    """Add the id_offset that maps a row index to an id, given each file's day and row_count.

    `highest_ids` holds the highest_id already assigned for each day, if any.
    """
    next_id = unix_date(day).cast("long") * IDS_PER_DAY
    if highest_ids is not None:
        files = files.join(highest_ids, day, "left")
        next_id = greatest(col("highest_id") + 1, next_id)
    day_window = Window.partitionBy(day).orderBy(ORIGIN_FILE)
    id_offset = next_id + F.sum("row_count").over(day_window) - col("row_count")
    return files.withColumn("id_offset", id_offset).drop("highest_id")


def assign_ids(rows: DataFrame, blocks: DataFrame, day: str, name: str) -> DataFrame:
    """Replace the origin columns with a row id. `blocks` is read twice, so materialize it first.

    The join key is a 64-bit hash of day and file, falling back to both columns on a hash collision.
    If `blocks` has a row_count, an out-of-range row index or an unknown file fails the job.
    """
    join_key = xxhash64(day, ORIGIN_FILE)
    num_blocks, num_hashes = blocks.agg(count("*"), count_distinct(join_key)).first()
    join_key = join_key if num_hashes == num_blocks else struct(day, ORIGIN_FILE)
    row_id = col("id_offset") + col(ORIGIN_ROW)
    block_cols = [join_key.alias(_BLOCK_KEY), "id_offset"]
    if "row_count" in blocks.columns:
        block_cols.append(col("row_count").alias("origin_rows"))
        file_changed_error = raise_error(
            concat(ORIGIN_FILE, lit(" changed after it was counted"))
        )
        row_id = when(col(ORIGIN_ROW) < col("origin_rows"), row_id).otherwise(
            file_changed_error
        )
    blocks = blocks.select(*block_cols)
    if num_hashes == num_blocks and num_blocks * _BLOCK_BYTES <= MAX_BROADCAST_BYTES:
        blocks = broadcast(blocks)
    data_cols = map(quoted, without_origin(rows).columns)
    joined = rows.withColumn(_BLOCK_KEY, join_key).join(blocks, _BLOCK_KEY, "left")
    return joined.select(*data_cols, row_id.alias(name))
