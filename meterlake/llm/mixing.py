"""Mix sources according to target weights, with exact token budgets.

Each source gets a token budget. It is repeated for as many full epochs as fit, and the remainder is
sampled from its documents in hash order. That needs each document's offset in the order, computed
as a distributed prefix sum: the hash keys are split into ranges, range totals are accumulated per
source, and each range is sorted independently. This spreads any source over thousands of tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.expressions import truncate_words, word_count
from meterlake.llm.frames import document_key, compact_partitions, unique_column_name
from meterlake.scratch import materialize, materialized


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `total_tokens` is the size of the mix and defaults to the size of the input. No source is read
    more than `max_epochs` times. `seed` determines the sampling order. Each source is sorted in
    2 ** `range_bits` hash ranges, which does not affect the result.
    """

    total_tokens: int | None = None
    max_epochs: int = 3
    seed: int = 0
    range_bits: int = 12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Column,
    source: str = "source",
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Allocate tokens to rows, adding `size`, `source_size`, `target`, `offset` and `taken`.

    `weights` has two columns, a source and its weight; `key` identifies a row. The total is split
    by weight, and any tokens a source cannot supply within `max_epochs` are redistributed to the
    others. `taken` sums to each source's rounded `target`, so one document per source may be
    partially included.

    Null is treated as a regular source, and a null or negative size counts as 0. A source without a
    finite positive weight contributes nothing; if it has several, the largest is used. Duplicate
    rows are separate documents, adjacent in the sampling order. Other columns pass through, and
    empty input gives empty output.
    """
    range_col = unique_column_name(docs, "place")
    alloc_col = unique_column_name(docs, "share")
    tokens_col = unique_column_name(docs, "tokens")
    hash_col = unique_column_name(docs, "draw")
    keyed = docs.withColumn(tokens_col, greatest(size.cast("long"), lit(0)))
    keyed = keyed.withColumn(hash_col, xxhash64(lit(settings.seed), key))
    key_range = shiftright(hash_col, 64 - settings.range_bits)
    keyed = keyed.withColumn(
        range_col, struct(_null_safe_key(source), key_range.alias("range"))
    )

    totals = keyed.groupBy(col(range_col).alias("place")).agg(
        F.sum(tokens_col).alias("tokens")
    )
    with materialized(compact_partitions(totals)) as ranges:
        allocations = _compute_range_allocations(ranges, weights, settings)

    # Match the stored type exactly so the join needs no cast and the window reuses its shuffle.
    keyed = keyed.withColumn(
        range_col, col(range_col).cast(allocations.schema["place"].dataType)
    )
    window = Window.partitionBy(range_col).orderBy(hash_col, tokens_col)
    offset = col(alloc_col)["range_offset"] + _exclusive_cumsum(tokens_col, window)
    joined = keyed.join(allocations.toDF(range_col, alloc_col), range_col).withColumn(
        "offset", offset
    )
    source_size = col(alloc_col)["source_size"]
    target = col(alloc_col)["target"]
    budget = F.round(target).cast("long")
    epoch_size = greatest(source_size, lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    remainder = least(
        greatest(budget % epoch_size - col("offset"), lit(0)), col(tokens_col)
    )
    output_columns = {
        "size": col(tokens_col),
        "source_size": source_size,
        "target": target,
        "taken": full_epochs * col(tokens_col) + remainder,
    }
    return joined.withColumns(output_columns).drop(
        range_col, alloc_col, tokens_col, hash_col
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mixed corpus, with one row per document and `epoch`, and its `n_words`.

    Budgets are counted in words. The one copy per source that crosses the budget is truncated to
    fit. Documents without words, including null texts, are dropped. See plan_mix for other edge
    cases.
    """
    packed = docs.select(
        struct("*").alias("document"),
        col(source).alias("source"),
        word_count(text).alias("size"),
        document_key(id_column, text).alias("key"),
    )
    size, taken = col("size"), col("taken")
    plan = plan_mix(packed, weights, size, col("key"), settings=settings).filter(
        taken > 0
    )
    copies = plan.select(
        "document",
        "size",
        "taken",
        posexplode(sequence(lit(0), taken - 1, size)).alias("epoch", "before"),
    )
    n_words = least(size, taken - col("before"))
    copy = struct("epoch", n_words.alias("n_words"), (n_words < size).alias("is_cut"))
    copy_col = unique_column_name(docs, "copy")
    copies = copies.select("document.*", copy.alias(copy_col))
    copy = col(copy_col)
    output_text = when(copy["is_cut"], truncate_words(text, copy["n_words"])).otherwise(
        col(text)
    )
    output_columns = {
        text: output_text,
        "epoch": copy["epoch"],
        "n_words": copy["n_words"],
    }
    return copies.withColumns(output_columns).drop(copy_col)


def assign_round_robin_weights(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    source: str = "source",
) -> DataFrame:
    """Assign weights round-robin to the distinct sources, sorted by code point with null last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select(col(source).alias("source")).distinct()
    return sources.withColumn("weight", lit(list(weights))[rank % len(weights)])


def _compute_range_allocations(
    ranges: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Materialize each range's offset within its source, with that source's size and target."""
    weight = col("weight").cast("double")
    valid_weights = weights.toDF("source", "weight").filter(
        (weight > 0) & (weight < float("inf"))
    )
    valid_weights = valid_weights.groupBy(_null_safe_key("source")).agg(
        F.max(weight).alias("weight")
    )
    ranges = ranges.withColumn("source", col("place.source"))
    sizes = ranges.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    with materialized(
        sizes.join(valid_weights, "source", "left").fillna(0.0, ["weight"])
    ) as sources:
        capacity = col("source_size") * settings.max_epochs
        tokens_per_weight = _solve_tokens_per_weight(
            sources, capacity, settings.total_tokens
        )
        source_window = Window.partitionBy("source").orderBy("place.range")
        allocation = struct(
            "source_size",
            least(capacity, weight * tokens_per_weight).alias("target"),
            _exclusive_cumsum("tokens", source_window).alias("range_offset"),
        )
        allocations = ranges.join(sources, "source").select(
            "place", allocation.alias("share")
        )
        return materialize(compact_partitions(allocations))


def _solve_tokens_per_weight(
    sources: DataFrame, capacity: Column, total: int | None
) -> float:
    """Solve for the tokens per unit of weight by water-filling.

    The value increases until the total is met or every source is at capacity.
    """
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * tokens_per_weight
        input_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return tokens_per_weight
        candidate = (
            (input_tokens if total is None else total) - capped_tokens
        ) / uncapped_weight
        if candidate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = candidate


def _null_safe_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source).alias("name")).alias("source")


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
