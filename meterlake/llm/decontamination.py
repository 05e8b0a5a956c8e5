"""Finding benchmark items inside documents, so that a model is not trained on its own test.

1. Each item is fingerprinted in windows of the size nearest below its length, and of half that, of
   which an edit leaves one whole. Documents are fingerprinted at every word, in all those sizes.
2. A multi-index over the items' fingerprints yields every pair within the Hamming radius.
3. The item is laid over the document at that place, and the weight of its word shingles that the
   document has there decides.

A verbatim item always has distance 0 and is always found. An edited one is found if any of its
windows stays within the radius, which is likely but not certain. Everything is built-in functions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from meterlake.llm.expressions import indices, let, text_or_empty
from meterlake.llm.frames import document_key, compact_partitions, unique_column_name
from meterlake.llm.lookups import join_lookup
from meterlake.llm.window_simhash import (
    largest_window_size,
    compute_window_fingerprints,
    with_block_keys,
    with_neighbour_keys,
)
from meterlake.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from meterlake.scratch import materialize, materialized

_MIN_HALF_WORDS = 9


@dataclass(frozen=True)
class DecontaminationSettings:
    """A leak has `min_similarity` of the weight of an item's shingles of `shingle_words` words.

    `radius` is the largest Hamming distance of a candidate. An index of more than about
    `max_index_rows` is broadcast in parts: the documents' windows are a hundred times their own
    size and must not be shuffled. An item of 40 words takes about 500 rows, and with a radius below
    4 about 30. So that not every part costs a pass over the corpus, the documents that cannot reach
    `min_similarity` with any item are then set aside first, which takes 8 rows for such an item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    max_index_rows: int = 2_000_000


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `contaminated` and `leaks`: the similarity, item_id and first word of each item found.

    `items` has an item_id and a text. Words are runs of letters and digits, whatever their case,
    and count from 0. The most similar item comes first, each at its best and then earliest place.

    An item shorter than a shingle must occur whole, and one without words matches nothing. Items
    with the same words are all listed, a repeated item once. Null and empty documents are clean.
    Ids may be null or repeated: each text is judged for itself.

    Repeated rows each get their result, other columns pass through, and no rows give no rows.
    """
    key = unique_column_name(docs, "key")
    found = unique_column_name(docs, "found")
    leaks = _find_contamination(docs, items, settings, id_column, text)
    listed = sort_array(
        collect_list(struct("similarity", "item_id", "first_word")), False
    )
    per_document = leaks.groupBy(col("key").alias(key)).agg(listed.alias(found))
    marked = docs.withColumn(key, document_key(id_column, text)).join(
        per_document, key, "left"
    )
    results = {
        "contaminated": col(found).isNotNull(),
        "leaks": coalesce(found, array()),
    }
    return marked.withColumns(results).drop(key, found)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows that mark_contaminated finds clean, unchanged."""
    key = unique_column_name(docs, "key")
    leaked = _find_contamination(docs, items, settings, id_column, text).select(
        col("key").alias(key)
    )
    keyed = docs.withColumn(key, document_key(id_column, text))
    return keyed.join(broadcast_if_small(leaked), key, "left_anti").drop(key)


def _find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings,
    id_column: str,
    text: str,
) -> DataFrame:
    """A written table of each document `key` and item_id, with similarity and first_word."""
    texts = docs.select(
        document_key(id_column, text).alias("key"), col(text).alias("text")
    )
    worded = items.select("item_id", _tokenize("text")).filter(F.size("words") > 0)
    hashed = worded.withColumn("item", xxhash64("words")).distinct()
    with materialized(compact_partitions(hashed)) as named:
        distinct = named.select("item", "words").distinct()
        weights = materialize(
            compact_partitions(
                _compute_shingle_weights(distinct, settings.shingle_words)
            )
        )
        sizes = _get_window_sizes(distinct)
        with materialized(
            compact_partitions(_build_index(distinct, sizes, settings.radius))
        ) as index:
            parts = _split_by_hash(
                index, xxhash64("item", "offset"), settings.max_index_rows
            )
            if len(parts) > 1:
                texts = _prefilter_texts(texts, weights, settings)
            candidates = _find_candidates(texts, parts, sizes, settings.radius)
        scored = _compute_similarities(
            texts, candidates, weights, settings.shingle_words
        )
        best = F.max(struct("similarity", (-col("first_word")).alias("earliness")))
        verified = scored.filter(col("similarity") >= settings.min_similarity)
        leaks = verified.groupBy("key", "item").agg(best.alias("best"))
        first_word = (-col("best.earliness")).alias("first_word")
        leaks = leaks.join(broadcast_if_small(named.select("item", "item_id")), "item")
        leaks = leaks.select("key", "item_id", "best.similarity", first_word)
        return materialize(compact_partitions(leaks))


def _get_window_sizes(items: DataFrame) -> list[int]:
    used = (
        items.select(explode(array(*_item_window_sizes(F.size("words")))))
        .distinct()
        .collect()
    )
    return sorted(size for (size,) in used) or [1]


def _build_index(items: DataFrame, sizes: list[int], radius: int) -> DataFrame:
    """By `block_key`, each `item` and its `length`, with a `wanted` fingerprint and its offset."""
    # Documents are tried at every word, so an item's windows need only overlap, not be all there.
    (whole, half), size, start = (
        _item_window_sizes(col("n_words")),
        col("size"),
        col("start"),
    )
    spacing = ceil(size / when(size == whole, 8).otherwise(2))
    own = compute_window_fingerprints(
        items.withColumnRenamed("item", "key"), sizes
    ).filter(
        size.isin(whole, half)
        & ((start % spacing == 0) | (start + size == col("n_words")))
    )
    return with_neighbour_keys(own, radius).select(
        "block_key",
        col("key").alias("item"),
        col("n_words").alias("length"),
        col("start").alias("offset"),
        col("fingerprint").alias("wanted"),
    )


def _find_candidates(
    texts: DataFrame, index_parts: list[DataFrame], sizes: list[int], radius: int
) -> DataFrame:
    """Each document `key`, `item` with its `length`, and word `origin` where the item may begin."""
    probes = with_block_keys(
        compute_window_fingerprints(texts.select("key", _tokenize("text")), sizes)
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("wanted")))
    origin = (col("start") - col("offset")).alias("origin")

    def search(part: DataFrame) -> DataFrame:
        near = probes.join(broadcast(part), "block_key").filter(distance <= radius)
        return materialize(
            compact_partitions(near.select("key", "item", "length", origin).distinct())
        )

    return reduce(DataFrame.union, map(search, index_parts))


def _split_by_hash(written: DataFrame, draw: Column, max_rows: int) -> list[DataFrame]:
    """Deal a table by a hash into as few parts as give each at most about `max_rows`."""
    count = max(1, math.ceil(written.count() / max_rows))
    return [written.filter(pmod(draw, lit(count)) == part) for part in range(count)]


def _prefilter_texts(
    texts: DataFrame, weights: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """A written table of the texts that have one of the heaviest shingles of some item.

    So many are taken that an item's other shingles weigh too little for a leak. None is lost.
    """
    lightest_first = Window.partitionBy("item").orderBy("weight", "mark", "shingle")
    reach = F.sum("weight").over(lightest_first) / col("item_weight")
    words = split("shingle", " ")
    marked = weights.withColumns({"mark": xxhash64(words), "width": F.size(words)})
    heaviest = marked.withColumn("reach", reach).filter(
        col("reach") >= settings.min_similarity
    )
    with materialized(
        compact_partitions(heaviest.select("mark", "width").distinct())
    ) as marks:
        widths = [row.width for row in marks.select("width").distinct().collect()] or [
            1
        ]
        places = texts.select("key", _tokenize("text")).select(
            "key", "words", posexplode_outer("words").alias("start", "word")
        )
        runs = (xxhash64(F.slice("words", col("start") + 1, width)) for width in widths)
        probes = places.select("key", explode(array(*runs)).alias("mark"))
        found = (
            probes.join(broadcast(part), "mark").select("key").distinct()
            for part in _split_by_hash(marks, col("mark"), settings.max_index_rows)
        )
        keys = reduce(
            DataFrame.union, (materialize(compact_partitions(some)) for some in found)
        )
    return materialize(join_lookup(texts, keys, "key", "left_semi"))


def _item_window_sizes(n_words: Column) -> tuple[Column, Column]:
    half = greatest((n_words - 1) / 2, least(n_words, lit(_MIN_HALF_WORDS)))
    return largest_window_size(n_words), largest_window_size(half)


def _compute_similarities(
    texts: DataFrame, candidates: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """The exact weighted share of each candidate item's shingles, and where the first one lies."""
    places = candidates.groupBy("key").agg(
        collect_set(struct("item", "length", "origin")).alias("places")
    )
    if candidates.count() <= MAX_BROADCAST_ROWS:
        places = broadcast(places)
    worded = texts.join(places, "key").select("key", "places", _tokenize("text"))
    # The margin leaves room for words that were inserted into the item.
    margin = floor(col("length") / 4).cast("int")
    first = greatest(col("origin") - margin, lit(0))
    passage = F.slice(
        "words", first + 1, col("origin") + col("length") + margin - first
    )
    passages = worded.select("key", "words", inline("places"))
    # Repeated rows give the same passages, whose weights must count once.
    passages = passages.withColumns({"words": passage, "first": first}).distinct()
    passages = materialize(compact_partitions(passages))
    shingles = let(
        _build_shingles(least("length", lit(shingle_words))), _first_occurrences
    )
    present = passages.select("key", "item", "origin", "first", inline(shingles))
    shared = present.join(broadcast_if_small(weights), ["item", "shingle"])
    return shared.groupBy("key", "item", "origin").agg(
        (F.sum("weight") / F.max("item_weight")).alias("similarity"),
        F.min(col("first") + col("offset")).alias("first_word"),
    )


def _first_occurrences(shingles: Column) -> Column:
    """Each distinct `shingle` of an array, with the `offset` where it first occurs."""

    def firsts(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda s, i: ~s.shingle.eqNullSafe(get(ordered, i - 1).shingle)
        )

    placed = transform(
        shingles, lambda one, i: struct(one.alias("shingle"), i.alias("offset"))
    )
    return let(sort_array(placed), firsts)


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Count times rarity among the items, so that wording which many items share proves little.

    Weights are whole numbers, whose sums do not depend on the order of adding.
    """
    width = least(F.size("words"), lit(shingle_words))
    shingles = items.select("item", explode(_build_shingles(width)).alias("shingle"))
    counts = shingles.groupBy("item", "shingle").count()
    spread = counts.groupBy("shingle").agg(F.count("*").alias("holders"))
    rarity = F.round(1000 * log1p(items.count() / col("holders"))).cast("long")
    weights = counts.join(spread, "shingle").select(
        "item", "shingle", (col("count") * rarity).alias("weight")
    )
    return weights.join(
        weights.groupBy("item").agg(F.sum("weight").alias("item_weight")), "item"
    )


def _tokenize(text: str) -> Column:
    """Upper case also unites the spellings that lower case keeps apart, such as ß and SS."""
    pattern = lit(r"[\p{L}\p{N}\p{M}]+")
    return regexp_extract_all(upper(text_or_empty(text)), pattern, 0).alias("words")


def _build_shingles(width: Column) -> Column:
    starts = indices(F.size("words") - width + 1)
    return transform(starts, lambda i: array_join(F.slice("words", i + 1, width), " "))
