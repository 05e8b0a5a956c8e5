"""SimHash fingerprints of sliding word windows, and a Hamming distance index over them.

A window's features are its first word and its word bigrams; with unigrams, frequent words would
make unrelated windows look similar. Each fingerprint bit is the majority vote of that bit across
the feature hashes. The 64 vote counters are stored as bit planes (plane k holds bit k of every
counter), so adding a feature updates all of them in a few bitwise operations, and longer windows
reuse the counts of shorter ones. Everything runs in one generated loop over the word positions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    shiftleft,
    transform,
    xxhash64,
)

# Sizes are odd to avoid tied votes. Texts longer than the largest size span multiple windows.
WINDOW_SIZES = (1, 3, 5, 7, 9, 13, 17, 23, 31, 39, 47, 55, 63)

_BLOCKS = 4
_BLOCK_BITS = 16


def largest_window_size(n_words: Column) -> Column:
    """Return the largest window size not exceeding `n_words`, which must be at least 1."""
    return array_max(F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= n_words))


def compute_window_fingerprints(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the `start`, `size` and `fingerprint` of every window in each (`key`, `words`) row.

    `sizes` must be an ascending subset of WINDOW_SIZES. Rows also include the text's `n_words`.
    """
    bigram_hashes = transform(
        "words", lambda word, i: xxhash64(get("words", i - 1), word)
    )
    # Use posexplode_outer: with posexplode, Spark infers a filter that tokenizes the text again.
    positions = texts.select("key", "words", bigram_hashes.alias("pairs")).select(
        "key", "pairs", posexplode_outer("words").alias("start", "word")
    )
    positions = positions.withColumn("start", coalesce("start", lit(0)))
    planes: list[str] = []
    prev_size = 0
    for size in (size for size in WINDOW_SIZES if size <= sizes[-1]):
        votes = [_feature(offset) for offset in range(prev_size, size)]
        sums = _add_votes([col(plane) for plane in planes], votes, size.bit_length())
        planes, prev_size = [f"plane_{size}_{bit}" for bit in range(len(sums))], size
        positions = positions.withColumns(dict(zip(planes, sums)))
        positions = positions.withColumn(
            f"majority_{size}", _at_least(planes, size // 2 + 1)
        )
    windows = positions.select(
        "key",
        "start",
        F.size("pairs").alias("n_words"),
        posexplode(array(*(f"majority_{size}" for size in sizes))).alias(
            "rank", "fingerprint"
        ),
    )
    sized_windows = windows.withColumn("size", lit(list(sizes))[col("rank")]).drop(
        "rank"
    )
    return sized_windows.filter(col("start") + col("size") <= col("n_words"))


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode fingerprints into 16-bit blocks; `block_key` packs size, block index and bits."""
    blocks = windows.withColumn("block", explode(lit(list(range(_BLOCKS)))))
    shifted = call_function("shiftright", "fingerprint", col("block") * _BLOCK_BITS)
    key_prefix = shiftleft(col("size") * _BLOCKS + col("block"), _BLOCK_BITS)
    key = shifted.bitwiseAND(2**_BLOCK_BITS - 1).bitwiseOR(key_prefix)
    return blocks.withColumn("block_key", key).drop("block")


def with_neighbour_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Build index rows that share a `block_key` with every fingerprint within the Hamming radius.

    By the pigeonhole principle, one of the four blocks has at most a quarter of the differing bits.
    Each block is therefore indexed under every value within Hamming distance `radius // 4` of it.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    entries = with_block_keys(windows).withColumn("flip", explode(lit(flip_masks)))
    neighbour_key = col("block_key").bitwiseXOR(col("flip"))
    return entries.withColumn("block_key", neighbour_key).drop("flip")


def _feature(offset: int) -> Column:
    if offset == 0:
        return xxhash64("word")
    return coalesce(get("pairs", col("start") + offset), lit(0).cast("long"))


def _add_votes(
    planes: list[Column], votes: list[Column], bit_width: int
) -> list[Column]:
    """Add one-bit votes to counters stored as bit planes, using full and half adders."""
    sums = []
    for bit in range(bit_width):
        terms = [*planes[bit : bit + 1], *votes]
        votes = []
        while len(terms) > 2:
            a, b, c, *terms = terms
            terms.append(a.bitwiseXOR(b).bitwiseXOR(c))
            votes.append(a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c)))
        if len(terms) == 2:
            votes.append(terms[0].bitwiseAND(terms[1]))
            terms = [terms[0].bitwiseXOR(terms[1])]
        sums.append(terms[0])
    return sums


def _at_least(planes: list[str], threshold: int) -> Column:
    """Return a bitmask of counters >= `threshold`, comparing from its lowest set bit upwards."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask = col(planes[lowest_set_bit])
    for bit in range(lowest_set_bit + 1, len(planes)):
        plane = col(planes[bit])
        mask = plane.bitwiseAND(mask) if threshold >> bit & 1 else plane.bitwiseOR(mask)
    return mask
