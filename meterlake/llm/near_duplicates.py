"""Group exact and near-duplicate documents by their SimHash fingerprints.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, so the search cost does not depend on how many exact duplicates a text has.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterlake.llm.components import find_connected_components
from meterlake.llm.frames import document_key, compact_partitions, unique_column_name
from meterlake.llm.lookups import join_lookup
from meterlake.llm.pivot_search import link_fingerprints
from meterlake.llm.words import map_texts
from meterlake.operators.joins import MAX_BROADCAST_ROWS
from meterlake.scratch import materialize, materialized

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are built from shingles of `shingle_words` words and match when their Hamming
    distance is at most `radius`. The other settings tune the search and its joins, and do not
    affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    n_pivots: int = 32
    max_cell_size: int = 1024
    max_broadcast_rows: int = MAX_BROADCAST_ROWS


def simhash(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text shorter than `shingle_words` forms one shingle, and one without words returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its group.

    Null and empty texts share fingerprint 0, so they are grouped together. Rows with a null id are
    matched normally, and a group with only null ids has a null component_id. Other columns are not
    read, duplicate rows share a group, and empty input gives empty output.
    """
    members = _assign_groups(docs, settings, id_column, text)
    return members.select(col("key.id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, keeping the smallest id (nulls last).

    Ties on id are broken by the text hash. Identical rows are reduced to one.
    """
    key_col = unique_column_name(docs, "key")
    grouped = _assign_groups(docs, settings, id_column, text).filter(
        col("root").isNotNull()
    )
    key_counts = grouped.groupBy("key", "root", "component_id").count()
    with materialized(compact_partitions(key_counts)) as members:
        candidates = members.filter(col("key.id").eqNullSafe(col("component_id")))
        best_per_group = candidates.groupBy("root").agg(
            F.min(struct("key", "count")).alias("best")
        )
        canonical_keys = best_per_group.select("best.*")
        drop_keys = members.join(canonical_keys.filter("count = 1"), "key", "left_anti")
        drop_keys, tied_keys = (
            materialize(compact_partitions(keys.select(col("key").alias(key_col))))
            for keys in (drop_keys, canonical_keys.filter("count > 1"))
        )
    keyed = docs.withColumn(key_col, document_key(id_column, text))
    deduplicated = join_lookup(
        keyed, drop_keys, key_col, "left_anti", settings.max_broadcast_rows
    )
    if not tied_keys.isEmpty():
        ties = join_lookup(
            keyed, tied_keys, key_col, "left_semi", settings.max_broadcast_rows
        )
        row = struct("*")
        resolved_ties = ties.groupBy(key_col).agg(
            min_by(row, xxhash64(to_json(row))).alias("row")
        )
        deduplicated = deduplicated.union(resolved_ties.select("row.*"))
    return deduplicated.drop(key_col)


def _assign_groups(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text: str
) -> DataFrame:
    """Return each row's key, fingerprint, component_id and group `root` (null for singletons)."""
    fingerprint = map_texts(
        partial(simhash, shingle_words=settings.shingle_words), "bigint", text
    )
    doc_fingerprints = materialize(
        docs.select(
            document_key(id_column, text).alias("key"), fingerprint.alias("fingerprint")
        )
    )
    fingerprint_counts = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("key.id").alias("first_id"), count("*").alias("copies")
    )
    with materialized(compact_partitions(fingerprint_counts)) as distinct_fingerprints:
        labels = _label_groups(distinct_fingerprints, settings)
    labelled = join_lookup(
        doc_fingerprints, labels, "fingerprint", "left", settings.max_broadcast_rows
    )
    return labelled.withColumn("component_id", coalesce("component_id", "key.id"))


def _label_groups(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Materialize the root and component_id of each fingerprint with exact or near duplicates."""
    search_args = (settings.radius, settings.n_pivots, settings.max_cell_size)
    edges = link_fingerprints(fingerprints.select("fingerprint"), *search_args)
    components = find_connected_components(edges, settings.max_broadcast_rows)
    roots = components.union(components.select("parent", "parent").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = fingerprints.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    with_roots = duplicates.withColumn("root", coalesce("root", "fingerprint"))
    with materialized(compact_partitions(with_roots)) as nodes:
        component_ids = nodes.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        with materialized(compact_partitions(component_ids)) as groups:
            labels = join_lookup(
                nodes, groups, "root", "inner", settings.max_broadcast_rows
            )
            return materialize(
                compact_partitions(labels.select("fingerprint", "root", "component_id"))
            )
