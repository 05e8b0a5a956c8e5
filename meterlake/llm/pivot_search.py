"""Link all 64-bit fingerprints within a Hamming radius, using pivot distance tables.

Each fingerprint gets a row of distances to fixed reference fingerprints, the pivots. By the
triangle inequality, the largest difference between two rows is a lower bound on the distance
between their fingerprints. Pairs whose bound exceeds the radius are pruned, and the remaining
candidates are verified.

A single table for the whole corpus would still take quadratic time and could not be split across
tasks, so there is one per cell. The bits are partitioned into radius + 1 blocks, and a pair within
the radius must agree on at least one; a cell is one value of one block. Oversized cells are split
recursively on their remaining bits. No pair is missed, and table size is bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from meterlake.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    group_start_mask,
    rebatch_by_group,
)
from meterlake.operators.joins import broadcast_if_small
from meterlake.scratch import materialize

_CELL_KEY = ["mask", "bits"]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, n_pivots: int, max_cell_size: int
) -> DataFrame:
    """Return (node, parent) edges with the same connectivity as all pairs within the radius.

    Input `fingerprint` values must be distinct. A cell of n fingerprints yields fewer than n edges.
    """
    if radius < 0 or n_pivots < 1 or max_cell_size < 2**radius:
        raise ValueError(
            "needs a radius of 0 or more, a pivot, and cells of 2 ** radius or more"
        )
    pivots = np.random.default_rng(0).integers(2**64, size=n_pivots, dtype=np.uint64)
    cells = _assign_bounded_cells(fingerprints, radius, max_cell_size)
    partitioned = cells.repartition(*_CELL_KEY).sortWithinPartitions(*_CELL_KEY)
    return partitioned.mapInArrow(
        partial(_search_cells, pivots=pivots, radius=radius), EDGE_SCHEMA
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, cell_ids: np.ndarray, pivots: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of all same-cell pairs within the radius, as a (2, n_pairs) array."""
    table = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    # Sort by cell and distance to the first pivot, so a row's candidates directly follow it.
    sort_key = cell_ids * 256 + table[:, 0]
    order = np.argsort(sort_key)
    table = table[order]
    sort_key = sort_key[order]
    fingerprints = fingerprints[order]
    window_end = np.searchsorted(sort_key, sort_key + radius, side="right")
    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(order))
    for offset in range(1, (window_end - rows).max(initial=0)):
        rows = rows[rows + offset < window_end[rows]]
        candidates = rows[
            np.abs(table[rows] - table[rows + offset]).max(axis=1) <= radius
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= radius]
        pairs.append(np.stack([matches, matches + offset]))
    return order[np.concatenate(pairs, axis=1)]


def _search_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _CELL_KEY):
        fingerprints = batch["fingerprint"].to_numpy()
        cell_ids = np.cumsum(group_start_mask(batch, _CELL_KEY))
        pairs = find_pairs_within_radius(
            fingerprints.view(np.uint64), cell_ids, pivots, radius
        )
        yield to_star_edges(*fingerprints[pairs])


def _assign_bounded_cells(
    fingerprints: DataFrame, radius: int, max_cell_size: int
) -> DataFrame:
    """Return one row per `fingerprint` and cell, keyed by a bit `mask` and the masked `bits`."""
    pending, masks, finished = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        refinements = [
            when(col("mask") == m, lit(_refine_mask(m, radius))) for m in masks
        ]
        cells = pending.select(
            "fingerprint", explode(coalesce(*refinements)).alias("mask")
        )
        cells = cells.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        sizes = cells.groupBy(*_CELL_KEY).count()
        oversized = materialize(
            sizes.filter(col("count") > max_cell_size).select(*_CELL_KEY)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finished, cells)
        oversized = broadcast_if_small(oversized)
        finished.append(cells.join(oversized, _CELL_KEY, "left_anti"))
        pending = materialize(cells.join(oversized, _CELL_KEY, "left_semi"))


def _refine_mask(mask: int, radius: int) -> np.ndarray:
    """Return radius + 1 masks, each extending `mask` with a disjoint block of its unset bits."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [
        sum(1 << bit for bit in free_bits[i :: radius + 1]) for i in range(radius + 1)
    ]
    return np.array(blocks, np.uint64).view(np.int64) | mask
