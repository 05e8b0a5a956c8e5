"""Connected components over 64-bit node ids, with each task processing only its own partition.

Edges always point from a `node` to a smaller `parent`. Two steps alternate until every non-root
node has a single edge, to the smallest node in its component. Each task contracts its edges into
stars, then a pointer-jumping join redirects each edge to its parent's smallest parent, which halves
the length of paths that span partitions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode

from meterlake.llm.frames import compact_partitions
from meterlake.llm.lookups import join_lookup
from meterlake.operators.joins import MAX_BROADCAST_ROWS
from meterlake.scratch import RollingCheckpoint

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
_EDGES_PER_CONTRACTION = 500_000


def find_connected_components(
    edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return a materialized mapping from each non-root `node` to its component's root, `parent`.

    The root is the smallest node in the component.
    """
    edge_checkpoint = RollingCheckpoint(edges.sparkSession)
    lookup_checkpoint = RollingCheckpoint(edges.sparkSession)
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = edge_checkpoint.write(
            compact_partitions(sorted_edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        )
        if _is_star_forest(edges):
            lookup_checkpoint.discard()
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        grandparents = lookup_checkpoint.write(compact_partitions(grandparents))
        edges = join_lookup(
            edges, grandparents, "parent", "left", max_broadcast_rows
        ).select("node", coalesce("grandparent", "parent").alias("parent"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert node pairs into star edges that point to the smallest node in each component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by `keys` so that no group is split across output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            table = pa.Table.from_batches(buffered)
            last_group_start = np.flatnonzero(group_start_mask(table, keys))[-1]
            buffered = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group in a table sorted by `keys`."""
    values = np.stack([table[key].to_numpy() for key in keys])
    return np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"], _EDGES_PER_CONTRACTION):
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    role_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
