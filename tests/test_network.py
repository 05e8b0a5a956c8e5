"""Test the graph algorithms and their reports against dense matrix reference implementations."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from meterlake.operators.graph import page_rank, pointer_components, shortest_paths
from meterlake.reports import queries
from meterlake.session import session_setting
from meterlake.sql_files import read_named_sql
from tests.comparison import connect
from tests.rows import make_df, collect_sorted_tuples


def to_adjacency_matrix(edges, fill_value: float) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value, dtype=float)
    for source, target, value in edges:
        matrix[nodes.index(source), nodes.index(target)] = value
    return nodes, matrix


def solve_page_rank(edges) -> dict[int, float]:
    nodes, weights = to_adjacency_matrix(edges, 0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def floyd_warshall(edges) -> list[tuple]:
    nodes, distances = to_adjacency_matrix(
        [(source, target, cost * 1000 + 1) for source, target, cost in edges], np.inf
    )
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[k])
    return [
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in np.argwhere(distances < np.inf)
        if i != j
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(0, leaf, 1) for leaf in range(1, 60)],
        [(0, 1, 1), (1, 2, 1), (2, 1, 5), (3, 3, 2)],
    ],
    ids=["mostly dead ends", "closed cycles"],
)
def test_page_rank_converges_to_fixed_point(spark, edges):
    scores_df = page_rank(
        make_df(spark, "source BIGINT, target BIGINT, weight BIGINT", edges)
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        solve_page_rank(edges), abs=1e-9
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(
    spark, broadcast_threshold
):
    edges = [(n, n + 1, 2) for n in range(13)] + [
        (0, 13, 99),
        (2, 4, 4),
        (5, 0, 1),
        (20, 21, 0),
    ]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
    ):
        paths = collect_sorted_tuples(
            shortest_paths(
                make_df(spark, "source BIGINT, target BIGINT, cost BIGINT", edges)
            )
        )
    assert paths == floyd_warshall(edges)


def test_components_span_long_chains_and_cycles(spark):
    nodes = Random(1).sample(range(-500, 500), 130)
    chain = nodes[:70]
    cyclic_chain = nodes[70:129]
    isolated_node = nodes[129]
    pointers = [
        *pairwise([*chain, None]),
        *pairwise([*cyclic_chain, cyclic_chain[20]]),
        (isolated_node, None),
    ]
    labels = dict(
        collect_sorted_tuples(
            pointer_components(make_df(spark, "node BIGINT, target BIGINT", pointers))
        )
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        frozenset(chain),
        frozenset(cyclic_chain),
        frozenset([isolated_node]),
    }


def test_zone_flow_rank(spark, data_dir):
    flows = (
        connect(data_dir)
        .sql(read_named_sql(queries.zone_flow_rank, "route_flows"))
        .fetchall()
    )
    ranks = collect_sorted_tuples(
        queries.zone_flow_rank(spark, data_dir),
        "locationid",
        "score",
        "trips_out",
        "trips_in",
    )
    _, trip_counts = to_adjacency_matrix(flows, 0)
    assert dict(row[:2] for row in ranks) == pytest.approx(
        solve_page_rank(flows), rel=1e-8
    )
    assert [row[2:] for row in ranks] == list(
        zip(trip_counts.sum(axis=1), trip_counts.sum(axis=0))
    )


def test_zone_fastest_paths(spark, data_dir):
    legs = (
        connect(data_dir)
        .sql(read_named_sql(queries.zone_fastest_paths, "median_legs"))
        .fetchall()
    )
    direct_seconds = {leg[:2]: leg[2] for leg in legs}
    paths = collect_sorted_tuples(
        queries.zone_fastest_paths(spark, data_dir),
        "from_zone",
        "to_zone",
        "best_seconds",
        "legs",
        "direct_seconds",
    )
    assert paths == [
        (*path, direct_seconds.get(path[:2])) for path in floyd_warshall(legs)
    ]
