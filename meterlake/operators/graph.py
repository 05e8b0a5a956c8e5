"""Iterative join-based graph algorithms over directed edges from `source` to `target`.

Each algorithm chains a few iterations in one plan, then checkpoints its state to shared storage.
This truncates lineage and limits recomputation after executor loss to those iterations. The edges
are also materialized, so Spark broadcasts them when they are small and shuffles them otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    when,
)

from meterlake.operators.layouts import union_by_name
from meterlake.scratch import RollingCheckpoint, materialize

# Self-loop probability of the teleport node. It does not affect the final scores, but prevents
# oscillation when most nodes are dangling (have no outgoing edges).
_SELF_LOOP_PROBABILITY = 1 / 3


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct source and target nodes as a `node` column."""
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_interval: int = 10,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with a `weight`. Scores sum to 1.

    Random jumps and the full score of dangling nodes are routed through a virtual teleport node
    (null) linked to all others, so each iteration is one join with no global sum. Iteration stops
    when the L1 distance between the scores at consecutive checkpoints is within `tolerance`.
    """
    transitions = materialize(_compute_transition_probabilities(edges, damping))
    initial_state = transitions.filter(col("source").isNull()).select(
        col("target").alias("node"), col("chance").alias("score")
    )

    def update_scores(state: DataFrame) -> DataFrame:
        scores = state.select("node", "score")
        for _ in range(checkpoint_interval):
            contributions = scores.join(
                transitions, col("node").eqNullSafe(col("source"))
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(
                F.sum(col("score") * col("chance")).alias("score")
            )
        previous = state.select("node", col("score").alias("before"))
        combined = scores.unionByName(previous, allowMissingColumns=True).fillna(
            0.0, ["score", "before"]
        )
        return combined.groupBy("node").agg(
            F.sum("score").alias("score"), F.sum("before").alias("before")
        )

    converged = _iterate_until_converged(
        initial_state,
        update_scores,
        F.sum(F.abs(col("score") - col("before"))) > tolerance,
    )
    node_scores = converged.filter(col("node").isNotNull())
    return node_scores.select(
        "node", (col("score") / node_scores.agg(F.sum("score")).scalar()).alias("score")
    )


def _compute_transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return the random walk's transition probabilities, with null as the teleport node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = get_nodes(edges)
    link_edges = edges.join(out_weights, "source")
    teleport_edges = nodes.toDF("source").join(out_weights, "source", "left")
    transitions = [
        link_edges.withColumn("chance", damping * col("weight") / col("outflow")),
        teleport_edges.withColumn(
            "chance", when(isnull("outflow"), 1.0).otherwise(1 - damping)
        ),
        nodes.toDF("target").withColumn(
            "chance", (1 - _SELF_LOOP_PROBABILITY) / nodes.groupBy().count().scalar()
        ),
        edges.sparkSession.range(1, numPartitions=1).withColumn(
            "chance", lit(_SELF_LOOP_PROBABILITY)
        ),
    ]
    return union_by_name(transitions).select("source", "target", "chance")


def shortest_paths(edges: DataFrame, checkpoint_interval: int = 5) -> DataFrame:
    """Return the minimum `cost` and its fewest `hops` from each `origin` to each reachable `node`.

    Edges must have a non-negative integer `cost`. Each iteration extends only the paths improved by
    the previous one, until no path improves. Paths from a node to itself are excluded.
    """
    nodes = get_nodes(edges)
    # Pack cost and hops into one number that sorts by both, so min() remains a hash aggregate.
    scale = nodes.count() + 1
    # Zero-cost self-loops carry every path forward; only newly improved paths join the real edges.
    weighted_edges = edges.select(
        "source", lit(True), "target", col("cost").cast("long") * scale + 1
    )
    self_loops = nodes.select(
        "node", explode(array(lit(True), lit(False))), "node", lit(0)
    )
    transitions = materialize(
        weighted_edges.union(self_loops).toDF("node", "improved", "target", "step")
    )
    initial_state = transitions.filter("improved").select(
        col("node").alias("origin"),
        col("target").alias("node"),
        col("step").alias("length"),
        (col("step") > 0).alias("improved"),
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        # Each path fans out to all outgoing edges, so repartition even a small state across cores.
        paths = paths.repartition(_get_shuffle_partitions(paths), "origin")
        for _ in range(checkpoint_interval):
            min_length = F.min(col("length") + col("step"))
            prev_length = F.min(when(col("step") == 0, col("length")))
            paths = (
                paths.join(transitions, ["node", "improved"])
                .groupBy("origin", col("target").alias("node"))
                .agg(
                    min_length.alias("length"),
                    (~min_length.eqNullSafe(prev_length)).alias("improved"),
                )
            )
        return paths

    paths = _iterate_until_converged(initial_state, relax_edges, bool_or("improved"))
    return paths.filter(col("origin") != col("node")).select(
        "origin",
        "node",
        call_function("div", "length", lit(scale)).alias("cost"),
        (col("length") % scale).cast("int").alias("hops"),
    )


def pointer_components(pointers: DataFrame, checkpoint_interval: int = 2) -> DataFrame:
    """Label each `node` with its connected `component`, given one `target` (or null) per node.

    All paths in a component end in the same cycle, whose smallest node is the label. Pointer
    jumping doubles the distance covered per iteration, so a chain of n takes log2(n) iterations.
    """
    initial_state = pointers.select(
        "node",
        coalesce("target", "node").alias("reached"),
        col("node").alias("smallest"),
    )

    def jump_pointers(state: DataFrame) -> DataFrame:
        successors = state.select("node", "reached", "smallest").toDF(
            "reached", "beyond", "component"
        )
        joined = state.drop("component").join(successors, "reached")
        return joined.select(
            "node",
            col("beyond").alias("reached"),
            least("smallest", "component").alias("smallest"),
            "component",
        )

    state, checkpoint = initial_state, RollingCheckpoint(initial_state.sparkSession)
    for iteration in range(1, pointers.count().bit_length() + 2):
        state = jump_pointers(state)
        if iteration % checkpoint_interval == 0:
            state = checkpoint.write(state)
    return state.select("node", "component")


def _iterate_until_converged(
    state: DataFrame,
    update_state: Callable[[DataFrame], DataFrame],
    not_converged: Column,
) -> DataFrame:
    """Update and checkpoint the state until the `not_converged` aggregate is no longer true."""
    checkpoint = RollingCheckpoint(state.sparkSession)
    while True:
        state = checkpoint.write(update_state(state))
        if not state.agg(not_converged).first()[0]:
            return state


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
