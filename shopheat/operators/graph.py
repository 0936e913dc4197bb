"""Graph algorithms implemented as iterative joins.

Every iteration is materialized, so a lost executor only forces part of one iteration to rerun.
Joins are salted to avoid skew from high-degree nodes and giant components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.operators.counting import sum_by
from shopheat.operators.hot_keys import salted_join
from shopheat.sinks.tables import replace_table
from shopheat.storage.scratch import materialize, scratch_path


def find_link_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component` for a graph in which each `source` links to one `target`.

    Every path ends in a cycle or at a node with no outgoing link. The component ID is the smallest
    node in that cycle, or the terminal node. Pointer jumping doubles the distance covered in each
    iteration, so the number of iterations is logarithmic in the length of the longest path.
    """
    targets = links.select(F.col("target").alias("source")).distinct()
    nodes = materialize(
        links.join(targets, "source", "full").select(
            F.col("source").alias("node"),
            F.coalesce("target", "source").alias("pointer"),
            F.col("source").alias("least_passed"),
            F.lit(None).cast(links.schema["source"].dataType).alias("component"),
        )
    )
    min_visited = F.col("least_passed")
    min_ahead = F.col("least_ahead")
    has_converged = (min_ahead >= min_visited) & min_ahead.eqNullSafe(
        F.col("component")
    )
    while True:
        successors = nodes.select(
            F.col("node").alias("pointer"),
            F.col("pointer").alias("beyond"),
            min_visited.alias("least_ahead"),
        )
        nodes = materialize(
            salted_join(nodes, successors, "pointer", spread_by="node").select(
                "node",
                F.col("beyond").alias("pointer"),
                F.least(min_visited, min_ahead).alias("least_passed"),
                min_ahead.alias("component"),
                has_converged.alias("settled"),
            )
        )
        if nodes.filter(~F.col("settled")).isEmpty():
            return nodes.select("node", "component")


def _propagate_mass(
    node_ids: DataFrame, transitions: DataFrame, max_steps: int
) -> DataFrame:
    """Return the `mass` at each node after each number of `steps`, starting from 1 per node.

    A node's edges are split into `pieces` salt buckets, and its mass is replicated to each bucket.
    """
    walks_dir = scratch_path(node_ids.sparkSession, "walks")
    node_mass = replace_table(
        node_ids.withColumn("mass", F.lit(1.0)), f"{walks_dir}/steps=0"
    )
    for step in range(1, max_steps + 1):
        replicated = node_mass.withColumn(
            "piece", F.explode(F.sequence(F.lit(1), "pieces"))
        )
        contributions = transitions.join(replicated, ["number", "piece"]).select(
            "receiver.*", (F.col("mass") * F.col("share")).alias("mass")
        )
        incoming_mass = sum_by(contributions, ["number", "pieces"], "mass")
        node_mass = replace_table(incoming_mass, f"{walks_dir}/steps={step}")
    return node_ids.sparkSession.read.schema(
        "number bigint, mass double, steps int"
    ).parquet(walks_dir)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_piece: int = 100_000,
) -> DataFrame:
    """Add a PageRank `score` to distinct `nodes`, given `edges` (`source`, `target`, `weight`).

    Scores start uniform and sum to 1. In each iteration, mass lost to damping or dangling nodes is
    redistributed evenly over all nodes as a restart. A score is therefore a weighted sum of the
    walks since each restart. Walks are computed on numeric node IDs with the same join in every
    iteration, and the restart weights are derived from the total mass of each iteration.

    `edges` is read several times. The edges of a high-degree node are split into salt buckets of
    about `edges_per_piece` edges.
    """
    out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / edges_per_piece).alias("pieces"),
    )
    weighted_nodes = nodes.join(out_edge_stats, "node", "left").fillna({"pieces": 1})
    indexed_nodes = materialize(
        weighted_nodes.withColumn("number", F.monotonically_increasing_id())
    )
    sources = indexed_nodes.select(
        F.col("node").alias("source"), "number", "pieces", "out_weight"
    )
    normalized_edges = salted_join(edges, sources, "source", spread_by="target").select(
        "number",
        (F.pmod(F.xxhash64("target"), "pieces") + 1).alias("piece"),
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        "target",
    )
    targets = indexed_nodes.select("node", F.struct("number", "pieces")).toDF(
        "target", "receiver"
    )
    indexed_edges = salted_join(
        materialize(normalized_edges), targets, "target", spread_by="number"
    )
    transitions = materialize(indexed_edges.drop("target"))
    walks = _propagate_mass(
        indexed_nodes.select("number", "pieces"), transitions, iterations
    )

    totals = dict(sum_by(walks, ["steps"], "mass").collect())
    restarts: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            mass * totals.get(step, 0) for step, mass in enumerate(restarts, start=1)
        )
        restarts.insert(0, (1 - propagated) / totals.get(0, 1))
    score = F.sum(F.col("mass") * F.lit(restarts)[F.col("steps")]).alias("score")
    scores = walks.groupBy("number").agg(score)
    return indexed_nodes.join(scores, "number").select(*nodes.columns, "score")
