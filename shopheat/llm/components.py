"""Connected components of an undirected graph whose edges may not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopheat.llm.tables import skew_aware_left_join, store


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, linking each non-root node to its component's minimum."""
    edge_batches = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    edges = np.hstack([np.empty((2, 0), np.int64), *edge_batches])
    nodes, (high, low) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[high] != roots[low]).any():
        min_roots, max_roots = np.sort([roots[high], roots[low]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    min_node = F.least(F.min("neighbour"), "node").alias("least")
    node_stats = store(
        directed_edges.groupBy("node").agg(min_node, F.count("*").alias("weight"))
    )
    return skew_aware_left_join(directed_edges, node_stats, ["node"], ["neighbour"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.select("neighbour", "least").toDF("high", "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = _with_min_neighbour(edges.toDF("node", "neighbour"))
    relinked = directed.select(F.explode(F.array("node", "neighbour")), "least").toDF(
        "high", "low"
    )
    return relinked.filter("high != low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    min_neighbour = F.min("neighbour").alias("least")
    degree = F.count("*").alias("degree")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(min_neighbour, degree)
    return nodes.filter("least < node AND degree > 1").isEmpty()


def connected_components(
    edges: DataFrame, max_edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each `node` with its `component`, the minimum node id in it. That node is omitted.

    `edges` has two columns of node ids. Rounds of large-star and small-star joins (Kiveris et al.,
    2014) contract the graph. Each round is materialized and handles skew from high-degree nodes.
    Iteration stops when the graph is a star forest, or when at most `max_edges_per_task` edges
    remain, which are then processed in a single task.
    """
    node_cols = edges.columns
    ordered = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    remaining = store(ordered.filter("high != low"))
    while remaining.count > max_edges_per_task:
        if _is_star_forest(remaining.rows):
            return remaining.rows.toDF("node", "component")
        remaining = store(_small_star(store(_large_star(remaining.rows)).rows))
    stars = remaining.rows.coalesce(1).mapInArrow(
        _contract_local_components, "high bigint, low bigint"
    )
    return stars.toDF("node", "component")
