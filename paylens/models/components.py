"""Distributed connected components for graphs of any size and topology."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from paylens.operators.lookup import salted_join
from paylens.runtime import WorkFolder, materialise_as_parquet

EDGES_PER_BLOCK = 500_000


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, for nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left := roots[sources], right := roots[targets]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_block(edges: pa.Table) -> pa.Table:
    """Label each node with the lowest-ranked node in its component, using only the edges of one block."""
    endpoint_ranks = np.concatenate([edges["source_rank"], edges["target_rank"]])
    ranks, first_idx, endpoint_idx = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["source"], edges["target"]])[first_idx]
    roots = find_component_roots(len(nodes), *endpoint_idx.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots], "root_rank": ranks[roots]})


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return (node, root) for every node in the (source, target) edges; a root is a component's representative node.

    Edges are hash-partitioned into blocks of about ``EDGES_PER_BLOCK``, so high-degree nodes do not cause task skew.
    Each block is contracted independently, every node is assigned its lowest-ranked root, and the remaining edges
    between roots are processed recursively. Ranks are rehashed at each depth, which eliminates a steady fraction of
    the nodes even on a path graph.
    """
    with WorkFolder(edges.sparkSession, "components") as work_dir:
        edges = work_dir.write(edges.select("source", "target").distinct())
        num_blocks = max(1, math.ceil(edges.count() / EDGES_PER_BLOCK))
        bucketed_edges = edges.withColumns(
            {
                "source_rank": xxhash64(lit(depth), "source"),
                "target_rank": xxhash64(lit(depth), "target"),
                "block": pmod(
                    xxhash64(lit(depth), "source", "target"), lit(num_blocks)
                ),
            }
        )
        roots = bucketed_edges.groupBy("block").applyInArrow(
            _label_block, "node long, root long, root_rank long"
        )
        if num_blocks > 1:
            local_roots = work_dir.write(roots)
            min_roots = work_dir.write(
                local_roots.groupBy("node").agg(
                    min_by("root", "root_rank").alias("root")
                )
            )
            root_edges = local_roots.select(
                col("node").alias("source"), col("root").alias("target")
            )
            for endpoint in ("source", "target"):
                root_edges = _relabel_nodes(root_edges, endpoint, min_roots).distinct()
            global_roots = connected_components(
                root_edges.filter(col("source") != col("target")), depth + 1
            )
            roots = _relabel_nodes(min_roots, "root", global_roots)
        return materialise_as_parquet(roots.select("node", "root"), "roots")


def _relabel_nodes(pairs: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace ``node_col`` in the two-column DataFrame ``pairs`` with its root, leaving unmatched nodes unchanged."""
    (other_col,) = set(pairs.columns) - {node_col}
    lookup = roots.select(col("node").alias(node_col), col("root").alias("label"))
    joined = salted_join(
        pairs, lookup, [node_col], other_col, pairs.groupBy(node_col).count()
    )
    return joined.withColumn(node_col, coalesce("label", node_col)).drop("label")
