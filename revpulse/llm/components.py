"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from revpulse.llm.batches import prepare_workers
from revpulse.operators.joins import lookup_join
from revpulse.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``edges`` has two integer columns; self-loops and edges with a null endpoint are ignored.

    Edges are directed from the larger endpoint to the smaller. Each iteration partitions them by the larger endpoint,
    and each task replaces its partition with stars centred on the smallest node of each local component. Pointer
    jumping then redirects every edge to its target's target. Neither step changes the components or adds an edge, and
    both repeat until the graph is a star forest. A star's centre is always the smaller endpoint, so a huge component
    does not skew onto a single task.
    """
    prepare_workers(edges.sparkSession)
    directed = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialize(directed.filter(col("node") != col("root")).distinct())
    partition_id = pmod(
        xxhash64("node"), max(math.ceil(edges.count() / edges_per_task), 1)
    )
    while True:
        edges = materialize(
            edges.groupBy(partition_id.alias("share")).applyInArrow(
                _to_star_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("node", "root")
        )
        edges = lookup_join(edges, parents, ["root"], "left").select(
            "node", coalesce("onward", "root").alias("root")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    is_leaf = roots != np.arange(len(nodes))
    return pa.table(
        {
            "node": nodes[is_leaf].astype(np.int64),
            "root": nodes[roots[is_leaf]].astype(np.int64),
        }
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.select("node", lit(True).alias("outgoing")).union(
        edges.select("root", lit(False))
    )
    has_extra_edges = bool_or("outgoing") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
    )
