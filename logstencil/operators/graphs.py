"""Reachability and connected components. Each iteration is materialized to truncate lineage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logstencil.runtime.batching import group_batches
from logstencil.runtime.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_shortest_call_chains(calls: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` for every reachable pair from ``env, caller, callee`` edges.

    Uses path doubling: each iteration extends the shortest paths of exactly ``max_hops`` with
    already known paths, which finds all shortest paths of up to twice that length.
    """
    pair_keys = ["env", "caller", "callee"]
    paths = materialize(calls.filter("caller != callee").withColumn("hops", lit(1)))
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        prefixes = frontier.selectExpr("env", "caller", "callee AS via")
        suffixes = paths.selectExpr(
            "env", "caller AS via", "callee", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            prefixes.join(suffixes, ["env", "via"])
            .filter("caller != callee")
            .drop("via")
        )
        candidate_paths = paths.unionByName(extended_paths)
        paths = materialize(
            candidate_paths.groupBy(*pair_keys).agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return paths


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, given undirected numeric ``node, other`` edges.

    The root is the smallest node id in the component. Large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond") need logarithmically many passes. Locally
    contracting up to ``LINKS_PER_TASK`` edges at a time between steps avoids most of those passes.
    """
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    while True:
        edges = materialize(edges.distinct())
        num_partitions = edges.count() // LINKS_PER_TASK + 1
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(
                _contract_local_components, "node BIGINT, root BIGINT"
            )
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        large_star = edges.join(
            materialize(parents).toDF("root", "parent"), "root", "left"
        )
        large_star = materialize(
            large_star.selectExpr("node", "coalesce(parent, root) AS root")
        )
        min_roots = materialize(
            large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        edges = large_star.join(min_roots, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (points, node)")
    degree_checks = endpoints.groupBy("node").agg(
        expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return degree_checks.filter("tangled").isEmpty()


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node connected to it within a bounded chunk of edges."""
    for chunk in group_batches(batches, LINKS_PER_TASK):
        columns = pa.Table.from_batches(chunk).columns
        star_edges = to_star_edges(np.stack([column.to_numpy() for column in columns]))
        yield pa.record_batch(list(star_edges), names=["node", "root"])
