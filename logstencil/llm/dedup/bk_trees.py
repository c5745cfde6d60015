"""Linking 64-bit fingerprints within a Hamming radius using BK-trees.

In a BK-tree (Burkhard and Keller, 1973) each edge is labelled with the distance between parent and
child. By the triangle inequality, a probe at distance ``d`` from a node only needs to follow the
edges from ``d - radius`` to ``d + radius``.

A single tree over the corpus would not fit in memory and would prune poorly, so fingerprints are
sharded first. Their bits are split into ``b`` blocks, of which two fingerprints within the radius
share at least ``b - radius``; each combination of that many blocks gives a shard key. Shards are
split into trees of bounded size. Most shards are a single tree, which is searched locally. The
trees of other shards are joined to the fingerprints of their sibling trees, with a broadcast join
if they are small enough and a shuffle join otherwise. The search has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from logstencil.llm.support import arrays
from logstencil.llm.support.frames import with_prefix_sum
from logstencil.operators.graphs import to_star_edges
from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sizing import core_count

FINGERPRINT_BITS = 64
MAX_TREE_NODES = 1024
_TYPICAL_SHARD_NODES = 64
_TREE_GROUP_BITS = 4
_FRONTIER = 1 << 16
_NUM_EDGE_DISTANCES = FINGERPRINT_BITS + 1

_TREE_SCHEMA = """shard BIGINT, tree BIGINT, has_siblings BOOLEAN, in_all BIGINT, in_any BIGINT,
    nodes ARRAY<BIGINT>, ids ARRAY<BIGINT>, parents ARRAY<INT>, edges ARRAY<TINYINT>"""


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``node, other`` that connect the ids of fingerprints within ``radius``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint, id``. The edges give
    the same connected components as all pairs within ``radius`` would, but a dense cluster yields
    about one edge per member and tree instead of one per pair.
    """
    masks = _build_shard_masks(fingerprints.count(), radius)
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        explode(array(*shard_keys)).alias("shard"), "fingerprint", "id"
    )
    # Including the fingerprint in the range partitioning spreads a skewed shard over many tasks.
    sort_cols = ["shard", "fingerprint"]
    entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    trees = entries.mapInArrow(
        partial(_build_tree_batches, MAX_TREE_NODES), _TREE_SCHEMA
    )
    forest = materialize(trees.withColumn("part", spark_partition_id()))
    self_probes = forest.selectExpr(
        "nodes AS probes", "ids AS probe_ids", "nodes", "ids", "parents", "edges"
    )
    searches = self_probes.union(
        _build_cross_tree_probes(forest.filter("has_siblings"), radius).select(
            self_probes.columns
        )
    )
    # A retried task may emit different edges, so materialize the output before any shuffle.
    return materialize(
        searches.mapInArrow(partial(_search_trees, radius), "node BIGINT, other BIGINT")
    )


def find_candidate_tree_pairs(trees: DataFrame, radius: int) -> DataFrame:
    """Return the tree pairs ``shard, tree, guest`` that may hold nodes within ``radius``.

    Each pair appears once. Pairs are pruned using the bits that are constant within each tree.

    A shard's trees are ordered by ``part`` and root node, so adjacent trees share their leading
    bits. The search therefore runs top-down over progressively smaller groups of adjacent trees
    (the ``grove`` column), comparing subgroups only if their parent groups may be within range.
    """
    summaries = trees.selectExpr(
        "shard", "tree", "part", "in_all", "in_any", "nodes[0] AS root", "1 AS one"
    )
    numbered = materialize(with_prefix_sum(summaries, "one", "root", "part", ["shard"]))
    max_index = numbered.select(F.max("before")).first()[0] or 1
    min_distance = expr("bit_count((in_all & ~guest_any) | (guest_all & ~in_any))")
    parents = numbered.filter("before = 1").selectExpr(
        "shard", "0L AS parent", "0L AS guest_parent"
    )
    for shift in reversed(range(0, max_index.bit_length(), _TREE_GROUP_BITS)):
        group_id = shiftright("before", shift)
        groups = numbered.groupBy(
            "shard", shiftright(group_id, _TREE_GROUP_BITS), group_id
        ).agg(F.min("tree"), bit_and("in_all"), bit_or("in_any"))
        build_side = groups.toDF("shard", "parent", "grove", "tree", "in_all", "in_any")
        probe_side = groups.toDF(
            "shard", "guest_parent", "guest_grove", "guest", "guest_all", "guest_any"
        )
        pairs = parents.join(build_side, ["shard", "parent"]).join(
            probe_side, ["shard", "guest_parent"]
        )
        pairs = pairs.filter("guest_grove <= grove").filter(min_distance <= radius)
        parents = pairs.selectExpr(
            "shard", "grove AS parent", "guest_grove AS guest_parent"
        )
    return pairs.filter("guest != tree").select("shard", "tree", "guest")


def build_forest(nodes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree from each consecutive group of nodes, one level of all trees at a time.

    Returns each node's parent index, relative to the root of its tree, and its distance from that
    parent. The first node of a group is the root and has parent -1.
    """
    roots = np.repeat(arrays.offsets(sizes)[:-1], sizes)
    parents = np.full(len(nodes), -1, np.int32)
    edges = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parent_idx = roots[pending]
    while len(pending):
        distances = np.bitwise_count(nodes[pending] ^ nodes[parent_idx])
        parents[pending], edges[pending] = parent_idx - roots[pending], distances
        slots = parent_idx * _NUM_EDGE_DISTANCES + distances
        _, first_idx, inverse = np.unique(slots, return_index=True, return_inverse=True)
        child_idx = pending[first_idx][inverse]
        has_collision = child_idx != pending
        pending = pending[has_collision]
        parent_idx = child_idx[has_collision]
    return parents, edges


class BKForest:
    """A search index over the BK-trees returned by :func:`build_forest`."""

    def __init__(
        self,
        nodes: np.ndarray,
        parents: np.ndarray,
        edges: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._nodes = nodes
        self._roots = arrays.offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        slots = (
            (np.repeat(self._roots, sizes) + parents) * _NUM_EDGE_DISTANCES + edges
        )[children]
        order = np.argsort(slots)
        self._slots = slots[order]
        self._children = children[order]

    def search(
        self, probes: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe and node indices of matches within ``radius``, in batches of bounded size.

        Each probe searches only the tree given by its entry in ``tree_indices``.
        """
        stack = [(np.arange(len(probes)), self._roots[tree_indices])]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(node_idx) > _FRONTIER:
                stack.append((probe_idx[_FRONTIER:], node_idx[_FRONTIER:]))
                probe_idx = probe_idx[:_FRONTIER]
                node_idx = node_idx[:_FRONTIER]
            distances = np.bitwise_count(
                probes[probe_idx] ^ self._nodes[node_idx]
            ).astype(np.int64)
            yield probe_idx[distances <= radius], node_idx[distances <= radius]
            min_slots = node_idx * _NUM_EDGE_DISTANCES + np.maximum(
                distances - radius, 0
            )
            max_slots = node_idx * _NUM_EDGE_DISTANCES + np.minimum(
                distances + radius, FINGERPRINT_BITS
            )
            starts = np.searchsorted(self._slots, min_slots)
            counts = np.searchsorted(self._slots, max_slots, "right") - starts
            if counts.any():
                children = self._children[arrays.expand_ranges(starts, counts)]
                stack.append((np.repeat(probe_idx, counts), children))


def _build_shard_masks(count: int, radius: int) -> list[int]:
    """Return the fewest bit masks that keep shards small and co-locate values within ``radius``."""
    target_bits = log2(max(count / _TYPICAL_SHARD_NODES, 1))
    n_blocks = radius + 1
    while (
        n_blocks < FINGERPRINT_BITS
        and FINGERPRINT_BITS * (n_blocks - radius) / n_blocks < target_bits
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tree_batches(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert entries sorted by shard into one row per tree, dropping single-node shards."""
    for batch in batches:
        shards, nodes, ids = (column.to_numpy() for column in batch.columns)
        shard_starts, shard_sizes = arrays.find_runs(shards)
        ranks = np.arange(len(shards)) - np.repeat(shard_starts, shard_sizes)
        starts, sizes = arrays.find_runs(shards, ranks // max_nodes)
        is_split = np.repeat(shard_sizes, shard_sizes)[starts] > max_nodes
        # The first and last shards may continue in another batch.
        has_siblings = is_split | np.isin(shards[starts], shards[[0, -1]])
        parents, edges = build_forest(nodes.view(np.uint64), sizes)
        trees = pa.record_batch(
            {
                "shard": shards[starts],
                "tree": ids[starts],
                "has_siblings": has_siblings,
                "in_all": np.bitwise_and.reduceat(nodes, starts),
                "in_any": np.bitwise_or.reduceat(nodes, starts),
                "nodes": arrays.to_list_array(nodes, sizes),
                "ids": arrays.to_list_array(ids, sizes),
                "parents": arrays.to_list_array(parents, sizes),
                "edges": arrays.to_list_array(edges, sizes),
            }
        )
        yield trees.filter(has_siblings | (sizes > 1))


def _build_cross_tree_probes(trees: DataFrame, radius: int) -> DataFrame:
    """Join each tree to the nodes of its candidates from :func:`find_candidate_tree_pairs`."""
    # Each pair is only a few bytes but costs a full search, so set the partition count explicitly
    # instead of letting Spark derive it from the data size.
    n_partitions = core_count(trees.sparkSession)
    pairs = find_candidate_tree_pairs(trees, radius).repartition(
        n_partitions, "shard", "guest"
    )
    probes = trees.selectExpr(
        "shard", "tree AS guest", "nodes AS probes", "ids AS probe_ids"
    )
    pair_probes = pairs.join(probes, ["shard", "guest"])
    return pair_probes.join(broadcast_if_small(trees), ["shard", "tree"])


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its probes and emit only the edges needed to connect matches."""
    for batch in batches:
        row_sizes = arrays.list_lengths(batch["probes"]) + arrays.list_lengths(
            batch["nodes"]
        )
        for row_slice in arrays.slice_by_size(row_sizes, _FRONTIER):
            chunk = batch[row_slice]
            probes, probe_ids, nodes, ids, parents, edges = (
                column.flatten().to_numpy() for column in chunk.columns
            )
            sizes = arrays.list_lengths(chunk["nodes"])
            forest = BKForest(nodes.view(np.uint64), parents, edges, sizes)
            tree_indices = arrays.parent_indices(arrays.list_lengths(chunk["probes"]))
            match_edges = np.empty((2, 0), np.int64)
            for probe_idx, node_idx in forest.search(
                probes.view(np.uint64), tree_indices, radius
            ):
                match_edges = np.hstack(
                    [match_edges, [probe_ids[probe_idx], ids[node_idx]]]
                )
                if match_edges.shape[1] > 4 * _FRONTIER:
                    match_edges = to_star_edges(match_edges)
            yield pa.record_batch(
                list(to_star_edges(match_edges)), names=["node", "other"]
            )
