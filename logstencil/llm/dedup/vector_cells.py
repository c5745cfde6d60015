"""Link similar vectors using Hamming hash tables over cells of vectors.

A *cell* is a single vector or a bounded group of vectors already known to be connected. The tables
store only binary codes and generate candidate cell pairs, which are verified by a matrix product of
the original vectors. This avoids expanding dense clusters into all their pairs and replicating the
vectors into every table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, count, expr, inline, pmod, xxhash64

from logstencil.llm.dedup.itq import CodeIndex, normalize_rows
from logstencil.llm.support import arrays
from logstencil.operators.graphs import to_star_edges
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize

MAX_CELL_VECTORS = 256
MAX_BUCKET_CELLS = 2_000
_BATCH_VECTORS = 4_096

_MEMBER_COLUMNS = ["ids", "copies", "vectors"]
_CELL_SCHEMA = """cell BIGINT, ids ARRAY<BIGINT>, copies ARRAY<BIGINT>, vectors ARRAY<DOUBLE>,
    entries ARRAY<STRUCT<bucket BIGINT, low BIGINT, high BIGINT, slack BIGINT>>"""


def find_cosine_edges(
    vectors: DataFrame, index: CodeIndex, min_cosine: float
) -> DataFrame:
    """Return edges ``node, other, n_links`` for ``id, copies, vector`` rows of equal dimension.

    A node's ``n_links`` sum to the total ``copies`` of all neighbours found with a cosine
    similarity of at least ``min_cosine``. The ``node, other`` edges form the same connected
    components as the full set of those links.
    """

    @arrow_udf("long")
    def encode_leading_bits(values: pa.Array) -> pa.Array:
        return pa.array(index.encode(to_unit_matrix(values))[1][:, 0])

    encoded = vectors.select(
        "id", "copies", "vector", encode_leading_bits("vector").alias("code")
    )
    encoded = encoded.repartitionByRange("code", "id").sortWithinPartitions(
        "code", "id"
    )
    build_cells = partial(_build_cells, index, min_cosine, MAX_CELL_VECTORS)
    cells = materialize(encoded.mapInArrow(build_cells, _CELL_SCHEMA))

    members = cells.select("cell", *_MEMBER_COLUMNS)
    other_columns = [f"{name} AS other_{name}" for name in members.columns]
    cross_pairs = _find_candidate_pairs(cells, index.radius).join(members, "cell")
    cross_pairs = cross_pairs.join(members.selectExpr(*other_columns), "other_cell")
    self_pairs = members.filter("size(ids) > 1").selectExpr("*", *other_columns)
    return self_pairs.unionByName(cross_pairs).mapInArrow(
        partial(_rerank, min_cosine), "node BIGINT, other BIGINT, n_links BIGINT"
    )


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with L2-normalized rows."""
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _build_cells(
    index: CodeIndex,
    min_cosine: float,
    max_vectors: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _BATCH_VECTORS):
            batch = input_batch.slice(start, _BATCH_VECTORS)
            unit_vectors = to_unit_matrix(batch["vector"])
            buckets, sketches = index.encode(unit_vectors)
            order, sizes = _group_neighbours(
                unit_vectors, buckets, min_cosine, max_vectors
            )
            ids = batch["id"].to_numpy()[order]
            yield pa.record_batch(
                {
                    "cell": ids[arrays.offsets(sizes)[:-1]],
                    "ids": arrays.to_list_array(ids, sizes),
                    "copies": arrays.to_list_array(
                        batch["copies"].to_numpy()[order], sizes
                    ),
                    "vectors": arrays.to_list_array(
                        unit_vectors[order].ravel(), sizes * unit_vectors.shape[1]
                    ),
                    "entries": _build_table_entries(
                        buckets[order], sketches[order], sizes
                    ),
                }
            )


def _group_neighbours(
    unit_vectors: np.ndarray, buckets: np.ndarray, min_cosine: float, max_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group similar vectors that are adjacent in any table; return the row order and cell sizes."""
    edges = []
    for keys in buckets.T:
        order = np.argsort(keys, kind="stable")
        is_similar = (
            np.vecdot(unit_vectors[order[:-1]], unit_vectors[order[1:]]) >= min_cosine
        )
        edges.append([order[:-1][is_similar], order[1:][is_similar]])
    component_ids = np.arange(len(unit_vectors))
    members, roots = to_star_edges(np.hstack(edges))
    component_ids[members] = roots
    order = np.argsort(component_ids, kind="stable")
    ranks = np.arange(len(order)) - np.repeat(*arrays.find_runs(component_ids[order]))
    return order, arrays.find_runs(component_ids[order], ranks // max_vectors)[1]


def _build_table_entries(
    buckets: np.ndarray, sketches: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Build one hash table entry per cell and bucket.

    An entry holds a representative member's sketch and, as ``slack``, the maximum Hamming distance
    from it to the cell's other members in that bucket.
    """
    cells = arrays.parent_indices(sizes * buckets.shape[1])
    order = np.lexsort([buckets.ravel(), cells])
    keys = buckets.ravel()[order]
    sketches = sketches[order // buckets.shape[1]]
    starts, counts = arrays.find_runs(cells, keys)
    differing_bits = sketches ^ np.repeat(sketches[starts], counts, axis=0)
    distances = np.bitwise_count(differing_bits.view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )
    fields = [keys[starts], *sketches[starts].T, np.maximum.reduceat(distances, starts)]
    entries = pa.StructArray.from_arrays(fields, ["bucket", "low", "high", "slack"])
    return arrays.to_list_array(entries, np.bincount(cells[starts]))


def _find_candidate_pairs(cells: DataFrame, radius: int) -> DataFrame:
    """Return ``cell, other_cell`` pairs that share a bucket and are close in Hamming distance.

    Skewed buckets are salted: one side of the self-join gets a salt (``lane``), and the other side
    is replicated across all salt values.
    """
    entries = cells.select("cell", inline("entries"))
    salt_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / MAX_BUCKET_CELLS).alias("lanes")
    )
    entries = lookup_join(
        entries, materialize(salt_counts.filter("lanes > 1")), "bucket", unique="cell"
    )
    entries = entries.fillna({"lanes": 1})
    salted = entries.withColumn("lane", pmod(xxhash64("cell"), "lanes")).alias("host")
    replicated = entries.withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    ).alias("guest")
    distance_sql = "bit_count(host.low ^ guest.low) + bit_count(host.high ^ guest.high)"
    candidates = salted.join(replicated, ["bucket", "lane"]).filter(
        f"host.cell < guest.cell AND {distance_sql} <= {radius} + host.slack + guest.slack"
    )
    return candidates.selectExpr("host.cell", "guest.cell AS other_cell").distinct()


def _rerank(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [*_MEMBER_COLUMNS, *(f"other_{name}" for name in _MEMBER_COLUMNS)]
    for batch in batches:
        edges = [np.empty((3, 0), np.int64)]
        for pair in zip(*(batch[name] for name in column_names)):
            edges += _compare_cells(
                min_cosine, *(field.values.to_numpy() for field in pair)
            )
        yield pa.record_batch(
            list(np.hstack(edges)), names=["node", "other", "n_links"]
        )


def _compare_cells(min_cosine: float, *fields: np.ndarray) -> list[np.ndarray]:
    """Return ``node, other, n_links`` for vectors linked between two cells or within one cell."""
    ids, copies, vectors, other_ids, other_copies, other_vectors = fields
    cosines = (
        vectors.reshape(len(ids), -1) @ other_vectors.reshape(len(other_ids), -1).T
    )
    is_linked = cosines >= min_cosine
    if ids[0] == other_ids[0]:
        is_linked = np.triu(is_linked, 1)
    if not is_linked.any():
        return []
    rows, columns = np.nonzero(is_linked)
    nodes = np.concatenate([ids, other_ids])
    link_counts = np.concatenate([is_linked @ other_copies, copies @ is_linked])
    root_indices = np.arange(len(nodes))
    members, roots = to_star_edges(np.stack([rows, len(ids) + columns]))
    root_indices[members] = roots
    return [np.stack([nodes, nodes[root_indices], link_counts])[:, link_counts > 0]]
