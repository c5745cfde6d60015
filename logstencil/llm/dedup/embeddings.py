"""Detecting near-duplicate embedding vectors using learned binary codes."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from logstencil.llm.dedup.itq import fit_index
from logstencil.llm.dedup.vector_cells import find_cosine_edges, to_unit_matrix
from logstencil.llm.support.frames import sample_by_hash, deduplicate_by_key
from logstencil.operators.graphs import find_connected_components
from logstencil.operators.lookups import salted_lookup_join
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize

QUERIES_PER_BLOCK = 2_000
_ROWS_PER_MATMUL = 1_000


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 8_192,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id``.

    Two vectors are linked if the index returns them as a candidate pair and their cosine
    similarity, in double precision, is at least ``min_cosine``. ``component_id`` is the lowest id
    in the connected component. The codes are trained on at most ``sample_size`` vectors, and every
    vector is indexed. A pair exactly at the threshold is found with a probability of about
    ``recall``, and more similar pairs with a higher probability.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Identical valid vectors are always
    linked. Rows with a null id are dropped, and the rest are deduplicated by id. Extra columns are
    ignored regardless of name, and empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and sample_size > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and sample_size above 0"
        )
    prepared = _prepare_vectors(embeddings)
    digest = array(xxhash64("vector"), xxhash64(size("vector"), "vector"))
    hashed = prepared.withColumn("digest", when(col("vector").isNotNull(), digest))
    distinct = materialize(
        hashed.dropna()
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    edges = create_literal_df(
        prepared.sparkSession, [], "node BIGINT, other BIGINT, n_links BIGINT"
    )
    for vectors, count in _split_by_dimension(distinct):
        sample = (
            sample_by_hash(vectors, "digest", sample_size).toArrow().sort_by("draw")
        )
        index = fit_index(
            to_unit_matrix(sample["vector"].combine_chunks()), count, min_cosine, recall
        )
        edges = edges.union(find_cosine_edges(vectors, index, min_cosine))
    edges = materialize(edges)

    degrees = edges.groupBy(col("node").alias("id")).agg(
        F.sum("n_links").alias("degree")
    )
    components = find_connected_components(edges).toDF("id", "root")
    digest_lookup = (
        distinct.join(degrees, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(degree, 0) AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    joined = salted_lookup_join(
        hashed.drop("vector"), digest_lookup, "digest", unique="vec_id"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )


def compute_edge_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    is_query: Column,
    min_cosine: float = 0.9,
) -> float:
    """Return the fraction of the query vectors' true edges that are counted in ``clusters``.

    ``is_query`` selects the query vectors by ``vec_id``. They are compared with all rows by brute
    force, in blocks of about ``QUERIES_PER_BLOCK``. Returns 1 if they have no true edges.
    """
    n_true_edges = 0
    for vectors, _ in _split_by_dimension(
        materialize(_prepare_vectors(embeddings).dropna())
    ):
        queries = vectors.filter(is_query)
        n_blocks = ceil(queries.count() / QUERIES_PER_BLOCK)
        for block_id in range(n_blocks):
            block = queries.filter(
                pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
            ).toArrow()
            counts = vectors.mapInArrow(
                partial(_count_exact_edges, block, min_cosine), "n BIGINT"
            )
            n_true_edges += counts.select(F.sum("n")).first()[0] if len(block) else 0
    n_found_edges = clusters.filter(is_query).select(F.sum("n_links")).first()[0]
    return n_found_edges / n_true_edges if n_true_edges else 1.0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` deduplicated by id, with zero or invalid vectors set to null."""
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    deduplicated = deduplicate_by_key(rows, "vec_id", "embedding")
    return deduplicated.select(
        "vec_id", when(is_valid, col("embedding")).alias("vector")
    )


def _split_by_dimension(vectors: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield the vectors and their count for each dimension that has more than one vector."""
    dimension_counts = vectors.groupBy(size("vector")).count().filter("count > 1")
    for dimension, count in sorted(dimension_counts.collect()):
        yield vectors.filter(size("vector") == dimension), count


def _count_exact_edges(
    queries: pa.Table, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_unit_matrix(queries["vector"].combine_chunks())
    total = 0
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            rows = batch.slice(start, _ROWS_PER_MATMUL)
            is_match = to_unit_matrix(rows["vector"]) @ query_matrix.T >= min_cosine
            total += np.count_nonzero(
                is_match & (rows["vec_id"].to_numpy()[:, None] != query_ids)
            )
    yield pa.record_batch({"n": [int(total)]})
