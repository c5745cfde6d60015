"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from logstencil.llm.dedup.bk_trees import FINGERPRINT_BITS, find_hamming_edges
from logstencil.llm.support import arrays
from logstencil.llm.support.frames import select_document_texts, exclude_documents
from logstencil.llm.support.words import LOWERCASE_TABLE, TokenizedBatch
from logstencil.operators.graphs import find_connected_components
from logstencil.operators.lookups import salted_lookup_join
from logstencil.runtime.scratch import materialize

_HASH_SEED = 42


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, fingerprint, component_id`` per document.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the document's
    shingles (sequences of ``shingle_words`` words, ASCII-lowercased). Fingerprints within Hamming
    distance ``max_bits`` are linked, and ``component_id`` is the lowest id in the connected
    component.

    A text with fewer words is a single shingle. Null, empty and blank texts have fingerprint 0 and
    therefore form one cluster. Rows with a null id are dropped, and duplicate ids count once. Tied
    bits are 0. Long texts are not truncated, extra columns are ignored regardless of name, and
    empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_bits < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_bits from 0 to {FINGERPRINT_BITS - 1}"
        )
    hashed = select_document_texts(documents).mapInArrow(
        partial(_compute_fingerprints, shingle_words),
        "doc_id BIGINT, fingerprint BIGINT",
    )
    doc_fingerprints = materialize(hashed)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    roots = find_connected_components(
        find_hamming_edges(distinct_fingerprints, max_bits)
    ).toDF("id", "root")
    components = distinct_fingerprints.join(roots, "id", "left").select(
        "fingerprint", coalesce("root", "id").alias("component_id")
    )
    clusters = salted_lookup_join(
        doc_fingerprints, components, "fingerprint", unique="doc_id"
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one row, with all columns, for the lowest id in each :func:`cluster_by_simhash` cluster."""
    clusters = cluster_by_simhash(documents, shingle_words, max_bits)
    return exclude_documents(documents, clusters.filter("doc_id != component_id"))


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text"):
        hashes, counts = _hash_shingles(
            TokenizedBatch(batch["text"], LOWERCASE_TABLE), shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": _compute_majority_bits(hashes, counts),
            }
        )


def _hash_shingles(
    words: TokenizedBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all space-joined shingles and the shingle count per text."""
    padded_words = pc.binary_join_element_wise(words.flat, "", " ")
    offsets = arrays.offsets(arrays.byte_lengths(padded_words))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = arrays.expand_ranges(arrays.offsets(words.counts)[:-1], counts)
    stops = offsets[first_words + np.repeat(widths, counts)] - 1
    return (
        arrays.hash_slices(
            arrays.concat_bytes(padded_words), offsets[first_words], stops, _HASH_SEED
        ),
        counts,
    )


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counting one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histogram_offsets = arrays.parent_indices(counts) * 256
    majority = np.empty((len(counts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(counts)
        )
        bit_counts = histograms.reshape(-1, 256) @ byte_to_bits
        majority[:, byte_index] = np.packbits(2 * bit_counts > counts[:, None])
    return majority.view(np.int64).ravel()
