"""Exact substring deduplication: remove all but the first occurrence of each long byte string.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A single
corpus-wide suffix array is expensive to distribute, so the work is split into three steps:

1. :mod:`pieces` groups all windows by an anchor that equal windows share. Segments with a unique
   anchor are filtered out, and identical segments are deduplicated to their first occurrence.
2. The remaining segments are hash-partitioned by anchor into small shards. :mod:`bwt` finds each
   shard's repeated windows by interval expansion, which stops at the minimum length.
3. If an anchor has too many segments for one shard, both steps are repeated on them with longer
   anchors. In the final pass the anchor is the whole window, so no shard is ever oversized.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from logstencil.llm.dedup.bwt import find_repeated_windows
from logstencil.llm.dedup.pieces import suspect_pieces
from logstencil.llm.support import arrays
from logstencil.llm.support.frames import (
    total_span_length,
    select_document_texts,
    with_spans,
)
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize

PASSAGE_WINDOWS = 1 << 16
MAX_PIECES_PER_ANCHOR = 2_000
PIECES_PER_SHARD = 1_000
_ANCHOR_FRACTIONS = (0.32, 0.64, 0.9, 1.0)


def remove_repeated_substrings(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeats, returning ``doc_id, n_bytes, n_removed, spans, kept`` per document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` window that also occurs
    earlier, either in a document with a lower id or in the same document (overlaps included).
    ``spans`` holds the maximal half-open ranges of removed bytes and ``kept`` holds the remaining
    bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Among
    identical documents, the lowest id keeps the text. Rows with a null id are dropped, and
    duplicate ids count once. Long texts are not truncated, extra columns are ignored regardless of
    name, and empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    contents = select_document_texts(documents).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    annotated = with_spans(
        contents, materialize(_find_repeated_ranges(contents, min_bytes))
    )
    annotated = annotated.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        col("data").alias("kept"),
    )
    return annotated.mapInArrow(_remove_byte_spans, annotated.schema.toNullable())


def _find_repeated_ranges(contents: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, start, stop`` ranges whose union covers exactly the repeated windows."""
    passages = _split_into_passages(contents, width)
    range_dfs = []
    for anchor_fraction in _ANCHOR_FRACTIONS:
        candidates = materialize(
            suspect_pieces(passages, width, ceil(anchor_fraction * width))
        )
        range_dfs.append(
            candidates.filter("anchor IS NULL").select("doc_id", "start", "stop")
        )
        segments = materialize(
            _extract_segment_bytes(candidates.filter("anchor IS NOT NULL"), passages)
        )
        skewed_anchors = segments.groupBy("anchor").agg(count("*").alias("crowd"))
        skewed_anchors = materialize(
            skewed_anchors.filter(col("crowd") > MAX_PIECES_PER_ANCHOR)
        )
        n_shards = segments.count() // PIECES_PER_SHARD + 1
        if anchor_fraction == 1 or skewed_anchors.isEmpty():
            range_dfs.append(_search_shards(segments, n_shards, width))
            break
        segments = lookup_join(segments, skewed_anchors, "anchor", unique="data")
        range_dfs.append(
            _search_shards(segments.filter("crowd IS NULL"), n_shards, width)
        )
        passages = materialize(
            segments.filter("crowd IS NOT NULL").select("doc_id", "base", "data")
        )
    return reduce(DataFrame.union, range_dfs)


def _split_into_passages(contents: DataFrame, width: int) -> DataFrame:
    """Return bounded, overlapping passages ``doc_id, base, data``; each window is in exactly one."""
    last_window_start = length("data") - width
    base_offsets = explode(sequence(lit(0), last_window_start, lit(PASSAGE_WINDOWS)))
    passage_data = substring("data", col("base") + 1, PASSAGE_WINDOWS + width - 1)
    exploded = contents.filter(last_window_start >= 0).withColumn("base", base_offsets)
    return exploded.select("doc_id", "base", passage_data.alias("data"))


def _extract_segment_bytes(pieces: DataFrame, passages: DataFrame) -> DataFrame:
    """Slice each segment's bytes from its passage, returning ``anchor, doc_id, base, data``."""
    segments_by_passage = pieces.groupBy("doc_id", "base").agg(
        collect_list(struct("anchor", "start", "stop")).alias("wanted")
    )
    joined = passages.join(segments_by_passage, ["doc_id", "base"]).select(
        "*", inline("wanted")
    )
    return joined.selectExpr(
        "anchor",
        "doc_id",
        "start AS base",
        "substring(data, start - base + 1, stop - start) data",
    )


def _search_shards(pieces: DataFrame, n_shards: int, width: int) -> DataFrame:
    shard = pmod(xxhash64("anchor"), lit(n_shards)).alias("shard")
    shards = pieces.select(shard, "doc_id", "base", "data").groupBy("shard")

    def search_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("base", "ascending")])
        contents = pieces["data"].combine_chunks()
        lengths = arrays.byte_lengths(contents)
        window_starts = arrays.window_starts(lengths, width)
        repeated = find_repeated_windows(
            arrays.concat_bytes(contents), window_starts, width
        )
        offsets = arrays.offsets(lengths)
        rows = np.searchsorted(offsets, repeated, "right") - 1
        run_starts, run_lengths = arrays.find_runs(
            rows, repeated - np.arange(len(repeated))
        )
        rows = rows[run_starts]
        starts = pieces["base"].to_numpy()[rows] + repeated[run_starts] - offsets[rows]
        doc_ids = pieces["doc_id"].to_numpy()[rows]
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts,
                "stop": starts + run_lengths + width - 1,
            }
        )

    return shards.applyInArrow(search_shard, "doc_id BIGINT, start BIGINT, stop BIGINT")


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "kept"):
        data = np.frombuffer(arrays.concat_bytes(batch["kept"]), np.uint8)
        lengths = batch["n_bytes"].to_numpy()
        starts, stops = (
            bound.to_numpy() for bound in batch["spans"].flatten().flatten()
        )
        doc_offsets = np.repeat(
            arrays.offsets(lengths)[:-1], arrays.list_lengths(batch["spans"])
        )
        # Spans within a document are never adjacent, but they can be across a document boundary.
        deltas = np.zeros(len(data) + 1, np.int8)
        deltas[doc_offsets + starts] += 1
        deltas[doc_offsets + stops] -= 1
        kept_bytes = data[np.cumsum(deltas[:-1], dtype=np.int8) == 0].tobytes()
        kept_column = arrays.to_binary_array(
            kept_bytes, lengths - batch["n_removed"].to_numpy()
        )
        yield batch.drop_columns("kept").append_column("kept", kept_column)
