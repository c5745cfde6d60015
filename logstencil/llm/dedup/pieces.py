"""Split texts into segments so that all occurrences of a byte window can be sent to one shard.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Equal windows
have equal anchors. A *segment* (or piece) spans consecutive windows whose anchor is at the same
position; no window occurs twice within it. Each segment is one of three kinds:

* unique: only later copies share its anchor, so it contains no repeated windows;
* copy: an identical segment occurs earlier, so all of its windows are repeats;
* contested: different segments share its anchor, so an index is needed to find repeated windows.

Segments are classified by anchor and 64-bit digest, without shuffling their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from logstencil.llm.support import arrays
from logstencil.runtime.batching import group_batches

PIECES_PER_BUCKET = 250_000
_CACHE_FRIENDLY_BYTES = 1 << 17

_UNIQUE, _CONTESTED, _COPY, _NOTICE = range(4)
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("digest", "<u8"),
        ("doc_id", "<i8"),
        ("base", "<i4"),
        ("kind", "u1"),
        ("start", "<i4"),
        ("stop", "<i4"),
    ]
)


def suspect_pieces(passages: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return the copies and contested segments in ``passages`` (``doc_id, base, data``).

    A passage starts at byte ``base`` of its document and is at least ``width`` bytes long. The
    result has ``doc_id, base``, the segment's ``start`` and ``stop`` offsets in the document, and
    its ``anchor``, which is null for a copy.
    """
    n_windows = passages.select(F.sum(length("data") - width + 1)).first()[0] or 0
    expected_segments = 2 * n_windows // (width - anchor_bytes + 2)
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(expected_segments // PIECES_PER_BUCKET, 8 * n_partitions)
    # A segment's shuffle key depends on its neighbours, so sort to make task retries deterministic.
    packed_segments = passages.sortWithinPartitions("doc_id", "base").mapInArrow(
        partial(_pack_segments, width, anchor_bytes, n_buckets, PIECES_PER_BUCKET),
        "bucket BIGINT, pieces BINARY",
    )
    return packed_segments.groupBy("bucket").applyInArrow(
        _classify_bucket, "doc_id BIGINT, base INT, start INT, stop INT, anchor BIGINT"
    )


def _pack_segments(
    width: int,
    anchor_bytes: int,
    n_buckets: int,
    at_once: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split passages and serialize the segments into one row per bucket, ``at_once`` at a time."""
    small_batches = arrays.split_batches_by_bytes(
        batches, "data", _CACHE_FRIENDLY_BYTES
    )
    for group in group_batches(
        (_split_passages(batch, width, anchor_bytes) for batch in small_batches),
        at_once,
    ):
        segments, shuffle_keys = _route_segments(
            _mark_anchor_collisions(np.concatenate(group))
        )
        buckets = (arrays.combine_hashes(shuffle_keys, 0) >> 8).view(
            np.int64
        ) % n_buckets
        order = np.argsort(buckets)
        starts, sizes = arrays.find_runs(buckets[order])
        packed = arrays.to_binary_array(
            segments.take(order).tobytes(), sizes * _SEGMENT_DTYPE.itemsize
        )
        yield pa.record_batch({"bucket": buckets[order[starts]], "pieces": packed})


def _split_passages(
    passages: pa.RecordBatch, width: int, anchor_bytes: int
) -> np.ndarray:
    data = arrays.concat_bytes(passages["data"])
    lengths = arrays.byte_lengths(passages["data"])
    hashes = arrays.rolling_hashes(np.frombuffer(data, np.uint8), anchor_bytes)
    window_starts = arrays.window_starts(lengths, width)
    anchor_positions = arrays.sliding_window_argmin(hashes, width - anchor_bytes + 1)[
        window_starts
    ]
    run_starts, n_windows = arrays.find_runs(anchor_positions)
    starts = window_starts[run_starts]
    sizes = n_windows + width - 1
    offsets = arrays.offsets(lengths)
    rows = np.searchsorted(offsets, starts, "right") - 1

    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["anchor"] = hashes[anchor_positions[run_starts]]
    segments["digest"] = arrays.hash_slices(data, starts, starts + sizes)
    segments["doc_id"] = passages["doc_id"].to_numpy()[rows]
    segments["base"] = passages["base"].to_numpy()[rows]
    segments["start"] = segments["base"] + starts - offsets[rows]
    segments["stop"] = segments["start"] + sizes
    return segments


def _mark_anchor_collisions(pieces: np.ndarray) -> np.ndarray:
    """Mark segments that share an anchor as contested or copies in place, never lowering a kind."""
    order = np.argsort(pieces["anchor"])
    _, sizes = arrays.find_runs(pieces["anchor"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    sort_keys = [
        pieces[name][order] for name in ("start", "doc_id", "digest", "anchor")
    ]
    order = order[np.lexsort(sort_keys)]
    anchors = pieces["anchor"][order]
    first_occurrences, _ = arrays.find_runs(anchors, pieces["digest"][order])
    _, n_variants = arrays.find_runs(anchors[first_occurrences])
    kinds = np.full(len(order), _COPY, np.uint8)
    kinds[first_occurrences] = np.repeat(
        np.where(n_variants > 1, _CONTESTED, _UNIQUE), n_variants
    )
    pieces["kind"][order] = np.maximum(pieces["kind"][order], kinds)
    return pieces


def _route_segments(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records to shuffle and their keys, with only one record keyed by each anchor.

    Segments already known to be contested only need to be co-located with their copies, so they are
    keyed by digest and one marker represents them at their anchor. Known copies can go anywhere.
    """
    unique, contested, copies = (
        pieces[pieces["kind"] == kind] for kind in (_UNIQUE, _CONTESTED, _COPY)
    )
    anchors = np.unique(contested["anchor"])
    markers = np.zeros(len(anchors), _SEGMENT_DTYPE)
    markers["anchor"], markers["kind"] = anchors, _NOTICE
    copies = _merge_overlapping(copies)
    position_hashes = arrays.combine_hashes(
        copies["doc_id"].astype(np.uint64), copies["start"].astype(np.uint64)
    )
    shuffle_keys = np.concatenate(
        [unique["anchor"], anchors, contested["digest"], position_hashes]
    )
    return np.concatenate([unique, markers, contested, copies]), shuffle_keys


def _merge_overlapping(pieces: np.ndarray) -> np.ndarray:
    pieces = pieces.take(np.lexsort([pieces["start"], pieces["doc_id"]]))
    group_ids = np.cumsum(pieces["start"] > np.roll(pieces["stop"], 1))
    starts, sizes = arrays.find_runs(pieces["doc_id"], group_ids)
    merged = pieces.take(starts)
    merged["stop"] = pieces["stop"][starts + sizes - 1]
    return merged


def _classify_bucket(parcels: pa.Table) -> pa.Table:
    segments = np.frombuffer(
        arrays.concat_bytes(parcels["pieces"].combine_chunks()), _SEGMENT_DTYPE
    )
    is_known_copy = segments["kind"] == _COPY
    classified = _mark_anchor_collisions(segments[~is_known_copy])
    is_candidate = np.isin(classified["kind"], [_CONTESTED, _COPY])
    candidates = np.concatenate([segments[is_known_copy], classified[is_candidate]])
    columns = {
        name: candidates[name].copy() for name in ("doc_id", "base", "start", "stop")
    }
    anchors = pa.array(
        candidates["anchor"].astype(np.int64), mask=candidates["kind"] == _COPY
    )
    return pa.table({**columns, "anchor": anchors})
