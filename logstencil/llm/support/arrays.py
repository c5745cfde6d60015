"""NumPy and Arrow building blocks for the work inside a task.

Many short sequences are handled at once, as one flat array and the length of each sequence.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BATCH_BYTES = 1 << 20

# Odd multipliers with well-mixed bits.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` exceeds ``max_bytes`` by less than one value."""
    for batch in batches:
        for part in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[part]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive slices whose sizes exceed ``limit`` by less than one item."""
    starts, _ = find_runs(offsets(sizes)[:-1] // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value; 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> bytes:
    """All string or binary values back to back."""
    data = pa.concat_arrays([values.drop_null()]).buffers()[2]
    return data.to_pybytes() if data else b""


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(data: bytes, lengths: np.ndarray) -> pa.BinaryArray:
    """Cut bytes into values of the given lengths."""
    bounds = pa.array(offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, bounds, pa.py_buffer(data)]
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence starts in the flat array, followed by where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which no key changes."""
    size = len(keys[0])
    changes = np.zeros(size, dtype=bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=size)


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """The flat positions at which ``width`` elements of a single sequence start."""
    return expand_ranges(offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols. A single symbol is its own hash."""
    return _reduce_windows(symbols.astype(np.uint64, copy=False), width, combine_hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """The position of the least of every ``width`` consecutive hashes.

    Hashes are ranked by their upper half and the leftmost wins a tie, so equal windows always
    choose the same offset.
    """
    tagged = hashes >> 32 << 32
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    return (_reduce_windows(tagged, width, np.minimum) & 0xFFFFFFFF).view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    mixed = left * _HASH_COMBINE_MULTIPLIER
    mixed += right
    mixed ^= mixed >> 31
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed


def hash_slices(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """The XXH64 of each ``data[start:stop]``."""
    pieces = (
        data[start:stop] for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    return np.fromiter(
        map(xxh64_intdigest, pieces, repeat(seed)), np.uint64, len(starts)
    )


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every window from two overlapping smaller ones, in logarithmically many steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
