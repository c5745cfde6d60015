"""Finding repeated byte windows in a bounded-size shard using the Burrows-Wheeler transform."""

import numpy as np

from logstencil.llm.support import arrays

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


def find_repeated_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the ``starts`` whose ``width``-byte window also occurs at an earlier start.

    ``starts`` must be in ascending order.
    """
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    suffix_array = build_suffix_array(symbols)
    group_ids = np.cumsum(compute_bounded_lcp(symbols[suffix_array - 1], width) < width)
    is_start = np.zeros(len(symbols), bool)
    is_start[starts] = True
    is_window = is_start[suffix_array]
    group_starts, _ = arrays.find_runs(group_ids[is_window])
    is_start[np.minimum.reduceat(suffix_array[is_window], group_starts)] = False
    return np.flatnonzero(is_start)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of 9-bit ``symbols`` by prefix doubling.

    ``symbols`` must end with a sentinel 0 that occurs nowhere else.
    """
    size, depth = len(symbols), _SYMBOLS_PER_KEY
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_slots = np.arange(size)
    while len(tied_slots):
        by_key = np.argsort(keys)
        tied = order[tied_slots] = order[tied_slots][by_key]
        starts, sizes = arrays.find_runs(keys[by_key])
        ranks[tied] = np.repeat(tied_slots[starts], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied_slots = tied_slots[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth *= 2
    return order


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from ``bwt``, capping values at ``limit``.

    Each entry is the number of leading symbols that a sorted suffix shares with its predecessor.

    No text comparisons are needed (Beller, Gog, Ohlebusch and Schnattinger, 2013). Suffixes with a
    common prefix form an interval, and prepending a symbol to the prefix maps that interval to
    another. Intervals are expanded breadth first, so a boundary that first appears for prefixes of
    ``length + 1`` symbols separates suffixes whose LCP is exactly ``length``. Only intervals that
    add a new boundary are expanded further, and the search stops at ``limit``.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _build_occurrence_links(bwt)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(limit):
        sizes = highs - lows
        rows = arrays.expand_ranges(lows, sizes)
        # Intervals at one level are disjoint, so separately sorted bounds still pair up correctly.
        lows = np.sort(lf_mapping[rows[prev_occurrence[rows] < np.repeat(lows, sizes)]])
        highs = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(highs, sizes)]])
            + 1
        )
        is_new = lcp[highs] == limit
        lows, highs = lows[is_new], highs[is_new]
        lcp[highs] = length
    return lcp[:-1]


def _build_occurrence_links(
    bwt: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's LF mapping and the previous and next rows with the same symbol."""
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    is_same = bwt[by_symbol[:-1]] == bwt[by_symbol[1:]]
    earlier = by_symbol[:-1][is_same]
    later = by_symbol[1:][is_same]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[later], next_occurrence[earlier] = earlier, later
    return lf_mapping, prev_occurrence, next_occurrence
