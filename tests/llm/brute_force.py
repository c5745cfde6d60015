"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

TextsById = dict[int, str | None]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(members) for _, members in runs)
    ]


def find_repeated_positions(
    sequences: dict[int, Sequence], width: int
) -> dict[int, set[int]]:
    """Return each sequence's positions covered by a previously seen window, in ascending key order."""
    seen: set[Hashable] = set()
    repeated = {key: set() for key in sequences}
    for key, sequence in sorted(sequences.items()):
        for start in range(len(sequence) - width + 1):
            if (window := sequence[start : start + width]) in seen:
                repeated[key].update(range(start, start + width))
            seen.add(window)
    return repeated


def remove_repeated_bytes(texts: TextsById, width: int) -> list[tuple]:
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    rows = []
    for doc_id, removed_positions in find_repeated_positions(contents, width).items():
        deduplicated = bytes(
            byte
            for pos, byte in enumerate(contents[doc_id])
            if pos not in removed_positions
        )
        rows.append(
            (
                doc_id,
                len(contents[doc_id]),
                len(removed_positions),
                positions_to_spans(removed_positions),
                deduplicated,
            )
        )
    return rows


def without_repeated_lines(
    texts: TextsById, min_lines: int, long_chars: int | None
) -> list[tuple]:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    line_numbers = {
        doc_id: [
            number for number, line in enumerate(doc_lines) if line.encode().strip()
        ]
        for doc_id, doc_lines in lines.items()
    }
    non_blank_lines = {
        doc_id: tuple(lines[doc_id][number] for number in line_numbers[doc_id])
        for doc_id in lines
    }
    run_repeats = find_repeated_positions(non_blank_lines, min_lines)
    line_repeats = find_repeated_positions(non_blank_lines, 1)
    rows = []
    for doc_id, doc_lines in lines.items():
        long_repeats = {
            pos
            for pos in line_repeats[doc_id]
            if long_chars and len(non_blank_lines[doc_id][pos]) >= long_chars
        }
        spans = positions_to_spans(run_repeats[doc_id] | long_repeats)
        removed_numbers = {
            n
            for start, stop in spans
            for n in range(
                line_numbers[doc_id][start], line_numbers[doc_id][stop - 1] + 1
            )
        }
        deduplicated = "\n".join(
            line
            for number, line in enumerate(doc_lines)
            if number not in removed_numbers
        )
        rows.append(
            (
                doc_id,
                len(non_blank_lines[doc_id]),
                len(run_repeats[doc_id] | long_repeats),
                spans,
                deduplicated,
            )
        )
    return rows


def simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(n_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > n_shingles
    )


def lowest_reachable(
    ids: Iterable[int], is_linked: Callable[[int, int], bool]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def benchmark_overlap(
    texts: TextsById, items: Iterable[tuple], width: int = 13
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    ngram_sizes, rows = set(map(len, ngram_index)), []
    for doc_id, text in texts.items():
        words = tuple(tokenize_words(text))
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                positions_to_spans(matched_positions),
                sorted(matched_item_ids),
                is_contaminated,
            )
        )
    return rows


def source_targets(sizes: dict, weights: dict, budget: float, max_copies: int) -> dict:
    targets: dict = {}
    while unallocated := [source for source in sizes if source not in targets]:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        limits = {source: max_copies * sizes[source] for source in unallocated}
        capped = {
            source: limits[source]
            for source in unallocated
            if shares[source] > limits[source]
        }
        targets |= capped or shares
    return targets


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]
