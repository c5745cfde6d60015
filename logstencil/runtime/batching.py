"""Group a task's input batches by row count."""

from collections.abc import Iterable, Iterator, Sized
from typing import TypeVar

Batch = TypeVar("Batch", bound=Sized)


def group_batches(batches: Iterable[Batch], min_rows: int) -> Iterator[list[Batch]]:
    """Group consecutive batches, flushing at ``min_rows`` rows. The last group may be smaller."""
    group, row_count = [], 0
    for batch in batches:
        group.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield group
            group, row_count = [], 0
    if group:
        yield group
