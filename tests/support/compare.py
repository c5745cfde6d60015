"""Helpers for comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    # Scale by (1 + epsilon) so that short binary fractions do not land exactly on a rounding tie.
    return float(f"{value * (1 + 1e-12):.9g}") if isinstance(value, float) else value


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(rows)


def assert_same_rows(actual, expected) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, to_tuples(rows))) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(unexpected)} surplus, {len(missing)} lacking"


def read_part_files(output_dir: Path) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(output_dir.glob("part-*"))
    )
