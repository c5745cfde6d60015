"""Split skewed groups into consecutive ``seq`` ranges."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logstencil.runtime.scratch import materialize

FIRST_SLICE = -(2**63)
_MAX_WEIGHT_FACTOR = 3


class SlicingResult(NamedTuple):
    """The result of :func:`split_into_slices`.

    Attributes:
        rows: The input rows plus ``slice``, the lower bound of each row's ``seq`` range.
        later_slices: The keys, ``slice`` and maximum ``seq`` (``high``) of every slice except each
            group's first; None if no group was split.
        loads: The total weight divided by the target weight, rounded down.
        census: Materialized per-slice statistics: the keys, ``slice``, ``low``, ``high`` and
            ``weight``.
    """

    rows: DataFrame
    later_slices: DataFrame | None
    loads: int
    census: DataFrame


def _compute_slice_stats(
    sliced_rows: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    return sliced_rows.groupBy(*keys, "slice").agg(
        F.min("seq").alias("low"),
        F.max("seq").alias("high"),
        F.sum(weight).alias("weight"),
    )


def compute_group_stats(
    rows: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Materialize each group's ``seq`` range and total weight, treating it as a single slice."""
    return materialize(
        _compute_slice_stats(rows.withColumn("slice", lit(FIRST_SLICE)), keys, weight)
    )


def _roll_up_group_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_fns = {"low": F.min, "high": F.max, "weight": F.sum}
    if set(stats.columns) == {*keys, "slice", *agg_fns}:
        return stats
    grouped = stats.groupBy(*keys, "slice")
    return materialize(
        grouped.agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
    )


def _build_match_all_filter(slices: DataFrame) -> Column | None:
    return None if slices.isEmpty() else lit(True)


def split_into_slices(
    rows: DataFrame,
    keys: Sequence[str],
    weight: Column,
    get_target_weight: Callable[[int], int],
    first_halvings: int = 0,
    build_filter: Callable[[DataFrame], Column | None] = _build_match_all_filter,
    stats: DataFrame | None = None,
) -> SlicingResult:
    """Split groups into slices that each weigh about ``get_target_weight(total_weight)``.

    No multi-row slice exceeds three times the target. An oversized range is split into equal-width
    ranges, and any that remain oversized because ``seq`` is skewed are split again. The rows are
    never shuffled, but each iteration scans their keys, so they should be materialized.
    ``build_filter`` can prune that scan: it returns a predicate that matches all rows of the given
    slices, or None if there are no slices.

    The first range of a split group is halved ``first_halvings`` times, so its slices start small
    and double in size up to the target.

    Passing ``stats`` from :func:`compute_group_stats`, grouped by ``keys`` or a superset of them,
    avoids the initial scan.
    """
    slice_keys = [*keys, "slice"]
    stats = (
        compute_group_stats(rows, keys, weight)
        if stats is None
        else _roll_up_group_stats(stats, keys)
    )
    rows = rows.withColumn("slice", lit(FIRST_SLICE))
    total_weight, max_weight = stats.selectExpr(
        "nvl(sum(weight), 0)", "nvl(max(weight), 0)"
    ).first()
    target = get_target_weight(total_weight)
    if max_weight <= _MAX_WEIGHT_FACTOR * target:
        return SlicingResult(rows, None, total_weight // target, stats)

    is_oversized = expr(f"weight > {_MAX_WEIGHT_FACTOR * target} AND low < high")
    pow2_offset = "shiftleft(1L, length(bin(seq - low)) - 1)"
    slice_start = expr(f"""CASE
        WHEN seq - pmod(seq, width) > low THEN seq - pmod(seq, width)
        WHEN slice = {FIRST_SLICE} AND seq > low
            AND {pow2_offset} >= shiftright(width, {first_halvings}) THEN low + {pow2_offset}
        ELSE slice END""")
    while (
        scan_filter := build_filter(oversized := stats.filter(is_oversized))
    ) is not None:
        split_widths = oversized.withColumn(
            "pieces", expr(f"weight div {target}")
        ).selectExpr(
            *slice_keys, "low", "greatest(1, high div pieces - low div pieces) AS width"
        )
        resliced = rows.join(split_widths, slice_keys, "left").withColumn(
            "slice", slice_start
        )
        new_stats = _compute_slice_stats(
            resliced.filter(scan_filter).filter("width IS NOT NULL"), keys, weight
        )
        stats = materialize(stats.filter(~is_oversized).unionByName(new_stats))
        rows = resliced.drop("low", "width")
    later_slices = stats.filter(col("slice") != FIRST_SLICE).select(*slice_keys, "high")
    return SlicingResult(rows, later_slices, total_weight // target, stats)
