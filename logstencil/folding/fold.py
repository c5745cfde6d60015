"""Fold groups of any size into clusters, with the same result as a single pass in ``seq`` order.

A skewed group may hold most of the input, which is too much for one task. It can be parallelized
because few rows are *state-changing* (``shaping``): they create a cluster, generalize its template
or raise its threshold. The rest only increment counts. A skewed group is therefore split into
consecutive slices that are folded speculatively in parallel. Each task first replays the known
state-changing rows that precede its slice, then folds its own rows and reports those that changed
the state.

Between two state-changing rows, identical texts go to the same cluster. Spark therefore
pre-aggregates duplicates between known state-changing rows before the shuffle, except in a group's
first pending slice.

Up to the first slice that reports a previously unknown state-changing row (``surprise``), every
task had the correct state throughout, so the slices before it are final. So is the first pending
slice, which was folded row by row. The others are rerun with the newly reported rows. Each pass
finalizes at least one slice; on log data, one to three passes finalize all of them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    every,
    expr,
    lit,
    max_by,
    row_number,
    size,
    when,
)

from logstencil.folding.single_pass import (
    RuleFactory,
    select_clusters,
    fold_once,
    with_defaults,
)
from logstencil.folding.slices import (
    FIRST_SLICE,
    SlicingResult,
    split_into_slices,
    compute_group_stats,
)
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sizing import core_count

# The target slice size is the total token count divided by the task count, clamped to this range.
MIN_SLICE_TOKENS = 1_000_000
MAX_SLICE_TOKENS = 30_000_000
_SLICES_PER_CORE = 4
_ROW_WEIGHT_EXPR = "greatest(n_tokens, 1)"
# A group's first slice blocks all the others, so it is halved this many times to keep it small.
_FIRST_SLICE_HALVINGS = 4
# A slice with more known state-changing rows than this is folded without pre-aggregation.
_MAX_KNOWN_ROWS = 256
# Slices per group in one pass (a wave). Waves start small because most state changes come early.
FIRST_WAVE = 64
WIDEST_WAVE = 4096


class FoldResult(NamedTuple):
    """The result of a fold. All DataFrames have the group keys; the first two add a ``rule`` index.

    Attributes:
        clusters: ``first_seq``, ``seeded``, the final ``text``, ``route`` and ``st``, the summed
            ``line_count`` and ``row_count``, ``took_rows`` (false for a seed with no assigned
            rows), and the adaptive threshold state ``digits`` and ``drift``.
        labels: ``seq``, ``text`` and the assigned cluster's ``first_seq`` per ``labelled`` row.
        rows: The materialized input, which can be reused without recomputation.
    """

    clusters: DataFrame
    labels: DataFrame
    rows: DataFrame


class StoredRows(NamedTuple):
    """A fold's input ``rows`` and their group statistics (``census``), both in scratch tables."""

    rows: DataFrame
    census: DataFrame


def materialize_rows(rows: DataFrame, keys: list[str]) -> StoredRows:
    """Materialize ``rows`` and their group statistics for folds by any subset of ``keys``."""
    # This sort order lets each wave use Parquet page statistics to skip the rows of other waves.
    rows = materialize(rows.sortWithinPartitions("n_tokens", "seq"))
    return StoredRows(rows, compute_group_stats(rows, keys, expr(_ROW_WEIGHT_EXPR)))


def fold_in_order(
    rows: DataFrame | StoredRows,
    keys: list[str],
    new_rules: Sequence[RuleFactory],
    seeds: DataFrame | None = None,
) -> FoldResult:
    """Fold each group in order of its unique ``seq``, once per rule.

    See :mod:`~logstencil.folding.single_pass` for the schema of ``rows``. The ``keys`` must include
    ``n_tokens`` and be non-null. ``seeds`` are initial clusters that precede all rows.
    """
    start = []
    if seeds is not None:
        start.append(seeds.withColumns({"seq": col("first_seq"), "seeded": lit(True)}))
    rows, group_stats = (
        rows if isinstance(rows, StoredRows) else materialize_rows(rows, keys)
    )
    slicing = _slice_rows(rows, keys, group_stats)
    partitions = max(core_count(rows.sparkSession), slicing.loads)
    if slicing.later_slices is not None:
        output = _fold_slices(slicing, keys, new_rules, start, partitions)
        return FoldResult(
            _aggregate_slice_clusters(select_clusters(output), keys),
            _select_assignments(output, keys),
            rows,
        )
    output = fold_once([rows, *start], keys, new_rules, partitions=partitions)
    if "labelled" in rows.columns:
        output = materialize(output)
    return FoldResult(select_clusters(output), _select_assignments(output, keys), rows)


def _slice_rows(
    rows: DataFrame, keys: list[str], group_stats: DataFrame
) -> SlicingResult:
    num_tasks = _SLICES_PER_CORE * core_count(rows.sparkSession)

    def get_target_weight(total_weight: int) -> int:
        return min(max(total_weight // num_tasks, MIN_SLICE_TOKENS), MAX_SLICE_TOKENS)

    weight = expr(_ROW_WEIGHT_EXPR)
    return split_into_slices(
        rows,
        keys,
        weight,
        get_target_weight,
        _FIRST_SLICE_HALVINGS,
        _build_slice_filter,
        group_stats,
    )


def _fold_slices(
    slicing: SlicingResult,
    keys: list[str],
    new_rules: Sequence[RuleFactory],
    start: Sequence[DataFrame],
    partitions: int,
) -> DataFrame:
    """Return each slice's fold output, from a pass in which it started with the correct state."""
    slice_keys = [*keys, "slice"]
    zero_counts = {"line_count": lit(0), "row_count": lit(0)}

    def run_pass(*parts: DataFrame) -> DataFrame:
        # Assign a group's slices to consecutive partitions so that they run in separate tasks.
        placement = F.hash(*keys) % partitions + col("turn")
        output = fold_once(
            parts, [*slice_keys, "turn"], new_rules, ["seq"], partitions, placement
        )
        return materialize(output.drop("turn"))

    def select_state_changes(output: DataFrame) -> DataFrame:
        changes = output.filter("shaping").select(
            *slice_keys, "seq", "text", "route", "st"
        )
        return changes.distinct() if len(new_rules) > 1 else changes

    first_slices = [slicing.rows.filter(col("slice") == FIRST_SLICE), *start]
    first_slice_cols = {"slice": lit(FIRST_SLICE), "turn": lit(0)}
    final_output = run_pass(
        *(part.withColumns(first_slice_cols) for part in first_slices)
    )
    # Labelled output is as large as its input, so materialize the few state changes separately.
    known_rows = materialize(
        select_state_changes(final_output).withColumn("surprise", lit(False))
    )
    queue = _build_slice_queue(
        _join_known_rows(slicing.later_slices, known_rows, keys), keys
    )
    width = FIRST_WAVE
    scan_filter = _build_slice_filter(wave := queue.filter(col("turn") <= width))
    while scan_filter is not None:
        replay_parts = [seeds.join(wave, keys) for seeds in start]
        replay_parts.append(
            known_rows.drop("slice").join(wave, keys).filter("seq < slice")
        )
        output = run_pass(
            _collapse_duplicate_rows(
                slicing.rows.filter(scan_filter).join(wave, slice_keys), keys
            ),
            *(part.withColumns(zero_counts) for part in replay_parts),
        )
        known_rows = _update_known_rows(
            known_rows, select_state_changes(output), queue, keys
        )
        queue = _build_slice_queue(
            _still_open(_join_known_rows(queue, known_rows, keys), width, keys), keys
        )
        finished_slices = wave.join(queue, slice_keys, "anti")
        width = min(width * FIRST_WAVE, WIDEST_WAVE)
        scan_filter = _build_slice_filter(wave := queue.filter(col("turn") <= width))
        if scan_filter is not None:
            output = output.join(queue, slice_keys, "anti")
            if "labelled" in slicing.rows.columns:
                # This filter lets later scans skip the labels of slices that will be rerun.
                output = output.filter(_build_slice_filter(finished_slices))
        final_output = final_output.unionByName(output)
    return final_output


def _update_known_rows(
    known_rows: DataFrame, reported_rows: DataFrame, queue: DataFrame, keys: list[str]
) -> DataFrame:
    """Replace pending slices' known rows with ``reported_rows``; flag new ones as ``surprise``."""
    old_flag = {"fresh": lit(False)}
    new_flag = {"fresh": lit(True)}
    combined = reported_rows.withColumns(new_flag).unionByName(
        known_rows.drop("surprise").withColumns(old_flag)
    )
    flagged = combined.withColumn(
        "surprise", every("fresh").over(Window.partitionBy(*keys, "seq"))
    )
    current = flagged.join(
        queue.withColumns(old_flag), [*keys, "slice", "fresh"], "anti"
    )
    return materialize(current.drop("fresh"))


def _join_known_rows(
    slices: DataFrame, known_rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each slice's ``surprise`` flag and ``known_seqs`` (null above ``_MAX_KNOWN_ROWS``)."""
    known_by_slice = known_rows.groupBy(*keys, "slice").agg(
        collect_list("seq").alias("seqs"), bool_or("surprise").alias("surprise")
    )
    seqs = coalesce("seqs", array())
    known_seqs = when(size(seqs) <= _MAX_KNOWN_ROWS, seqs)
    return slices.join(known_by_slice, [*keys, "slice"], "left").withColumn(
        "known_seqs", known_seqs
    )


def _build_slice_queue(slices: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize the pending slices, with ``turn`` numbering them from 1 within each group.

    ``known_seqs`` lists a slice's known state-changing rows, or is null if the slice must be
    folded row by row.
    """
    queue_position = row_number().over(Window.partitionBy(*keys).orderBy("slice"))
    numbered = slices.select(
        *keys, "slice", "high", queue_position.alias("turn"), "known_seqs"
    )
    return materialize(
        numbered.withColumn("known_seqs", expr("if(turn > 1, known_seqs, NULL)"))
    )


def _build_slice_filter(wave: DataFrame) -> Column | None:
    """Build a pushdown filter with one ``seq`` range per token count; None if ``wave`` is empty."""
    ranges = wave.groupBy("n_tokens").agg(F.min("slice"), F.max("high")).collect()
    predicates = [
        f"n_tokens = {n} AND seq >= {low} AND seq <= {high}" for n, low, high in ranges
    ]
    return expr(" OR ".join(predicates)) if predicates else None


def _collapse_duplicate_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregate duplicates between known state-changing rows, keeping the lowest ``seq``."""
    slice_keys = [*keys, "slice", "turn"]
    state_version = expr("size(filter(known_seqs, known -> known < seq))")
    singleton_key = expr(
        "if(NOT labelled AND NOT array_contains(known_seqs, seq), NULL, seq)"
    )
    grouped = with_defaults(rows, [*slice_keys, "known_seqs"]).groupBy(
        *slice_keys,
        "text",
        "route",
        "st",
        "labelled",
        state_version.alias("era"),
        singleton_key.alias("alone"),
    )
    count_sums = (F.sum(name).alias(name) for name in ("line_count", "row_count"))
    return grouped.agg(F.min("seq").alias("seq"), *count_sums)


def _still_open(queue: DataFrame, width: int, keys: list[str]) -> DataFrame:
    """Return the slices that are still pending after a wave.

    These are the slices beyond the wave and those at or after a group's first ``surprise``. A
    group's first queued slice is always final.
    """
    is_invalidated = bool_or("surprise").over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    return queue.withColumn("doubtful", is_invalidated).filter(
        f"turn > {width} OR turn > 1 AND doubtful"
    )


def _aggregate_slice_clusters(clusters: DataFrame, keys: list[str]) -> DataFrame:
    state_cols = ("text", "route", "st", "digits", "drift")
    return clusters.groupBy(*keys, "rule", "seeded", "first_seq").agg(
        *(max_by(name, "slice").alias(name) for name in state_cols),
        bool_or("took_rows").alias("took_rows"),
        F.sum("line_count").alias("line_count"),
        F.sum("row_count").alias("row_count"),
    )


def _select_assignments(output: DataFrame, keys: list[str]) -> DataFrame:
    return output.filter("labelled").select(*keys, "rule", "seq", "text", "first_seq")
