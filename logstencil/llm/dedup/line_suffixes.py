"""A distributed suffix array over sequences of line ids, using only DataFrame operations.

A suffix is a row ``doc_id, pos, remaining``: it starts at line ``pos`` and has ``remaining`` lines.
Its ``rank`` is the number of smaller suffixes, so equal suffixes have the same rank. ``size`` is
the number of suffixes with that rank.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from logstencil.llm.support.frames import with_prefix_sum
from logstencil.operators.lookups import salted_lookup_join
from logstencil.runtime.scratch import materialize

MAX_GROUP_ROWS = 20_000
_HASH_BLOCK_BITS = 16
_SUFFIX_COLUMNS = ["doc_id", "pos", "remaining", "chars", "history"]


def sort_suffixes(lines: DataFrame) -> DataFrame:
    """Rank the suffixes of ``doc_id, pos, remaining, hash, chars`` by prefix doubling.

    A line is identified by ``hash, chars``. Each pass orders the suffixes that are still tied by
    the rank of the suffix ``depth`` lines ahead, which doubles the sorted depth (Manber and Myers,
    1993). The result has ``rank``, ``size`` and ``history``, the ranks at depths 1, 2, 4, ...
    """
    initial = lines.withColumns(
        {
            "history": array().cast("array<bigint>"),
            "rank": lit(0).cast("long"),
            "next": struct("hash", "chars"),
        }
    )
    ranked = _split_large_groups(
        initial, shiftright("next.hash", 64 - _HASH_BLOCK_BITS)
    )
    depth = 1
    while True:
        next_rank = lead("rank", depth).over(
            Window.partitionBy("doc_id").orderBy("pos")
        )
        suffixes = materialize(
            ranked.withColumns(
                {
                    "history": array_append("history", col("rank")),
                    "next": when(col("remaining") > depth, next_rank).otherwise(-1),
                }
            )
        )
        is_tied = (col("size") > 1) & (col("remaining") >= depth)
        tied = suffixes.filter(is_tied)
        is_large = col("size") > MAX_GROUP_ROWS
        should_continue, has_large = tied.select(
            F.max("next") >= 0, bool_or(is_large)
        ).first()
        if not should_continue:
            return suffixes.drop("next")
        parts = [suffixes.filter(~is_tied), _split_small_groups(tied.filter(~is_large))]
        if has_large:
            parts.append(
                _split_large_groups(tied.filter(is_large), _get_rank_block("next"))
            )
        ranked = reduce(
            DataFrame.union,
            (part.select(*_SUFFIX_COLUMNS, "rank", "size") for part in parts),
        )
        depth *= 2


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return ``rank, size, remaining, chars, first, lcp`` for each distinct suffix.

    ``first`` is the position of its first occurrence, and ``lcp`` is the length in lines of its
    longest common prefix with the preceding suffix in sort order. Two suffixes share ``2^k`` lines
    if their ranks at that depth match, so each pair advances by the largest such power until none
    matches. This takes one pass per set bit of ``lcp``.
    """
    first = F.min(struct("doc_id", "pos", "remaining", "chars", "history")).alias(
        "first"
    )
    distinct = materialize(
        suffixes.groupBy("rank", "size").agg(first).select("*", "first.*")
    )
    predecessors = distinct.selectExpr(
        "rank + size AS rank",
        "doc_id AS other_id",
        "pos AS other_pos",
        "history AS other_history",
    )
    pairs = distinct.join(predecessors, "rank").withColumn("lcp", lit(0))
    histories = suffixes.select("doc_id", "pos", "history")
    lcp_parts = []
    while True:
        pairs = materialize(_skip_shared_lines(pairs).filter("lcp > 0"))
        # After a step of one line the next line differs, or the ranks at depth 2 would match.
        lcp_parts.append(pairs.filter("step <= 1").select("rank", "lcp"))
        if (pairs := pairs.filter("step > 1")).isEmpty():
            break
        pairs = pairs.join(histories, ["doc_id", "pos"], "left").join(
            histories.toDF("other_id", "other_pos", "other_history"),
            ["other_id", "other_pos"],
            "left",
        )
    entries = distinct.join(reduce(DataFrame.union, lcp_parts), "rank", "left").fillna(
        {"lcp": 0}
    )
    first_position = struct("doc_id", "pos").alias("first")
    return entries.select("rank", "size", "remaining", "chars", first_position, "lcp")


def find_duplicate_runs(suffixes: DataFrame, min_lengths: Column) -> DataFrame:
    """Return ``doc_id, start, stop`` for all but the first occurrence of each maximal repeated run.

    For each value in ``min_lengths``, which may depend on the ``chars`` of a run's first line, the
    suffix array is split into intervals in which adjacent suffixes share at least that many lines.
    The minimum ``lcp`` within an interval is the length of the run that starts all its suffixes.
    """
    entries = materialize(
        build_lcp_array(suffixes)
        .withColumn("floor", explode(min_lengths))
        .filter("remaining >= floor")
        .withColumns(
            {"opens": expr("int(lcp < floor)"), "block": _get_rank_block("rank")}
        )
    )
    numbered = with_prefix_sum(entries, "opens", "rank", "block", ["floor"])
    members = materialize(
        numbered.withColumn("interval", expr("array(floor, before + opens)"))
    )
    intervals = members.groupBy("interval").agg(
        F.min("first").alias("original"),
        F.min(expr("if(opens = 1, remaining, lcp)")).alias("length"),
        F.sum("size").alias("occurrences"),
    )
    repeats = intervals.filter("occurrences > 1").drop("occurrences")
    runs = salted_lookup_join(members, repeats, "interval", unique="rank").filter(
        "length IS NOT NULL"
    )
    runs_by_rank = runs.groupBy("rank").agg(
        collect_list(struct("original", "length")).alias("runs")
    )
    joined = salted_lookup_join(
        suffixes.select("doc_id", "pos", "rank"), runs_by_rank, "rank", "doc_id"
    )
    duplicates = joined.select("*", inline("runs")).filter(
        "original != struct(doc_id, pos)"
    )
    return duplicates.selectExpr("doc_id", "pos AS start", "pos + length AS stop")


def _split_small_groups(tied: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("rank").orderBy("next")
    rank = col("rank") + F.rank().over(rank_window) - 1
    size = count("*").over(Window.partitionBy("rank", "next"))
    return tied.select(*_SUFFIX_COLUMNS, rank.alias("rank"), size.alias("size"))


def _split_large_groups(tied: DataFrame, block: Column) -> DataFrame:
    """Re-rank groups too large for one task, using a blockwise prefix sum of subgroup sizes."""
    subgroups = materialize(tied.groupBy("rank", "next").agg(count("*").alias("size")))
    offsets = with_prefix_sum(
        subgroups.withColumn("block", block), "size", "next", "block", ["rank"]
    )
    join_key = struct("rank", "next").alias("part")
    ranks = offsets.select(join_key, expr("rank + before AS rank"), "size")
    return salted_lookup_join(
        tied.select(*_SUFFIX_COLUMNS, join_key), ranks, "part", unique="doc_id"
    ).drop("part")


def _skip_shared_lines(pairs: DataFrame) -> DataFrame:
    matching_levels = (
        "size(filter(zip_with(history, other_history, (a, b) -> a = b), same -> same))"
    )
    with_step = pairs.withColumn(
        "step", expr(f"shiftleft(1, greatest({matching_levels}, 0)) >> 1")
    )
    return with_step.selectExpr(
        "rank",
        "step",
        "lcp + step AS lcp",
        "doc_id",
        "pos + step AS pos",
        "other_id",
        "other_pos + step AS other_pos",
    )


def _get_rank_block(rank: str) -> Column:
    return expr(f"{rank} DIV {MAX_GROUP_ROWS}")
