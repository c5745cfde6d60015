"""Derive templates by order-independent aggregation of the tokens common to a group of lines."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit, posexplode, when

from logstencil.functions.text import WILDCARD
from logstencil.operators.lines import deduplicate_lines, with_tokens
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups

# Groups with more tokens than this are split using joins until each subgroup fits in one task.
TOKENS_PER_TASK = 500_000
_CLUSTER_KEYS = ["log_type", "cluster_seq"]


def generalize_lines(distinct_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a template for each group of equal-length lines, with wildcards where they differ.

    ``distinct_lines`` has ``tokens, line_count, first_seq``. Returns the keys with ``template``,
    ``line_count``, ``first_seq`` and ``variety``, the distinct token count per position.
    Every step uses partial aggregation, so groups can be arbitrarily large.
    """
    exploded = distinct_lines.select(
        "*", posexplode("tokens").alias("position", "token")
    )
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        F.min("first_seq").alias("first_seq"),
    ]
    position_stats = (
        exploded.groupBy(*keys, "position", "token")
        .agg(*agg_exprs)
        .groupBy(*keys, "position")
        .agg(*agg_exprs, F.count("*").alias("variety"), F.min("token").alias("token"))
        .withColumn(
            "token", when(col("variety") == 1, col("token")).otherwise(WILDCARD)
        )
    )
    groups = position_stats.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(position, token, variety))) AS cells"),
        F.max("line_count").alias("line_count"),
        F.min("first_seq").alias("first_seq"),
    )
    template = array_join("cells.token", " ").alias("template")
    return groups.select(*keys, template, "line_count", "first_seq", "cells.variety")


def split_overmerged(assignments: DataFrame) -> DataFrame:
    """Split clusters until at most a third of each template's positions are wildcards.

    A group over the limit is split by the token at its lowest-cardinality wildcard position,
    the leftmost on ties. ``assignments`` has ``log_type, cluster_seq, seq, masked_line``; the
    result has ``log_type, cluster_seq, first_seq, template, line_count``.
    """
    keys = ["part", *_CLUSTER_KEYS]
    members = deduplicate_lines(assignments, _CLUSTER_KEYS).withColumn("part", lit(""))
    results = []
    while True:
        members = materialize(members.drop("tokens"))
        group_sizes = members.groupBy(*keys).agg(F.sum("n_tokens").alias("size"))
        large_group_keys = materialize(
            group_sizes.filter(col("size") > TOKENS_PER_TASK).select(*keys)
        )
        small_group_rows = members.join(large_group_keys, keys, "anti")
        results.append(
            map_sorted_groups(
                small_group_rows.select(
                    *keys, "first_seq", "masked_line", "line_count"
                ),
                keys,
                ["first_seq"],
                _split_in_memory,
                "first_seq BIGINT, template STRING, line_count BIGINT",
            )
        )
        if large_group_keys.isEmpty():
            return reduce(DataFrame.unionByName, results).drop("part")
        members = with_tokens(members.join(large_group_keys, keys, "semi"))
        groups = materialize(generalize_lines(members, keys))
        is_overmerged = expr("3 * size(array_remove(variety, 1)) > size(variety)")
        results.append(groups.filter(~is_overmerged).drop("variety"))
        split_positions = groups.filter(is_overmerged).selectExpr(
            *keys,
            "first_seq AS parent",
            "int(array_position(variety, array_min(array_remove(variety, 1)))) AS cut",
        )
        subgroup_key = expr("concat(parent, ' ', element_at(tokens, cut))")
        members = (
            members.join(split_positions, keys)
            .withColumn("part", subgroup_key)
            .drop("parent", "cut")
        )


def _split_in_memory(rows: Iterator[tuple]) -> Iterator[tuple]:
    groups = [[(first_seq, line.split(" "), count) for first_seq, line, count in rows]]
    while groups:
        group = groups.pop()
        first_seqs, lines, counts = zip(*group)
        cardinalities = [len(set(column)) for column in zip(*lines)]
        wildcard_cardinalities = [n for n in cardinalities if n > 1]
        if 3 * len(wildcard_cardinalities) > len(cardinalities):
            split_pos = cardinalities.index(min(wildcard_cardinalities))
            subgroups = defaultdict(list)
            for member, tokens in zip(group, lines):
                subgroups[tokens[split_pos]].append(member)
            groups.extend(subgroups.values())
        else:
            template = [
                token if n == 1 else WILDCARD
                for token, n in zip(lines[0], cardinalities)
            ]
            yield first_seqs[0], " ".join(template), sum(counts)
