"""Metrics for template tables, i.e. any DataFrame with ``template`` and ``line_count``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from logstencil.functions.log_types import LOG_TYPES
from logstencil.functions.ratios import ratio_or_zero, rounded_ratio
from logstencil.functions.text import count_wildcards
from logstencil.operators.lines import tokenize_templates
from logstencil.operators.ranking import top_n_per_group
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize
from logstencil.settings import MiningSettings


def sum_counts_by_text(
    templates: DataFrame, by: Sequence[str] = ("log_type",)
) -> DataFrame:
    """Sum ``line_count`` per group and template text."""
    return templates.groupBy(*by, "template").agg(
        F.sum("line_count").alias("line_count")
    )


def get_most_frequent(
    templates: DataFrame, count: int, by: Sequence[str] = ("log_type",)
) -> DataFrame:
    """Return the ``count`` most frequent rows per group with their ``rank``, breaking ties by text."""
    ranked = top_n_per_group(templates, by, [desc("line_count"), "template"], count)
    return ranked.select(*by, "rank", "template", "line_count")


def compute_top_coverage(
    templates: DataFrame, count: int, by: Sequence[str] = ("log_type",)
) -> DataFrame:
    """Compute the share of each group's lines covered by its ``count`` most frequent templates.

    Returns ``num_templates, total_lines, top_lines, coverage_pct`` per group.
    """
    top_counts = get_most_frequent(templates, count, by).select(
        *by, col("line_count").alias("top_lines")
    )
    combined = templates.select(*by, "line_count").unionByName(
        top_counts, allowMissingColumns=True
    )
    totals = combined.groupBy(*by).agg(
        F.count("line_count").alias("num_templates"),
        F.sum("line_count").alias("total_lines"),
        F.sum("top_lines").alias("top_lines"),
    )
    return totals.withColumn(
        "coverage_pct", expr("try_divide(100D * top_lines, total_lines)")
    )


def _token_count_aggregates() -> list[Column]:
    line_count = col("line_count")
    return [
        F.sum(line_count * col("n_tokens")).alias("total_tokens"),
        F.sum(line_count * count_wildcards("tokens")).alias("wildcard_tokens"),
    ]


def compute_wildcard_ratios(
    templates: DataFrame, by: Sequence[str] = ("log_type",)
) -> DataFrame:
    """Measure over-merging per group as the line-weighted share of tokens that are wildcards."""
    totals = tokenize_templates(templates).groupBy(*by).agg(*_token_count_aggregates())
    return totals.withColumn(
        "wildcard_ratio", ratio_or_zero("wildcard_tokens", "total_tokens")
    )


def summarize_mining(templates: DataFrame, grid: Sequence[MiningSettings]) -> DataFrame:
    """Return compression metrics for every log type and setting, including those without lines.

    ``templates`` must have ``setting``, an index into ``grid``. Blank messages, which mining groups
    under the empty template, count toward ``total_lines`` and ``compression_ratio`` only.
    """
    combinations = create_literal_df(
        templates.sparkSession,
        [
            (t, index, s.depth, s.threshold)
            for t in LOG_TYPES
            for index, s in enumerate(grid)
        ],
        "log_type STRING, setting INT, depth INT, st DOUBLE",
    )
    totals = (
        tokenize_templates(templates)
        .groupBy("log_type", "setting")
        .agg(
            F.sum("line_count").alias("total_lines"),
            expr("sum(line_count) FILTER (WHERE n_tokens > 0) AS mined_lines"),
            expr("count_if(n_tokens > 0) AS num_templates"),
            *_token_count_aggregates(),
        )
    )
    return (
        combinations.join(totals, ["log_type", "setting"], "left")
        .fillna(0)
        .select(
            "log_type",
            "depth",
            "st",
            "total_lines",
            "mined_lines",
            "num_templates",
            rounded_ratio("total_lines", "num_templates", 1).alias("compression_ratio"),
            rounded_ratio("wildcard_tokens", "total_tokens", 4).alias("wildcard_ratio"),
        )
    )


def compare_template_counts(**tables: DataFrame) -> DataFrame:
    """Pivot line counts per log type and template into one column per table, with 0 if absent."""
    tagged = [
        table.select("log_type", "template", "line_count", lit(name).alias("side"))
        for name, table in tables.items()
    ]
    sums = [
        expr(f"sum(if(side = '{name}', line_count, 0)) AS {name}") for name in tables
    ]
    return reduce(DataFrame.union, tagged).groupBy("log_type", "template").agg(*sums)


def compare_runs(exports: DataFrame) -> DataFrame:
    """Diff each run's templates against the previous run; ``change`` is new, gone or kept."""
    runs = exports.selectExpr("sort_array(collect_set(run_ts)) AS runs").selectExpr(
        """inline(transform(runs, (run_ts, i) -> (run_ts, get(runs, i - 1), get(runs, i + 1))))
           AS (run_ts, earlier_run, later_run)"""
    )
    stacked = exports.join(materialize(runs), "run_ts").selectExpr(
        "log_type",
        "template",
        """stack(2, nvl2(earlier_run, run_ts, NULL), line_count, NULL,
                    later_run, NULL, line_count) AS (run_ts, now, before)""",
    )
    grouped = stacked.filter("run_ts IS NOT NULL").groupBy(
        "run_ts", "log_type", "template"
    )
    return grouped.agg(
        expr("coalesce(sum(now), 0) AS line_count"),
        expr("coalesce(sum(before), 0) AS previous_count"),
        expr("""CASE WHEN count(before) = 0 THEN 'new' WHEN count(now) = 0 THEN 'gone'
                       ELSE 'kept' END AS change"""),
    )
