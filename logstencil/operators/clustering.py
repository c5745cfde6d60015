"""Cluster log lines into templates in arrival order.

Each line is routed to a tree leaf by its token count and route. It is assigned to the most similar
cluster in that leaf if it matches enough of the template's constants, and the mismatched positions
become wildcards. Otherwise it creates a new cluster. A cluster is identified by ``first_seq``, the
``seq`` of the line that created it.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, length, lit, octet_length, when

from logstencil.folding.fold import StoredRows, fold_in_order, materialize_rows
from logstencil.folding.rules import LineRule
from logstencil.functions.text import count_tokens, tokens
from logstencil.operators.lookups import lookup_join
from logstencil.operators.routing import with_route
from logstencil.runtime.scratch import materialize
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings


class ClusteringResult(NamedTuple):
    """Clusters and line assignments, each with the ``by`` columns, ``n_tokens`` and ``setting``.

    Attributes:
        clusters: ``first_seq, template, route, st, line_count`` and the state needed to resume.
        assignments: ``seq, masked_line, cluster_seq`` of the lines selected by ``assign``.
        lines: ``seq, masked_line`` of all lines, without ``setting``, read from a scratch table.
    """

    clusters: DataFrame
    assignments: DataFrame
    lines: DataFrame


class MaterializedLines(NamedTuple):
    """Lines materialized as fold input ``rows``, with routes of up to ``route_length`` keys."""

    rows: StoredRows
    route_length: int


def _to_fold_rows(
    lines: DataFrame, by: Sequence[str], route_length: int, assign: Column | None = None
) -> DataFrame:
    # The fold routes ASCII lines itself and skips their duplicates. Non-ASCII lines are routed here
    # because Python and the JVM may support different Unicode versions.
    line = col("masked_line")
    flagged = lines.withColumns(
        {"_ascii": length(line) == octet_length(line), "n_tokens": count_tokens(line)}
    )
    tokenized = flagged.withColumn("tokens", when(~col("_ascii"), tokens(line)))
    routed = with_route(tokenized, route_length)
    return routed.select(
        *by,
        "n_tokens",
        "seq",
        col("masked_line").alias("text"),
        when(col("_ascii"), "").otherwise(array_join("route", " ")).alias("route"),
        *([] if assign is None else [assign.alias("labelled")]),
    )


def materialize_lines(
    lines: DataFrame,
    by: Sequence[str],
    route_length: int = DEFAULT_SETTINGS.route_length,
) -> MaterializedLines:
    """Route, materialize and size ``lines`` once for reuse by clusterings on any subset of ``by``."""
    rows = materialize_rows(_to_fold_rows(lines, by, route_length), ["n_tokens", *by])
    return MaterializedLines(rows, route_length)


def cluster_with_grid(
    lines: DataFrame | MaterializedLines,
    grid: Sequence[MiningSettings],
    by: Sequence[str] = ("log_type",),
    assign: Column | None = None,
    resume_from: DataFrame | None = None,
) -> ClusteringResult:
    """Cluster ``lines`` in ``seq`` order under several settings, masking and shuffling them once.

    Args:
        lines: Masked lines with a ``seq`` that is unique within each ``by`` group, either as a
            DataFrame or from :func:`materialize_lines`.
        grid: The settings to run. ``setting`` in the result is an index into this sequence.
        by: Non-null columns whose groups are clustered independently.
        assign: A predicate selecting the lines whose cluster assignments are returned.
        resume_from: Clusters from a previous call to use as the initial state.
    """
    route_length = max(settings.route_length for settings in grid)
    if isinstance(lines, MaterializedLines):
        if assign is not None or route_length > lines.route_length:
            raise ValueError(
                "stored lines allow neither assignments nor a greater depth"
            )
        rows = lines.rows
    else:
        rows = _to_fold_rows(lines, by, route_length, assign)
    seeds = (
        None
        if resume_from is None
        else resume_from.withColumnRenamed("template", "text")
    )
    rules = [partial(LineRule, settings) for settings in grid]
    result = fold_in_order(rows, ["n_tokens", *by], rules, seeds)
    return ClusteringResult(
        result.clusters.withColumnsRenamed({"rule": "setting", "text": "template"}),
        result.labels.withColumnsRenamed(
            {"rule": "setting", "text": "masked_line", "first_seq": "cluster_seq"}
        ),
        result.rows.select(*by, "n_tokens", "seq", col("text").alias("masked_line")),
    )


def cluster_lines(
    lines: DataFrame | MaterializedLines,
    settings: MiningSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = ("log_type",),
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Return the clusters from a single pass over each ``by`` group of ``lines`` in ``seq`` order."""
    return cluster_with_grid(lines, [settings], by, resume_from=resume_from).clusters


def assign_lines(
    lines: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> ClusteringResult:
    """Cluster each log type and record the cluster assignment of every line."""
    return cluster_with_grid(lines, [settings], assign=lit(True))


def structured_log(clustering: ClusteringResult) -> DataFrame:
    """Return ``seq, log_type, cluster_seq`` and the final ``template`` of every assigned line."""
    templates = materialize(
        clustering.clusters.selectExpr("first_seq AS cluster_seq", "template")
    )
    labelled = lookup_join(
        clustering.assignments, templates, "cluster_seq", unique="seq"
    )
    return labelled.select("seq", "log_type", "cluster_seq", "template")
