"""Match log lines against a template catalog.

A catalog has the columns ``template_id, log_type, template, st``. Small catalogs are broadcast and
matched map-side to avoid a shuffle. Large catalogs are joined with the distinct lines instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, inline_outer, lit, struct

from logstencil.functions.text import count_tokens
from logstencil.matching.map_side import BroadcastCatalog, collect_if_small
from logstencil.matching.nearest import nearest_by_jaccard
from logstencil.matching.probe_join import jaccard_join
from logstencil.matching.tiles import similarity_join
from logstencil.operators.lines import (
    mask_and_tokenize,
    tokenize_templates,
    classify_messages,
    with_tokens,
)
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize

_LINE_KEYS = ["log_type", "masked_line"]


def score_lines(
    lines: DataFrame, catalog: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Pair each line with every template of its type and length scoring at least ``min_score``.

    Adds ``template_id``, ``score`` and ``wildcards``, the template's wildcard count.
    """
    templates = tokenize_templates(catalog).withColumn("st", lit(float(min_score)))
    if (local_templates := collect_if_small(templates)) is not None:
        return lines.select(
            "*", inline(BroadcastCatalog(local_templates).hits(best_only=False))
        )
    return similarity_join(lines, templates)


def match_lines(
    lines: DataFrame, catalog: DataFrame, are_distinct: bool = False
) -> DataFrame:
    """Add each line's best ``template_id`` and ``score``, or nulls if no ``st`` threshold is met.

    Matches are ranked by highest score, then most wildcards, then lowest id. Setting
    ``are_distinct`` skips the deduplication shuffles without changing the result.
    """
    templates = tokenize_templates(catalog)
    if (local_templates := collect_if_small(templates)) is not None:
        best_match = inline_outer(
            BroadcastCatalog(local_templates).hits(best_only=True)
        )
        return lines.select("*", best_match).drop("wildcards")
    if are_distinct:
        lines_with_length = lines.withColumn(
            "n_tokens", count_tokens(col("masked_line"))
        )
        matched = similarity_join(
            lines_with_length, templates, best_only=True, how="left"
        )
        return matched.select(*lines.columns, "template_id", "score")
    distinct_lines = with_tokens(lines.select(*_LINE_KEYS).distinct()).drop("tokens")
    join_key = struct(*_LINE_KEYS).alias("_line")
    best_matches = similarity_join(distinct_lines, templates, best_only=True).select(
        join_key, "template_id", "score"
    )
    # Lines without a seq column are already deduplicated, so they cannot skew the join.
    unique_col = "seq" if "seq" in lines.columns else "_line"
    matched = lookup_join(
        lines.select("*", join_key), materialize(best_matches), "_line", unique_col
    )
    return matched.select(*lines.columns, "template_id", "score")


def match_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify, mask and tokenize raw records, then match them with :func:`match_lines`."""
    return match_lines(mask_and_tokenize(classify_messages(records)), catalog)


def find_nearest_templates(
    distinct_lines: DataFrame, catalog: DataFrame, min_similarity: float = 0.4
) -> DataFrame:
    """Find each line's nearest template, of any length, by Jaccard similarity of token sets.

    ``distinct_lines`` is keyed by ``first_seq``. Returns ``first_seq, template_id, similarity``
    for lines that reach ``min_similarity``; ties go to the lowest id.
    """
    if min_similarity <= 0:
        raise ValueError(f"floor must be above 0, got {min_similarity}")
    templates = tokenize_templates(catalog)
    if local_templates := collect_if_small(templates):
        matches = distinct_lines.select(
            "first_seq", inline(array(nearest_by_jaccard(local_templates)))
        )
        return matches.filter(col("similarity") >= min_similarity)
    pairs = jaccard_join(distinct_lines, templates, min_similarity)
    best_match = expr("min(struct(-similarity, template_id, similarity)) AS best")
    nearest = pairs.groupBy("first_seq").agg(best_match)
    return nearest.select("first_seq", "best.template_id", "best.similarity")
