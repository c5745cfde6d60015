"""Exact similarity joins for template tables of any size, using prefix filtering.

A line that matches ``k`` of a template's ``c`` constant tokens must contain at least one of any
``c - k + 1`` of them. Each template is therefore indexed by that many of its rarest constants,
its *probes*, and a line is only scored against templates with a probe that it contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
)

from logstencil.functions.similarity import jaccard_similarity
from logstencil.functions.text import WILDCARD
from logstencil.runtime.scratch import materialize

_TOKEN_KEYS = ["log_type", "token"]


def _select_probes(features: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Select each template's probes, given one row per feature with its ``st`` and ``size``."""
    frequencies = features.groupBy(*feature_cols).agg(count("*").alias("holders"))
    rarity_rank = row_number().over(
        Window.partitionBy("template_id").orderBy("holders", *feature_cols)
    )
    ranked = features.join(frequencies, feature_cols).withColumn("rarity", rarity_rank)
    rarest = ranked.filter("rarity <= size - ceil(st * size - 1e-9) + 1")
    return rarest.select("template_id", *feature_cols)


def _find_candidate_pairs(
    lines: DataFrame, line_features: Column, probes: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return distinct line-template pairs that share a probe, adding ``pattern`` and ``cut``.

    The probe join uses a surrogate line id to avoid copying long lines once per token.
    """
    lines_with_id = materialize(
        lines.withColumn("_line", monotonically_increasing_id())
    )
    features = lines_with_id.select("_line", "log_type", "n_tokens", line_features)
    probe_hits = features.join(materialize(probes), probes.columns[1:])
    pairs = probe_hits.select("_line", "template_id").distinct()
    patterns = templates.selectExpr("template_id", "tokens AS pattern", "st AS cut")
    return pairs.join(lines_with_id, "_line").join(patterns, "template_id")


def _to_token_sets(df: DataFrame) -> DataFrame:
    token_sets = df.withColumn(
        "tokens", array_distinct(array_remove("tokens", WILDCARD))
    )
    return token_sets.withColumn("n_tokens", size("tokens"))


def jaccard_join(lines: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """Join lines to templates of any length with a Jaccard similarity of at least ``threshold``.

    Adds ``template_id`` and ``similarity``. Each line's ``tokens`` column is replaced by the token
    set that was compared, which excludes duplicates and wildcards.
    """
    if threshold <= 0:
        raise ValueError(f"threshold must be above 0, got {threshold}")
    template_sets = _to_token_sets(templates).withColumns(
        {"st": lit(threshold), "size": col("n_tokens")}
    )
    exploded_token = explode("tokens").alias("token")
    probes = _select_probes(template_sets.select("*", exploded_token), _TOKEN_KEYS)
    # Length filter: cheaply prune pairs whose set sizes differ too much to reach the threshold.
    candidates = _find_candidate_pairs(
        _to_token_sets(lines), exploded_token, probes, template_sets
    ).filter(
        "least(n_tokens, size(pattern)) / greatest(n_tokens, size(pattern)) >= cut"
    )
    scored = candidates.withColumn(
        "similarity", jaccard_similarity(col("tokens"), col("pattern"))
    )
    return scored.filter("similarity >= cut").select(
        *lines.columns, "template_id", "similarity"
    )
