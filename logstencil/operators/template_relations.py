"""Relationships between the templates of a table, computed without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    xxhash64,
)

from logstencil.matching.covers import with_covers
from logstencil.operators.graphs import find_connected_components
from logstencil.operators.lines import tokenize_templates, with_tokens
from logstencil.runtime.scratch import materialize

MIN_FAMILY_TOKENS = 4


def _deduplicate_templates(exports: DataFrame) -> DataFrame:
    grouped = tokenize_templates(exports).groupBy("log_type", "template")
    totals = grouped.agg(
        F.min("seq").alias("first_seq"), F.sum("line_count").alias("line_count")
    )
    return with_tokens(materialize(totals), "template")


def find_covered_templates(exports: DataFrame) -> DataFrame:
    """Find the templates that match every constant token of a more general template.

    Returns ``log_type, template, line_count, cover_count`` and ``closest_cover``, the covering
    template with the fewest wildcards. A template without constants covers nothing.
    """
    return with_covers(
        _deduplicate_templates(exports).select("log_type", "template", "line_count")
    )


def _digests(seed: int) -> tuple[Column, Column]:
    """Return hashes of the full template and of the template without the token at position ``gap``.

    A hash is the XOR of one term per token and position. Deleting a token shifts the later ones
    left by one, so running XORs of the unshifted and shifted terms give every deletion hash in
    linear time.
    """
    template_window = Window.partitionBy("node")
    running_window = template_window.orderBy("gap").rowsBetween(
        Window.unboundedPreceding, 0
    )
    token_hash, shifted_hash = (
        xxhash64(lit(seed), col("gap") - shift, "token") for shift in (0, 1)
    )
    prefix_hash = bit_xor(token_hash).over(running_window).bitwiseXOR(token_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(template_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    return bit_xor(token_hash).over(template_window), prefix_hash.bitwiseXOR(
        suffix_hash
    )


def _find_one_edit_edges(templates: DataFrame) -> DataFrame:
    """Build edges that connect all templates that differ by one token.

    Each template gets a 128-bit digest of all its tokens and one per single-token deletion.
    Templates with the same deletion digest at the same position differ by a substitution. Each is
    linked to the earliest of them, which connects the group without enumerating all pairs. A
    deletion digest that equals a full digest indicates an insertion.
    """
    eligible = templates.filter(col("n_tokens") >= MIN_FAMILY_TOKENS)
    exploded = (
        eligible.withColumnRenamed("first_seq", "node")
        .repartition("node")
        .select("log_type", "node", posexplode("tokens").alias("gap", "token"))
    )
    full_digest, deletion_digest = (
        array(*halves) for halves in zip(_digests(0), _digests(1))
    )
    deletions = materialize(
        exploded.withColumns({"whole": full_digest, "digest": deletion_digest}).drop(
            "token"
        )
    )
    join_keys = ["log_type", "digest", "gap"]
    representatives = deletions.groupBy(*join_keys).agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    substitutions = deletions.join(
        materialize(representatives.filter("n > 1")), join_keys
    )
    full_templates = deletions.filter("gap = 0").selectExpr(
        "log_type", "whole AS digest", "node AS other"
    )
    insertions = deletions.join(full_templates, ["log_type", "digest"])
    return substitutions.select("node", "other").union(
        insertions.select("node", "other")
    )


def group_into_families(exports: DataFrame) -> DataFrame:
    """Group distinct templates into families: connected components under one-token edits.

    Returns ``log_type, template``, the family's lowest ``seq`` as ``family_id``, ``family_size``
    and ``family_lines``. Templates with fewer than four tokens form singleton families.
    """
    templates = _deduplicate_templates(exports)
    roots = find_connected_components(
        _find_one_edit_edges(templates)
    ).withColumnRenamed("node", "first_seq")
    members = templates.join(roots, "first_seq", "left").withColumn(
        "family_id", coalesce("root", "first_seq")
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("family_size"), F.sum("line_count").alias("family_lines")
    )
    return members.join(materialize(families), "family_id").select(
        "log_type", "template", "family_id", "family_size", "family_lines"
    )
