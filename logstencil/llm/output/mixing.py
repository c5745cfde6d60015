"""Resample whole documents so that sources match their target mixture weights.

A source with a sampling rate of 1.4 includes every document once, and a second time with
probability 0.4. Independent sampling would miss the target by a random amount. Pivotal sampling
(Deville and Tillé, 1998) pairs two undecided documents and transfers mass (expected word count)
between them, randomly and without bias, until one is either selected or rejected. The pair's total
mass is preserved, so only the last document of each source needs rounding.

Sampling runs as a tree reduction: each node resolves a few hundred documents and passes a single
residual to its parent. The tree and the random draws are derived from document ids, so the result
is independent of partitioning.
"""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logstencil.llm.support.frames import deduplicate_by_key, with_prefix_sum
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sorted_groups import map_sorted_groups

FAN_IN = 256
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NODE_KEYS = ["source", "source_size", "target", "node"]


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = documents.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        sources.selectExpr("source", "spark_partition_id() AS block", "1 AS one")
    )
    pattern_index = (col("before") % len(pattern)).cast("int")
    weight = get(lit([float(value) for value in pattern]), pattern_index)
    ranked = with_prefix_sum(sources, "one", order, "block")
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per document.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources in
    proportion to ``weights`` (``source, weight``). Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed to the other sources. A source's sampled word
    count differs from its target by at most half a document.

    A null source is treated like any other. Sources without a positive weight get zero copies, as
    do null, empty and blank texts. Rows with a null id are dropped, and rows are deduplicated by
    id. Multiple weights for one source are summed. Long texts are not truncated, extra columns are
    ignored regardless of name, and empty input returns an empty result.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative and max_copies must be positive")
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        deduplicate_by_key(documents).select("doc_id", "source", size.alias("size"))
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_copies)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    leaves = lookup_join(doc_sizes, sources, "source", unique="doc_id").withColumns(
        {
            "node": pmod(xxhash64("doc_id", lit(seed)), "n_leaves"),
            "mass": (rate - floor(rate)) * col("size"),
        }
    )
    sampled = _tree_reduce_sample(
        leaves, sources.select(F.max("n_leaves")).first()[0] or 1, seed
    )
    copies = floor(rate) + expr("int(2 * mass >= size)")
    return sampled.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` in ``plan``, preserving its id and all columns."""
    deduplicated = deduplicate_by_key(documents).select(
        "doc_id", struct("*").alias("row")
    )
    # The plan has one row per document, so avoid a broadcast join regardless of its size estimate.
    copy_counts = (
        plan.filter("copies > 0").select("doc_id", "copies").hint("shuffle_hash")
    )
    selected = deduplicated.join(copy_counts, "doc_id")
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def pivotal_sample(entries: Iterator[tuple[int, int, float, float]]) -> Iterator[tuple]:
    """Select or reject all but one of the ``(doc_id, size, mass, draw)`` entries.

    Each ``draw`` is uniform between 0 and 1. Yields ``(doc_id, size, mass, is_residual)``, where
    the mass is 0 if rejected and the document's size if selected. The total mass and each
    document's expected mass are preserved.
    """
    *residual, residual_mass, _ = next(entries)
    for *candidate, candidate_mass, draw in entries:
        total = residual_mass + candidate_mass
        min_mass = max(total - candidate[1], 0)
        max_mass = min(total, residual[1])
        residual_wins = draw * (max_mass - min_mass) < residual_mass - min_mass
        winner, loser = (
            (residual, candidate) if residual_wins else (candidate, residual)
        )
        if total >= winner[1]:
            yield *winner, float(winner[1]), False
            residual, residual_mass = loser, total - winner[1]
        else:
            yield *loser, 0.0, False
            residual, residual_mass = winner, total
    yield *residual, residual_mass, True


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return ``source, source_size, target, n_leaves``, allocating targets by water-filling."""
    positive_weights = weights.select("source", col("weight").cast("double")).filter(
        "weight > 0"
    )
    totals = (
        doc_sizes.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            coalesce(F.sum("weight"), lit(0.0)).alias("weight"),
            F.ceil(count("doc_id") / FAN_IN).alias("n_leaves"),
        )
    )
    sources = materialize(totals.filter("n_leaves > 0"))
    cap = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = least(cap, words_per_weight * col("weight"))
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = next_words_per_weight


def _tree_reduce_sample(entries: DataFrame, n_nodes: int, seed: int) -> DataFrame:
    """Run :func:`pivotal_sample` on up to ``n_nodes`` nodes per source, then on their parents."""
    with_draws = entries.select(
        *_NODE_KEYS,
        "doc_id",
        "size",
        "mass",
        _deterministic_uniform(seed, n_nodes).alias("draw"),
    )
    order = [_deterministic_uniform(seed, 0), "doc_id"]
    schema = "doc_id BIGINT, size BIGINT, mass DOUBLE, is_residual BOOLEAN"
    sampled = map_sorted_groups(with_draws, _NODE_KEYS, order, pivotal_sample, schema)
    if n_nodes == 1:
        return sampled
    sampled = materialize(sampled)
    residuals = sampled.filter("is_residual").withColumn(
        "node", expr(f"node DIV {FAN_IN}")
    )
    return sampled.filter("NOT is_residual").union(
        _tree_reduce_sample(residuals, ceil(n_nodes / FAN_IN), seed)
    )


def _deterministic_uniform(seed: int, stream: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``doc_id``, ``seed`` and ``stream``."""
    return shiftrightunsigned(xxhash64("doc_id", lit(seed), lit(stream)), 11) / 2.0**53
