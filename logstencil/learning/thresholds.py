"""Selecting the similarity threshold whose clusters best match ground-truth labels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, get, lit, row_number

from logstencil.functions.ratios import ratio_or_zero
from logstencil.learning.labels import get_unambiguous_labels
from logstencil.operators.clustering import cluster_with_grid
from logstencil.runtime.scratch import materialize
from logstencil.settings import DEFAULT_SETTINGS, SWEEP_THRESHOLDS, MiningSettings

_TRIAL_KEYS = ["log_type", "setting"]


def _count_pairs(labelled: DataFrame) -> DataFrame:
    """Count the pairs of lines that share a cluster, a label, or both, using group sizes."""
    cluster, label = "cluster_seq", "event_label"
    grouping_sets = [
        [*_TRIAL_KEYS, cluster],
        [*_TRIAL_KEYS, label],
        [*_TRIAL_KEYS, cluster, label],
    ]
    pair_counts = labelled.groupingSets(
        grouping_sets, *_TRIAL_KEYS, cluster, label
    ).agg(expr("double(count(*)) * (count(*) - 1) / 2 AS pairs"))
    has_both = f"{cluster} IS NOT NULL AND {label} IS NOT NULL"
    return pair_counts.groupBy(*_TRIAL_KEYS).agg(
        expr(f"sum(pairs) FILTER (WHERE {label} IS NULL) AS same_cluster"),
        expr(f"sum(pairs) FILTER (WHERE {cluster} IS NULL) AS same_label"),
        expr(f"sum(pairs) FILTER (WHERE {has_both}) AS same_both"),
    )


def evaluate_thresholds(
    lines: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster all lines at each threshold and score the clusters by pairwise precision and recall.

    Returns one row per threshold ``st`` for each log type that has labelled lines. ``chosen`` marks
    the row with the highest ``pair_f1`` per log type, breaking ties by the lowest threshold.
    """
    valid_labels = materialize(get_unambiguous_labels(labels))
    clustering = cluster_with_grid(
        lines.join(valid_labels, "seq", "left"),
        [replace(settings, threshold=threshold) for threshold in thresholds],
        assign=col("event_label").isNotNull(),
    )
    template_counts = clustering.clusters.groupBy(*_TRIAL_KEYS).agg(
        count("*").alias("num_templates")
    )
    trials = _count_pairs(clustering.assignments.join(valid_labels, "seq")).join(
        template_counts, _TRIAL_KEYS
    )
    scores = trials.select(
        "log_type",
        get(lit([float(threshold) for threshold in thresholds]), "setting").alias("st"),
        "num_templates",
        ratio_or_zero("same_both", "same_cluster").alias("pair_precision"),
        ratio_or_zero("same_both", "same_label").alias("pair_recall"),
        (2 * ratio_or_zero("same_both", expr("same_cluster + same_label"))).alias(
            "pair_f1"
        ),
    )
    f1_window = Window.partitionBy("log_type").orderBy(desc("pair_f1"), "st")
    return scores.withColumn("chosen", row_number().over(f1_window) == 1)
