"""Propagate manual labels, which identify the statement that logged a line, to all lines.

The model is a lookup table of word bigrams. Each bigram votes for its most frequent label, weighted
by how exclusive it is to that label and by the fraction of the label's lines that contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from logstencil.functions.regex import to_jvm_regex
from logstencil.operators.lookups import lookup_join
from logstencil.runtime.scratch import materialize

HOLDOUT_MODULUS = 5
# Smoothing term added to each bigram's total count, so rare bigrams weigh less than frequent ones.
_UNCERTAINTY = 0.2
_EXCLUSIVITY_EXPONENT = 4
_NORMALIZED_TEXT_KEYS = ["log_type", "wording"]


def get_unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return ``seq, event_label`` for the records that have exactly one distinct label."""
    labels_by_seq = labels.filter("event_label IS NOT NULL").groupBy("seq")
    min_max_labels = labels_by_seq.agg(
        F.min("event_label").alias("event_label"), F.max("event_label").alias("other")
    )
    return min_max_labels.filter("event_label = other").drop("other")


def _normalize_words(masked_line: Column) -> Column:
    """Extract a line's words, replacing any that contain a digit with ``0`` to normalize ids."""
    words = regexp_extract_all(masked_line, lit(to_jvm_regex(r"\w+")), 0)
    return regexp_replace(
        array_join(words, " "), to_jvm_regex(r"(?<![^ ])[^ \d]*+\d[^ ]*+"), "0"
    )


def _explode_bigrams(normalized_lines: DataFrame) -> DataFrame:
    """Return one row per distinct bigram (``pair``), plus an empty bigram for every line."""
    bigrams_expr = (
        "transform(words, (word, i) -> if(i = 0, '', words[i - 1] || ' ' || word))"
    )
    padded = normalized_lines.withColumn(
        "words", expr("split('^ ' || wording || ' $', ' ')")
    )
    return padded.withColumn("pair", expr(f"explode(array_distinct({bigrams_expr}))"))


def _select_top_label(weight_column: str) -> Column:
    return expr(f"min(struct(-{weight_column}, event_label)).event_label")


def _fit_bigram_weights(training: DataFrame) -> DataFrame:
    """Fit the model and return it as ``log_type, pair, event_label, weight``.

    Weights are integers so that their sums do not depend on aggregation order.
    """
    label_keys = ["log_type", "event_label"]
    label_counts = training.groupBy(*label_keys).agg(
        F.sum("count").alias("label_lines")
    )
    bigram_counts = (
        _explode_bigrams(training)
        .groupBy(*label_keys, "pair")
        .agg(F.sum("count").alias("lines"))
    )
    top_labels = bigram_counts.groupBy("log_type", "pair").agg(
        _select_top_label("lines").alias("event_label"),
        F.max("lines").alias("lines"),
        F.sum("lines").alias("pair_lines"),
    )
    weight_expr = f"pow(lines / (pair_lines + {_UNCERTAINTY}D), {_EXCLUSIVITY_EXPONENT}) * lines / label_lines"
    bigram_stats = top_labels.join(label_counts, label_keys)
    return bigram_stats.selectExpr(
        *label_keys, "pair", f"bigint(1e12 * {weight_expr}) AS weight"
    )


def _left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, unique_column: str
) -> DataFrame:
    """Left-join on ``log_type`` and a ``key`` that may be heavily skewed."""
    join_key = struct("log_type", key).alias("_key")
    keyed_lookup = materialize(lookup_df.select("*", join_key).drop("log_type", key))
    return lookup_join(df.select("*", join_key), keyed_lookup, "_key", unique_column)


def predict_labels(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on 80% of the labelled lines and predict a label for every line.

    Returns ``seq``, ``split`` (train, holdout or unreviewed), the manual ``event_label`` and
    ``predicted_label``, which is null only if the training set is empty.
    """
    split_expr = f"""CASE WHEN event_label IS NULL THEN 'unreviewed'
                     WHEN seq % {HOLDOUT_MODULUS} = 0 THEN 'holdout' ELSE 'train' END"""
    normalized_lines = lines.select(
        "seq", "log_type", _normalize_words(col("masked_line")).alias("wording")
    )
    labelled = normalized_lines.join(
        materialize(get_unambiguous_labels(labels)), "seq", "left"
    )
    labelled = materialize(labelled.withColumn("split", expr(split_expr)))
    training = (
        labelled.filter("split = 'train'")
        .groupBy(*_NORMALIZED_TEXT_KEYS, "event_label")
        .count()
    )
    bigrams = _explode_bigrams(labelled.select(*_NORMALIZED_TEXT_KEYS).distinct())
    votes = _left_join_skewed(
        bigrams, _fit_bigram_weights(training), "pair", "wording"
    ).filter("weight IS NOT NULL")
    label_scores = votes.groupBy(*_NORMALIZED_TEXT_KEYS, "event_label").agg(
        F.sum("weight").alias("weight")
    )
    top_labels = label_scores.groupBy(*_NORMALIZED_TEXT_KEYS).agg(
        _select_top_label("weight").alias("winner")
    )
    label_counts = training.groupBy("event_label").agg(F.sum("count").alias("lines"))
    most_frequent_label = label_counts.agg(_select_top_label("lines")).scalar()
    return _left_join_skewed(labelled, top_labels, "wording", "seq").select(
        "seq",
        "split",
        "event_label",
        coalesce("winner", most_frequent_label).alias("predicted_label"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``holdout_lines`` count and the ``accuracy`` on those lines."""
    return predictions.filter("split = 'holdout'").selectExpr(
        "count(*) AS holdout_lines",
        "avg(int(event_label <=> predicted_label)) AS accuracy",
    )
