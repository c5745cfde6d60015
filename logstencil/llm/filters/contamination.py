"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding
window. Two texts that share a full window select the same k-gram from it, so joining on
fingerprints finds every shared window while using under a third of the positions. Each hit is then
extended word by word, which also filters out hash collisions.

Each fingerprint includes a few words of context, so the corpus is scanned only once. A bitmap
filter of the benchmark's fingerprints discards nearly all non-matching ones during the scan, so
only a small fraction of the corpus is shuffled even if the benchmark is too large to broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    least,
    lit,
    log2,
    regexp_count,
    size,
    sort_array,
    when,
    zip_with,
)

from logstencil.llm.support import arrays
from logstencil.llm.support.frames import (
    total_span_length,
    select_document_texts,
    with_spans,
    exclude_documents,
)
from logstencil.llm.support.hash_filter import build_hash_filter
from logstencil.llm.support.words import (
    NgramSelector,
    Ngrams,
    extract_ngrams,
    words_at_offsets,
)
from logstencil.operators.lookups import fits_broadcast, salted_lookup_join
from logstencil.runtime.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for each document.

    A word matches if it is part of ``window_words`` consecutive words that also appear in an item
    of ``benchmark`` (``item_id, text``), or part of a full occurrence of a shorter item. ASCII case
    and punctuation are ignored. ``spans`` holds the maximal half-open ranges of matched words. A
    document is contaminated if it has any matches and at least ``min_percent`` of its words match.

    Null and empty texts have no words: such documents are clean and such items match nothing.
    Documents with a null id are dropped, and duplicate ids count once. An item with a null id still
    matches but is omitted from ``item_ids``, and duplicate item ids are listed once. An empty
    benchmark matches nothing. Long texts are not truncated, extra columns are ignored regardless of
    name, and empty input returns an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    hits = materialize(
        _find_extended_hits(select_document_texts(documents), benchmark, window_words)
    )
    matched_passages = hits.filter("is_passage")
    matched_items = matched_passages.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = hits.filter("leads").select("doc_id", "n_words").distinct()
    overlap = with_spans(word_counts, matched_passages).join(
        matched_items, "doc_id", "left"
    )
    return overlap.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        "spans",
        coalesce("item_ids", array()).alias("item_ids"),
    ).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Keep one row, with all columns, per document not flagged by :func:`compute_benchmark_overlap`."""
    overlap = compute_benchmark_overlap(documents, benchmark, window_words, min_percent)
    return exclude_documents(documents, overlap.filter("contaminated"))


def winnow(
    windows: Sequence[int], hashes: np.ndarray, counts: np.ndarray
) -> Iterator[Ngrams]:
    """For each window length, yield the k-grams with the minimum hash in some window of a text."""
    for window in windows:
        gram_words = window // 2 + 1
        gram_hashes = arrays.rolling_hashes(hashes, gram_words)
        min_positions = arrays.sliding_window_argmin(
            gram_hashes, window - gram_words + 1
        )
        min_positions = min_positions[arrays.window_starts(counts, window)]
        selected = min_positions[arrays.find_runs(min_positions)[0]]
        yield selected, gram_hashes[selected]


def _find_extended_hits(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per matching fingerprint pair, with at least one ``leads`` row per document."""
    items = _with_window_sizes(benchmark, window_words)
    windows = [row.window for row in items.select("window").distinct().collect()] or [
        window_words
    ]
    fingerprints_by_window = (
        _extract_fingerprints(
            items.filter(items.window == length),
            partial(winnow, [length]),
            window_words,
        )
        for length in windows
    )
    item_fingerprints = reduce(DataFrame.union, fingerprints_by_window).selectExpr(
        "gram", "item_id", "needed", "behind AS item_behind", "ahead AS item_ahead"
    )
    item_fingerprints = materialize(item_fingerprints.distinct())
    may_match = build_hash_filter(item_fingerprints, "gram")

    def select_candidates(hashes: np.ndarray, counts: np.ndarray) -> Iterator[Ngrams]:
        for starts, gram_hashes in winnow(windows, hashes, counts):
            is_candidate = may_match(gram_hashes)
            yield starts[is_candidate], gram_hashes[is_candidate]

    doc_fingerprints = _extract_fingerprints(texts, select_candidates, window_words)
    if fits_broadcast(item_fingerprints):
        pairs = doc_fingerprints.join(broadcast(item_fingerprints), "gram", "left")
    else:
        # Salt the join to handle skew: one leaked passage may appear in a large share of documents.
        pairs = salted_lookup_join(
            materialize(doc_fingerprints), item_fingerprints, "gram", unique="doc_id"
        )
    return (
        pairs.filter("leads OR needed IS NOT NULL")
        .withColumn(
            "start", col("position") - _common_prefix_length("behind", "item_behind")
        )
        .withColumn(
            "stop", col("position") + _common_prefix_length("ahead", "item_ahead")
        )
        .withColumn("is_passage", expr("stop - start >= needed"))
        .select("doc_id", "n_words", "leads", "item_id", "start", "stop", "is_passage")
    )


def _with_window_sizes(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return non-empty items with their minimum match length (``needed``) and winnowing ``window``.

    A short item's window is rounded down to a power of two to limit the number of distinct lengths.
    """
    n_words = regexp_count("text", lit(_WORD_PATTERN))
    min_match_words = least(n_words, lit(window_words))
    window = when(min_match_words == window_words, min_match_words).otherwise(
        F.pow(2, floor(log2(min_match_words)))
    )
    return benchmark.filter(n_words > 0).select(
        "item_id",
        "text",
        min_match_words.alias("needed"),
        window.cast("int").alias("window"),
    )


def _extract_fingerprints(
    texts: DataFrame, selector: NgramSelector, context_words: int
) -> DataFrame:
    """Return the selected k-grams with ``context_words`` words ``behind`` and ``ahead`` of each start."""
    context_columns = {
        "n_words": size("words").cast("long"),
        "behind": words_at_offsets(range(-1, -context_words - 1, -1)),
        "ahead": words_at_offsets(range(context_words)),
    }
    return extract_ngrams(texts, selector).withColumns(context_columns).drop("words")


def _common_prefix_length(left: str, right: str) -> Column:
    """Count the leading words two arrays share. Nulls (out-of-bounds positions) never match."""
    matches = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(matches, False), False) - 1
