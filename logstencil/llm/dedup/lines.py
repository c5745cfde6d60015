"""Deduplicating repeated runs of lines, using only DataFrame operations.

A line that occurs once cannot be part of a repeat, so only the candidate runs between such lines
are indexed. Identical candidates are deduplicated to their first occurrence, which keeps large
groups of duplicates out of the sort. A suffix array over the rest finds the runs that repeat within
or across candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logstencil.llm.dedup.line_suffixes import find_duplicate_runs, sort_suffixes
from logstencil.llm.support.frames import (
    total_span_length,
    bind_once,
    select_document_texts,
    with_spans,
)
from logstencil.runtime.scratch import materialize


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, long_line_chars: int | None = 40
) -> DataFrame:
    """Remove repeated lines and return ``doc_id, n_lines, n_removed, spans, text`` per document.

    A line is removed if it is in a run of at least ``min_lines`` lines that also starts earlier,
    either in the same document or in one with a lower id. A line of at least ``long_line_chars``
    characters counts as a run on its own. Lines are split on ``\\n`` and compared by length and
    64-bit hash.

    Blank lines are neither compared nor counted, and are removed only between two removed lines.
    ``spans`` are the maximal half-open ranges of removed lines, and ``text`` is the remaining text.

    Null text is treated as empty. Among identical documents, the lowest id keeps its text. Rows
    with a null id are dropped, and the rest are deduplicated by id. Text is never truncated, extra
    columns are ignored regardless of name, and empty input returns an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    doc_lines = select_document_texts(documents).select(
        "doc_id", split("text", "\n").alias("lines")
    )

    def get_min_lengths(chars: Column) -> Column:
        min_length = when(chars >= lit(long_line_chars), 1).otherwise(min_lines)
        return array_distinct(array(min_length, lit(min_lines)))

    candidate_runs = materialize(_find_candidate_runs(doc_lines))
    first = F.min(struct("doc_id", "start")).alias("first")
    distinct_runs = materialize(
        candidate_runs.groupBy("ids").agg(first).select("first.*", "ids")
    )
    partial_duplicates = find_duplicate_runs(
        sort_suffixes(_explode_suffixes(distinct_runs)), get_min_lengths(col("chars"))
    )
    full_duplicates = (
        _explode_suffixes(
            candidate_runs.join(distinct_runs, ["doc_id", "start"], "left_anti")
        )
        .filter(col("length") >= array_min(get_min_lengths(col("chars"))))
        .selectExpr("doc_id", "pos AS start", "pos + 1 AS stop")
    )
    docs_with_spans = with_spans(
        doc_lines, materialize(partial_duplicates.union(full_duplicates))
    )
    return docs_with_spans.select(
        "doc_id",
        size(F.filter("lines", _has_content)).cast("long").alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        _remove_line_spans(col("lines"), col("spans")).alias("text"),
    )


def _has_content(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\f\v")) != ""


def _find_candidate_runs(doc_lines: DataFrame) -> DataFrame:
    """Return ``doc_id, start, ids`` for each maximal run of lines that all occur more than once."""
    line_ids = transform(
        F.filter("lines", _has_content),
        lambda line: struct(xxhash64(line).alias("hash"), length(line).alias("chars")),
    )
    sequences = materialize(doc_lines.select("doc_id", line_ids.alias("ids")))
    unique_lines = (
        sequences.select("doc_id", posexplode("ids").alias("pos", "id"))
        .groupBy("id.hash", "id.chars")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("pos").alias("pos"),
        )
        .filter("n = 1")
    )
    split_points = unique_lines.groupBy("doc_id").agg(
        sort_array(collect_list("pos")).alias("cuts")
    )
    with_splits = sequences.join(split_points, "doc_id", "left")
    with_splits = with_splits.withColumn("cuts", coalesce("cuts", array()))
    runs_sql = """zip_with(
        array_prepend(cuts, -1),
        array_append(cuts, size(ids)),
        (cut, next_cut) -> CASE WHEN cut + 1 < next_cut THEN struct(
            cut + 1 AS start, transform(sequence(cut + 1, next_cut - 1), pos -> ids[pos]) AS ids
        ) END)"""
    return with_splits.select("doc_id", inline(array_compact(expr(runs_sql))))


def _explode_suffixes(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per line, including the run's ``length``."""
    with_length = runs.withColumn("length", size("ids"))
    return with_length.select("*", posexplode("ids").alias("offset", "id")).selectExpr(
        "doc_id",
        "start + offset AS pos",
        "length",
        "length - offset AS remaining",
        "id.*",
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Concatenate the lines outside ``spans``, whose positions count only non-blank lines."""
    indices = sequence(lit(0), size(lines) - 1)
    removed_ranges = bind_once(
        F.filter(indices, lambda i: _has_content(lines[i])),
        lambda non_blank: transform(
            spans, lambda s: sequence(non_blank[s.start], non_blank[s.stop - 1])
        ),
    )
    retained_indices = array_except(indices, flatten(removed_ranges))
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")
