"""Detect license texts in documents using n-gram matching and diagonal voting.

Each document's word n-grams are joined to an n-gram index of the license texts. Each hit votes for
a diagonal: the document position where the license text would start. An insertion or deletion
shifts later hits to an adjacent diagonal, so nearby diagonals are merged into bands. Bands with
enough votes are then verified by word-level alignment.

Hits include their context words, so the corpus is scanned once and full texts are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logstencil.llm.filters.license_texts import LICENSE_TEXTS, LicenseText
from logstencil.llm.support.frames import select_document_texts
from logstencil.llm.support.words import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    TokenizedBatch,
    all_ngrams,
    extract_ngrams,
    words_at_offsets,
)
from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize

GRAM_WORDS = 3
CONTEXT_WORDS = 10

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "wording": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


class _TokenizedLicense:
    """A tokenized license text with its maximum edit distance, n-gram hashes and vote threshold."""

    def __init__(self, license_text: LicenseText) -> None:
        words = TokenizedBatch(
            pa.array([license_text.text]), LOWERCASE_NO_PUNCTUATION_TABLE
        )
        self.label = license_text.label
        self.words = words.flat.cast(pa.binary()).to_pylist()
        n_words = len(self.words)
        self.max_edits = floor(round((1 - license_text.min_score) * n_words, 9))
        if not 0 <= self.max_edits < n_words:
            raise ValueError(
                f"{license_text.label} needs some words and a min_score above 0, up to 1"
            )
        # An edit affects at most n n-grams, so choose n such that at least one still matches.
        self.gram_words = min(GRAM_WORDS, n_words // (self.max_edits + 1))
        _, ngrams = all_ngrams(words.hashes(), words.counts, self.gram_words)
        self.grams = ngrams.view(np.int64).tolist()
        self.min_votes = len(ngrams) - self.gram_words * self.max_edits


def find_licenses(
    documents: DataFrame, texts: Sequence[LicenseText] = LICENSE_TEXTS
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` per document, ignoring ASCII case and punctuation.

    ``matches`` is a sorted array of ``(start, stop, wording, label, score)``. ``start`` and
    ``stop`` form a half-open word range, ``wording`` is the license text's index in ``texts``, and
    ``score`` is one minus the word edit distance divided by the license text's word count.
    Exact matching reports every occurrence; fuzzy matching reports the best alignment per band.
    A word more than ``CONTEXT_WORDS`` from any matching n-gram counts as an edit.

    Null and empty texts have no words and no matches. Rows with a null id are dropped, and rows
    are deduplicated by id. Long texts are not truncated, extra columns are ignored regardless of
    name, and empty input returns an empty result.
    """
    wordings = [_TokenizedLicense(text) for text in texts]
    ngram_sizes = sorted({wording.gram_words for wording in wordings} or {GRAM_WORDS})
    ngrams = extract_ngrams(
        select_document_texts(documents),
        lambda hashes, counts: [all_ngrams(hashes, counts, n) for n in ngram_sizes],
    )
    context_words = words_at_offsets(range(-CONTEXT_WORDS, GRAM_WORDS + CONTEXT_WORDS))
    ngrams = ngrams.withColumns(
        {"n_words": size("words").cast("long"), "nearby": context_words}
    )
    ngram_index = broadcast_if_small(
        _build_ngram_index(documents.sparkSession, wordings)
    )
    hits = materialize(
        ngrams.drop("words")
        .join(ngram_index, "gram", "left")
        .where("leads OR wording IS NOT NULL")
        .withColumn(
            "nearby", expr("if(wording IS NULL, NULL, nearby)").cast("array<binary>")
        )
        .drop("gram")
    )
    bands = _find_diagonal_bands(hits.where("wording IS NOT NULL"))
    verified = bands.mapInArrow(
        partial(_verify_candidates, wordings), from_arrow_schema(_MATCH_SCHEMA)
    )
    sorted_matches = sort_array(collect_set(struct(*_MATCH_SCHEMA.names[1:])))
    matches = verified.groupBy("doc_id").agg(sorted_matches.alias("matches"))
    word_counts = hits.where("leads").select("doc_id", "n_words").distinct()
    result = word_counts.join(matches, "doc_id", "left")
    return result.withColumn("matches", coalesce("matches", array()))


def find_best_alignment(
    pattern: Sequence[bytes], words: Sequence[bytes | None]
) -> tuple[int, int, int]:
    """Return ``(edits, start, stop)`` for the span of ``words`` closest to ``pattern``."""
    word_to_id = {word: word_id for word_id, word in enumerate(pattern)}
    word_ids = np.array([word_to_id.get(word, -1) for word in words])
    positions = np.arange(len(words) + 1)
    # Each DP cell encodes ``edits * edit_cost + start``, so a single minimum tracks both values.
    edit_cost, row = len(positions), positions
    for word in pattern:
        costs = row + edit_cost
        costs[1:] = np.minimum(
            costs[1:], row[:-1] + edit_cost * (word_ids != word_to_id[word])
        )
        row = (
            np.minimum.accumulate(costs - edit_cost * positions) + edit_cost * positions
        )
    stop = int(np.argmin(row // edit_cost))
    edits, start = divmod(int(row[stop]), edit_cost)
    return edits, start, stop


def _build_ngram_index(
    spark: SparkSession, wordings: Sequence[_TokenizedLicense]
) -> DataFrame:
    rows = [
        (ngram, wording_index, offset, wording.max_edits, wording.min_votes)
        for wording_index, wording in enumerate(wordings)
        for offset, ngram in enumerate(wording.grams)
    ]
    schema = "gram BIGINT, wording INT, offset INT, max_edits INT, min_votes INT"
    return create_literal_df(spark, rows, schema)


def _find_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Merge diagonals at most ``max_edits`` apart into bands and keep those with enough votes."""
    group_keys = ["doc_id", "wording", "max_edits", "min_votes"]
    diagonals = (
        hits.repartition("doc_id", "wording")
        .groupBy(*group_keys, expr("position - offset").alias("diagonal"))
        .agg(
            expr("count(*) AS votes"),
            expr("collect_list(struct(position, nearby)) AS hits"),
        )
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    return (
        diagonals.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("lowest"),
            F.max("diagonal").alias("highest"),
            flatten(collect_list("hits")).alias("hits"),
        )
        .where("votes >= min_votes")
        .select("doc_id", "wording", "lowest", "highest", "hits")
    )


def _verify_candidates(
    wordings: Sequence[_TokenizedLicense], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = ([value.as_py() for value in row] for row in zip(*batch.columns))
        matches = [
            {"doc_id": doc_id, "wording": wording_index, **match}
            for doc_id, wording_index, *band in bands
            if (match := _match_in_band(wordings[wording_index], *band))
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _match_in_band(
    wording: _TokenizedLicense, min_diagonal: int, max_diagonal: int, hits: list[dict]
) -> dict | None:
    """Align a license text within a band and return the best match, or None above ``max_edits``."""
    words_by_pos = {
        pos: word
        for hit in hits
        for pos, word in enumerate(hit["nearby"], hit["position"] - CONTEXT_WORDS)
    }
    span = range(
        min_diagonal - wording.max_edits,
        max_diagonal + len(wording.words) + wording.max_edits,
    )
    edits, start, stop = find_best_alignment(
        wording.words, [words_by_pos.get(pos) for pos in span]
    )
    if edits > wording.max_edits:
        return None
    return {
        "start": max(span.start + start, 0),
        "stop": span.start + stop,
        "label": wording.label,
        "score": 1 - edits / len(wording.words),
    }
