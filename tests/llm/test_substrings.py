"""Tests for byte-level exact substring deduplication."""

import hashlib
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logstencil.llm import queries
from logstencil.llm.dedup import bwt, pieces, substrings
from logstencil.llm.dedup.substrings import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 256]), max_size=80), st.integers(1, 20))
def test_suffix_array_and_bounded_lcp_match_brute_force(text, limit):
    text = [*text, 0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    symbols = np.array(text, np.uint16)
    assert bwt.build_suffix_array(symbols).tolist() == suffix_array
    full_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    bounded_lcp = bwt.compute_bounded_lcp(symbols[np.array(suffix_array) - 1], limit)
    assert bounded_lcp.tolist() == [min(length, limit) for length in [0, *full_lcp]]


def test_matches_require_a_full_window_within_one_document(spark):
    texts = {1: "abcde", 2: "fghij", 3: "defg-bcd-abcd", 4: "xxxxxx"}
    deduped_df = remove_repeated_substrings(make_documents_df(spark, texts), 4).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        deduped_df, [(1, b"abcde"), (2, b"fghij"), (3, b"defg-bcd-"), (4, b"x")]
    )


def test_substring_dedup_handles_edge_cases(spark):
    passage = make_random_text(3, 60)
    texts = EDGE_CASE_TEXTS | {
        1: f"{make_random_text(4, 30)} {passage} {make_random_text(5, 9)} {passage}",
        2: passage.replace("a", "b", 1)[:-5],
        3: "é" * 300 + "ab" * 51 + "!" + "ab" * 70,
        4: EDGE_CASE_TEXTS[2**63 - 1][60_000:140_000],
    }
    result_df = remove_repeated_substrings(
        add_noise_rows_and_columns(make_documents_df(spark, texts))
    )
    assert_same_rows(result_df.collect(), brute_force.remove_repeated_bytes(texts, 100))


def test_skewed_anchors_and_small_shards_do_not_affect_results(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(substrings, "MAX_PIECES_PER_ANCHOR", 2)
    monkeypatch.setattr(substrings, "PIECES_PER_SHARD", 50)
    monkeypatch.setattr(substrings, "PASSAGE_WINDOWS", 37)
    monkeypatch.setattr(pieces, "PIECES_PER_BUCKET", 100)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    levels = []
    monkeypatch.setattr(
        substrings,
        "suspect_pieces",
        lambda *args: levels.append(args[-1]) or pieces.suspect_pieces(*args),
    )
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices("ab", [9, 1], k=rng.randrange(200))) for n in range(80)
    }
    result_df = remove_repeated_substrings(make_documents_df(spark, texts), 20)
    assert_same_rows(result_df.collect(), brute_force.remove_repeated_bytes(texts, 20))
    assert levels == [7, 13, 18, 20]


def test_substring_dedup_on_sample_corpus(spark, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, deduped_bytes in brute_force.remove_repeated_bytes(
            get_texts_by_id(sample), 100
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, sample.path), expected)
