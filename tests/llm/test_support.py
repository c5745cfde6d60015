"""Tests for the utilities shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logstencil.llm.support import arrays, frames, hash_filter
from logstencil.llm.support.words import LOWERCASE_NO_PUNCTUATION_TABLE, TokenizedBatch
from logstencil.runtime.literals import create_literal_df
from tests.llm import brute_force
from tests.support.compare import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9_ \t\x0b\x1f\u00a0é,")), st.integers(0, 2))
def test_tokenizes_sliced_arrow_batches(texts, offset):
    batch, texts = pa.array(texts, pa.string())[offset:], texts[offset:]
    for tokenized, expected in (
        (TokenizedBatch(batch), [(text or "").encode().split() for text in texts]),
        (
            TokenizedBatch(batch, LOWERCASE_NO_PUNCTUATION_TABLE),
            list(map(brute_force.tokenize_words, texts)),
        ),
    ):
        assert (
            arrays.to_list_array(
                tokenized.flat.cast(pa.binary()), tokenized.counts
            ).to_pylist()
            == expected
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 7))
def test_rolling_hashes_are_equal_iff_windows_are_equal(symbols, width):
    hashes = arrays.rolling_hashes(np.array(symbols, np.uint8), width).tolist()
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 9))
def test_sliding_window_argmin_returns_leftmost_minimum(values, width):
    indices = arrays.sliding_window_argmin(np.array(values, np.uint64) << 40, width)
    starts = range(len(values) - width + 1)
    assert indices.tolist() == [
        values.index(min(values[i : i + width]), i) for i in starts
    ]


def test_slice_by_size_exceeds_limit_by_less_than_one_item():
    sizes = np.array([4, 4, 4, 50, 0, 1, 9, 9])
    batches = [
        sizes[batch_slice].tolist() for batch_slice in arrays.slice_by_size(sizes, 10)
    ]
    assert batches == [[4, 4, 4], [50], [0, 1, 9], [9]]


def test_merges_overlapping_adjacent_and_duplicate_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 9, 10), (1, 11, 12), (1, 11, 12), (2, 5, 6)]
    merged_df = frames.merge_spans(
        create_literal_df(spark, spans, "doc_id INT, start INT, stop INT")
    )
    assert_same_rows(merged_df.collect(), [(1, [(0, 10), (11, 12)]), (2, [(5, 6)])])


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(hash_filter.MAX_WORDS, 0.03), (30, 0.6)]
)
def test_hash_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(hash_filter, "MAX_WORDS", max_words)
    members, non_members = np.random.default_rng(0).integers(
        2**64, size=(2, 1000), dtype=np.uint64
    )
    members_df = spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    might_contain = hash_filter.build_hash_filter(members_df, "hash")
    assert (
        might_contain(members).all() and might_contain(non_members).mean() < most_others
    )


def test_sample_by_hash_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        frames.sample_by_hash(spark.range(0, 9000, 1, n), "id", 20) for n in (1, 7)
    )
    assert single_partition_df.count() == 20
    assert_same_rows(single_partition_df, multi_partition_df)
