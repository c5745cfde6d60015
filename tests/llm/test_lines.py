"""Tests for line-level deduplication."""

import os
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from logstencil.llm import queries
from logstencil.llm.dedup import line_suffixes
from logstencil.llm.dedup.lines import remove_repeated_lines
from logstencil.runtime.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the analyzed plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget
    write_spy = property(
        lambda df: plans.append(df._jdf.queryExecution().analyzed().toString())
        or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", write_spy)
    return plans


def test_suffix_and_lcp_arrays_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_suffixes, "MAX_GROUP_ROWS", 25)
    rng = random.Random(0)
    sequences = [
        rng.choices([-(2**63), 5, 2**62], [6, 2, 1], k=n % 16 + 1) for n in range(30)
    ]
    suffixes = {
        (doc_id, pos): tuple(lines[pos:])
        for doc_id, lines in enumerate(sequences)
        for pos in range(len(lines))
    }
    rows = [(*key, len(suffix), suffix[0], 1) for key, suffix in suffixes.items()]
    schema = "doc_id BIGINT, pos INT, remaining INT, hash BIGINT, chars INT"
    ranked_df = line_suffixes.sort_suffixes(create_literal_df(spark, rows, schema))

    sorted_suffixes = sorted(suffixes.values())
    assert_same_rows(
        ranked_df.select("doc_id", "pos", "rank", "size"),
        [
            (*key, sorted_suffixes.index(suffix), sorted_suffixes.count(suffix))
            for key, suffix in suffixes.items()
        ],
    )
    assert_same_rows(
        line_suffixes.build_lcp_array(ranked_df).select("rank", "lcp"),
        [
            (rank, len(os.path.commonprefix([previous, suffix])))
            for rank, (previous, suffix) in enumerate(
                zip([(), *sorted_suffixes], sorted_suffixes)
            )
            if previous != suffix
        ],
    )


def test_line_dedup_handles_edge_cases_without_python_udfs(spark, written_plans):
    long_line = "This line is long enough to be deleted on its own."
    texts = EDGE_CASE_TEXTS | {
        1: f"a\nb\nc\n{long_line}\nd",
        2: "x\n\na\n \nb\n\ny\nd\n",
        3: f"z\n{long_line}\nc",
        4: "echo\n" * 6,
    }
    result_df = remove_repeated_lines(
        add_noise_rows_and_columns(make_documents_df(spark, texts))
    )
    rows = result_df.collect()
    assert_same_rows(rows, brute_force.without_repeated_lines(texts, 2, 40))
    deduped_texts = {row.doc_id: row.text for row in rows}
    assert [deduped_texts[n] for n in (1, 2, 3, 4)] == [
        texts[1],
        "x\n\n\ny\nd\n",
        "z\nc",
        "echo\n",
    ]
    plans = (
        "".join(written_plans) + result_df._jdf.queryExecution().analyzed().toString()
    )
    assert written_plans and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_random_lines_match_brute_force_with_higher_min_lines(spark):
    rng = random.Random(1)
    texts = {
        n: "\n".join(rng.choices([*"abcd", "", f"own {n}"], k=n % 14))
        for n in range(60)
    }
    result_df = remove_repeated_lines(
        make_documents_df(spark, texts), min_lines=3, long_line_chars=None
    )
    assert_same_rows(
        result_df.collect(), brute_force.without_repeated_lines(texts, 3, None)
    )


def test_line_dedup_on_sample_corpus(spark, sample):
    expected = brute_force.without_repeated_lines(get_texts_by_id(sample), 2, 40)
    assert_same_rows(
        queries.line_dedup(spark, sample.path),
        [(*counts, len(spans), text) for *counts, spans, text in expected],
    )
