"""Tests for benchmark contamination detection."""

import hashlib
import random

import duckdb

from logstencil.llm import queries
from logstencil.llm.filters.contamination import (
    compute_benchmark_overlap,
    drop_contaminated,
)
from logstencil.llm.sql import DECONTAMINATION_SQL
from logstencil.llm.tables import SCHEMAS
from logstencil.operators import lookups
from logstencil.runtime.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows

QUESTION_WORDS = make_random_text(10, 30).split()


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, SCHEMAS["benchmark"])


def test_drops_documents_at_13_gram_and_five_percent_thresholds(spark):
    shared_ngram = " ".join(QUESTION_WORDS[5:18])
    texts = {
        1: " ".join(QUESTION_WORDS[:12]),
        2: f"{make_random_text(11, 247)} {shared_ngram}",
        3: f"{make_random_text(11, 248)} {shared_ngram}",
        4: None,
    }
    documents_df = add_noise_rows_and_columns(make_documents_df(spark, texts))
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, " ".join(QUESTION_WORDS))])
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(1,), (3,), (4,)])


def test_handles_edge_case_rows(spark):
    items = [
        (9, " ".join(QUESTION_WORDS)),
        (10, " ".join(QUESTION_WORDS[10:25])),
        (10, "one two"),
        (None, "ONE!"),
        (3, "la " * 20),
        (4, None),
        (5, "?!"),
        (6, EDGE_CASE_TEXTS[2**63 - 1][-200:]),
    ]
    texts = EDGE_CASE_TEXTS | {
        1: "Q: " + ",\n".join(QUESTION_WORDS).replace("a", "A"),
        2: "do " + "la " * 99,
    }
    result_df = compute_benchmark_overlap(
        add_noise_rows_and_columns(make_documents_df(spark, texts)),
        make_benchmark_df(spark, items * 2),
    )
    assert_same_rows(result_df.collect(), brute_force.benchmark_overlap(texts, items))


def test_matches_variable_length_items_without_broadcast(spark, monkeypatch, set_conf):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("abc", [5, 5, 1], k=n))) for n in range(5, 60)]
    texts = {n: " ".join(rng.choices("ab", k=rng.randrange(80))) for n in range(200)}
    result_df = compute_benchmark_overlap(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert_same_rows(result_df.collect(), brute_force.benchmark_overlap(texts, items))


def test_empty_benchmark_has_no_overlap(spark):
    result_df = compute_benchmark_overlap(
        make_documents_df(spark, {1: make_random_text(1, 20)}),
        make_benchmark_df(spark, []),
    )
    assert_same_rows(result_df, [(1, 20, 0, [], [], False)])


def test_matches_brute_force_on_sample_corpus(spark, sample):
    def hash_item_ids(item_ids: list) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    items = [(row.item_id, row.text) for row in sample.rows("benchmark")]
    overlap = brute_force.benchmark_overlap(get_texts_by_id(sample), items)
    assert any(is_contaminated for *_, is_contaminated in overlap)
    assert_same_rows(
        queries.decontamination(spark, sample.path),
        [
            (*counts, len(ids), hash_item_ids(ids), is_contaminated)
            for *counts, _, ids, is_contaminated in overlap
        ],
    )


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample.path}/{name}.parquet'"
            )
        expected = connection.execute(DECONTAMINATION_SQL).fetchall()
    assert_same_rows(queries.decontamination(spark, sample.path), expected)
