"""Tests for matching against catalogs that are too large to broadcast."""

import random

import pytest
from pyspark.sql.functions import udf

from logstencil.jobs.rebuild_catalog import with_matched_lines
from logstencil.matching.catalog import match_lines, score_lines
from logstencil.operators.lines import with_tokens
from logstencil.runtime.literals import create_literal_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.metrics import get_max_operator_output_rows

CATALOG_SCHEMA = "template_id BIGINT, log_type STRING, template STRING, st DOUBLE"


def make_random_texts(count: int, vocabulary: list[str], num_tokens: int) -> list[str]:
    rng = random.Random(count)
    return [" ".join(rng.choices(vocabulary, k=num_tokens)) for _ in range(count)]


def make_lines_df(spark, texts: list[str]):
    rows = [(seq, "service", text) for seq, text in enumerate(texts)]
    schema = "seq BIGINT, log_type STRING, masked_line STRING"
    return with_tokens(create_literal_df(spark, rows, schema))


def test_counting_matches_reads_each_line_once(spark, large_catalog):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("STRING")
    def make_line(seq):
        rows_read.add(1)
        return ["a b", "a c", "d e"][seq % 3]

    records_df = spark.range(30).selectExpr("id AS seq", "'service' AS log_type")
    lines_df = records_df.withColumn("masked_line", make_line("seq"))
    rows = [
        (template_id, "service", text, 0.5)
        for template_id, text in enumerate(["a <*>", "d e", "x y"])
    ]
    counts_df = with_matched_lines(
        create_literal_df(spark, rows, CATALOG_SCHEMA), with_tokens(lines_df)
    )
    assert_same_rows(
        counts_df.select("template_id", "matched_lines"), [(0, 20), (1, 10), (2, 0)]
    )
    assert rows_read.value == 30


def test_non_matching_candidates_are_not_materialized(spark, large_catalog):
    texts = make_random_texts(400, list("abcdefghijkl"), 30)
    rows = [
        (template_id, "service", text, 0.5) for template_id, text in enumerate(texts)
    ]
    pairs_df = score_lines(
        make_lines_df(spark, texts), create_literal_df(spark, rows, CATALOG_SCHEMA)
    )
    assert sorted((x.seq, x.template_id) for x in pairs_df.collect()) == [
        (n, n) for n in range(400)
    ]
    assert get_max_operator_output_rows(pairs_df) <= 2 * len(texts)


@pytest.mark.parametrize("block_tokens", [40, 100_000])
def test_selects_best_template_across_blocks(
    spark, large_catalog, monkeypatch, block_tokens
):
    monkeypatch.setattr("logstencil.matching.tiles.BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr("logstencil.matching.tiles.LANE_TOKENS", 500)
    vocabulary = [*"abcd", "<*>"]
    all_wildcards = " ".join(["<*>"] * 6)
    texts = [
        *make_random_texts(300, vocabulary, 6),
        all_wildcards,
        "u v w x y z",
        "x y",
    ]
    templates = [*make_random_texts(200, vocabulary, 6), all_wildcards]
    rows = [
        (n, "service", text, [0.3, 0.5, 1.0, 1.5][n % 4])
        for n, text in enumerate(templates)
    ]
    rows += [(-1, "service", "a b", 0.0), (-2, "service", "<*> <*>", float("-inf"))]
    expected = []
    for seq, tokens in enumerate(map(str.split, texts)):
        candidates = [
            (score, text.count("<*>"), -template_id, template_id)
            for template_id, _, text, threshold in rows
            if len(text.split()) == len(tokens)
            and (score := brute_force.score(tokens, text.split())) >= threshold
        ]
        score, *_, template_id = max(candidates, default=(None, None))
        expected.append((seq, template_id, score))
    matched_df = match_lines(
        make_lines_df(spark, texts), create_literal_df(spark, rows, CATALOG_SCHEMA)
    )
    assert_same_rows(matched_df.select("seq", "template_id", "score"), expected)
