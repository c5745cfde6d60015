"""Tests for resampling sources to target mixture weights."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from logstencil.llm import queries
from logstencil.llm.output import mixing
from logstencil.llm.output.mixing import apply_mix, pivotal_sample, plan_mix
from logstencil.runtime.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows


def assert_standard_mix(rows, texts, sources) -> None:
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    totals = Counter()
    for doc_id, size in sizes.items():
        totals[sources.get(doc_id)] += size
    sorted_sources = sorted(totals, key=lambda source: (source is None, source or ""))
    targets = brute_force.source_targets(
        totals, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )
    assert_same_rows([(row.doc_id, row.size) for row in rows], sizes.items())
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            x.source_size == totals[source] and math.isclose(x.target, target)
            for x in source_rows
        )
        assert all(
            abs(x.copies - target / totals[source]) < 1 for x in source_rows if x.size
        )
        assert (
            abs(sum(x.size * x.copies for x in source_rows) - target)
            <= max(x.size for x in source_rows) / 2
        )


def test_pivotal_sample_preserves_total_mass_and_is_unbiased():
    rng, trials = random.Random(0), 20_000
    entries = [
        (0, 10, 3.0),
        (1, 1, 0.9),
        (2, 0, 0.0),
        (3, 40, 10.0),
        (4, 5, 2.5),
        (5, 7, 0.0),
    ]
    totals = Counter()
    for _ in range(trials):
        *resolved, residual = result = list(
            pivotal_sample((*entry, rng.random()) for entry in entries)
        )
        assert residual[3] and all(mass in (0, size) for _, size, mass, _ in resolved)
        assert math.isclose(sum(row[2] for row in result), 16.4)
        totals.update({doc_id: mass for doc_id, _, mass, _ in result})
    for doc_id, size, mass in entries:
        assert totals[doc_id] / trials == pytest.approx(mass, abs=0.015 * size)


def test_mix_handles_edge_cases(spark):
    texts = EDGE_CASE_TEXTS | {n: "w " * (n % 7) for n in range(90)}
    sources = {n: ["", "Z", "a", "\uffff", "😀", None][n % 6] for n in range(90)} | {
        -6: "wordless"
    }
    documents_df = add_noise_rows_and_columns(make_documents_df(spark, texts, sources))
    plan_df = queries.plan_standard_mix(documents_df)
    plan_rows = plan_df.collect()
    assert_standard_mix(plan_rows, texts, sources)
    assert not any(row.copies for row in plan_rows if row.size == 0)
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text"),
        [
            (row.doc_id, texts[row.doc_id])
            for row in plan_rows
            for _ in range(row.copies)
        ],
    )


def test_mix_with_small_fan_in_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    texts = {n: "w " * (1 + n % 11) for n in range(400)}
    sources = {n: "aabbc"[n % 5] for n in texts}
    documents_df = make_documents_df(spark, texts, sources)
    plan_rows = queries.plan_standard_mix(documents_df).collect()
    assert_standard_mix(plan_rows, texts, sources)
    assert_same_rows(queries.plan_standard_mix(documents_df.repartition(3)), plan_rows)


def test_excludes_zero_or_missing_weight_sources_even_under_budget(spark):
    documents_df = make_documents_df(
        spark, {1: "a b", 2: "c", 3: "d"}, {1: "web", 2: "spam", 3: "unlisted"}
    )
    weight_rows = [("web", 1.0), ("spam", 0.0), ("absent", 9.0), ("web", None)]
    weights_df = create_literal_df(spark, weight_rows, "source STRING, weight DOUBLE")
    plan_df = plan_mix(documents_df, weights_df, budget=10, max_copies=3).select(
        "doc_id", "target", "copies"
    )
    assert_same_rows(plan_df, [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)])


def test_source_mix_on_sample_corpus(spark, sample):
    rows = queries.source_mix(spark, sample.path).collect()
    sources = {row.doc_id: row.source for row in sample.rows("documents")}
    assert_standard_mix(rows, get_texts_by_id(sample), sources)
    assert all(row.taken == row.size * row.copies for row in rows)
