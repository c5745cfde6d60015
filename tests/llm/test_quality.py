"""Tests for the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from logstencil.llm import queries
from logstencil.llm.filters import linear_svm, quality
from logstencil.llm.filters.quality import (
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from logstencil.runtime.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows, to_tuples

# Every fourth text is deliberately corrupted to serve as a low-quality example.
TEXTS = {
    n: (
        make_random_text(n, 60)
        if n % 4
        else make_random_text(n, 60).upper().replace(" ", "!! ")
    )
    for n in range(80)
}


def labels(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id BIGINT, quality INT")


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(linear_svm, "_TOLERANCE", 1e-9)
    monkeypatch.setattr(linear_svm, "_MAX_EPOCHS", 3000)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 6)) * (rng.random((30, 6)) < 0.6)
    signs = np.sign(vectors[:, 0] + rng.normal(0, 0.5, 30))
    examples = [(np.flatnonzero(row), row[row != 0]) for row in vectors]
    weights, bias = linear_svm.fit_linear_svm(examples, signs, size=6, cost=1)

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(1 - signs * (vectors @ params[:-1] + params[-1]), 0).sum()
        )

    fitted_params = np.append(weights, bias)
    assert all(
        objective(fitted_params) < objective(fitted_params + step)
        for step in rng.normal(0, 0.01, (500, 7))
    )


def test_ngram_features_are_binary_and_respect_document_boundaries():
    texts = ["a b a b a b", None, "b b", "b a b a b a b a b"]
    features, counts = quality.extract_ngram_features(pa.array(texts))
    batched = [part.tolist() for part in np.split(features, np.cumsum(counts)[:-1])]
    unbatched = [
        quality.extract_ngram_features(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
    assert batched == unbatched and batched[0] == batched[3] and batched[1] == []


def test_classifier_handles_edge_cases(spark):
    documents_df = add_noise_rows_and_columns(
        make_documents_df(spark, TEXTS | EDGE_CASE_TEXTS)
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (None, 0),
        (41, None),
        (42, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        documents_df, labels(spark, label_rows * 2), max_examples=30
    )
    scores = dict(to_tuples(score_documents(documents_df, model)))
    assert scores.keys() == (TEXTS | EDGE_CASE_TEXTS).keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-7] == scores[-6] == scores[-5]
    assert [n for n in TEXTS if scores[n] < 0.3] == list(range(0, 80, 4))
    filtered_df = drop_low_quality(documents_df, model, 0.3)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n in scores if scores[n] >= 0.3]
    )


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([1], 0.8, 1), ([0], 0, 0.2)]
)
def test_fit_handles_empty_or_single_class_labels(spark, known, low, high):
    documents_df = make_documents_df(spark, TEXTS)
    model = fit_quality_model(documents_df, labels(spark, enumerate(known * 20)))
    assert all(
        low <= score <= high
        for _, score in to_tuples(score_documents(documents_df, model))
    )


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    def run_classifier(name: str, flip: bool) -> list[tuple]:
        rows = [(n, text, name, name, flip + n) for n, text in TEXTS.items()]
        is_flipped = {n: flip and zlib.crc32(str(n).encode()) % 5 == 0 for n in TEXTS}
        label_rows = [(n, int((n % 4 > 0) != is_flipped[n]), int(flip)) for n in TEXTS]
        corpus_dir = write_corpus(
            tmp_path / name, documents=rows[:: 1 - 2 * flip], labels=label_rows
        )
        return to_tuples(queries.quality_classifier(spark, corpus_dir))

    assert_same_rows(run_classifier("plain", False), run_classifier("flipped", True))


def test_held_out_recall_on_sample_corpus(spark, sample):
    true_labels = {row.doc_id: row.quality for row in sample.rows("labels")}
    rows = queries.quality_classifier(spark, sample.path).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            x.predicted
            for x in rows
            if x.held_out and true_labels.get(x.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
