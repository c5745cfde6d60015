"""Tests for license text detection."""

from hypothesis import given, settings
from hypothesis import strategies as st

from logstencil.llm import queries
from logstencil.llm.filters.license_texts import LicenseText
from logstencil.llm.filters.licenses import find_best_alignment, find_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows

WORD_STRATEGY = st.sampled_from([b"a", b"b", b"c"])


def matches_by_document(rows) -> dict[int, list[tuple]]:
    return {
        row.doc_id: [(x.start, x.stop, x.label, round(x.score, 3)) for x in row.matches]
        for row in rows
        if row.matches
    }


@settings(deadline=None)
@given(
    st.lists(WORD_STRATEGY, min_size=1, max_size=6),
    st.lists(WORD_STRATEGY | st.none(), max_size=10),
)
def test_best_alignment_minimizes_edit_distance(pattern, words):
    distance, start, stop = find_best_alignment(pattern, words)
    spans = [words[a:b] for b in range(len(words) + 1) for a in range(b + 1)]
    assert distance == min(brute_force.edit_distance(pattern, span) for span in spans)
    assert distance == brute_force.edit_distance(pattern, words[start:stop])


def test_find_licenses_handles_edge_cases(spark):
    texts = EDGE_CASE_TEXTS | {
        1: "cc by, CC-BY-SA; cc cc_by",
        2: "ccby general public licenses all rights, not reserved; écc by",
        3: make_random_text(3, 50_000) + " ALL\nRIGHTS\tRESERVED",
        4: "all rights",
        5: "reserved",
    }
    rows = find_licenses(
        add_noise_rows_and_columns(make_documents_df(spark, texts))
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (doc_id, len(brute_force.tokenize_words(text)))
            for doc_id, text in texts.items()
        ],
    )
    assert matches_by_document(rows) == {
        1: [
            (0, 2, "cc-by", 1),
            (2, 4, "cc-by", 1),
            (2, 5, "cc-by-sa", 1),
            (6, 8, "cc-by", 1),
        ],
        3: [(50_000, 50_003, "reserved", 1)],
    }


def test_fuzzy_matching_tolerates_edits_up_to_min_score(spark):
    words = [f"w{n}" for n in range(20)]
    variants = {
        1: words * 2,
        2: [*words[:5], "x", *words[5:10], "x", *words[10:15], "x", *words[15:]],
        3: [*words[:6], *words[8:]],
        4: ["x" if n in (2, 7, 12, 17) else word for n, word in enumerate(words)],
        5: ["x" if 5 <= n < 10 else word for n, word in enumerate(words)],
        6: [*words[10:], *words[:10]],
    }
    texts = {
        doc_id: " ".join(["see", *variant, "end"])
        for doc_id, variant in variants.items()
    }
    notice = LicenseText("notice", " ".join(words), min_score=0.8)
    assert matches_by_document(
        find_licenses(make_documents_df(spark, texts), [notice]).collect()
    ) == {
        1: [(1, 21, "notice", 1), (21, 41, "notice", 1)],
        2: [(1, 24, "notice", 0.85)],
        3: [(1, 19, "notice", 0.9)],
        4: [(1, 21, "notice", 0.8)],
    }


def test_license_scan_on_sample_corpus(spark, sample):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    texts = get_texts_by_id(sample)
    rows = queries.license_scan(spark, sample.path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [
            word.decode() for word in brute_force.tokenize_words(texts[row.doc_id])
        ]
        labels_by_start = {
            start: label
            for start in range(len(words))
            for phrase, label in phrases.items()
            if " ".join(words[start : start + 3] + [""]).startswith(f"{phrase} ")
        }
        bounds = (
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
        )
        base_labels = sorted(set(labels_by_start.values()))
        assert row[1:6] == (
            len(words),
            len(labels_by_start),
            *bounds,
            ",".join(base_labels),
        )
        labels = row.labels.split(",")
        assert set(base_labels) <= set(labels) and row.score == bool(row.labels)
        assert ("mit" in labels) == ("the mit license" in " ".join(words))
