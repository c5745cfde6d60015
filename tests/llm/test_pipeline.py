"""Tests for the pipeline from raw documents to token files, and for every query on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from logstencil.llm import queries
from logstencil.llm.output.token_files import read_token_files
from logstencil.llm.tables import SCHEMAS
from logstencil.runtime.literals import create_literal_df
from tests.llm.corpora import add_noise_rows_and_columns, make_random_text, write_corpus
from tests.support.compare import assert_same_rows, to_tuples

QUESTION = make_random_text(500, 30)
JUNK = {0, 10, 20, 30, 40, 50}
COPIES = {61, 62, 65}
LEAKED = {63}
# The JUNK documents are deliberately corrupted so that the quality filter drops them.
TEXTS = {
    n: make_random_text(n, 80).replace(" ", "$$$ " if n in JUNK else " ")
    for n in range(60)
} | {
    60: make_random_text(60, 30_000),
    61: make_random_text(60, 30_000) + " more",
    62: make_random_text(1, 80),
    63: f"{make_random_text(63, 50)} {QUESTION}",
    64: None,
    65: "",
}
ROWS = [
    (n, text, None, ["web", "books", None][n % 3], None) for n, text in TEXTS.items()
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    labels = [(n, int(n not in JUNK), None) for n in range(45)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=ROWS, labels=labels, benchmark=[(1, QUESTION)]
    )


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory) -> list[list[tuple]]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    output_dir = tmp_path_factory.mktemp("stages")
    final_rows = to_tuples(corpus_pipeline.run(spark, corpus, str(output_dir)))
    *stage_names, last_stage = (name for name, _ in corpus_pipeline.STAGES)
    assert read_token_files(spark, f"{output_dir}/{last_stage}").count() == len(
        final_rows
    )
    return [
        ROWS,
        *(
            to_tuples(spark.read.parquet(f"{output_dir}/{name}"))
            for name in stage_names
        ),
        final_rows,
    ]


def test_each_stage_drops_only_expected_documents(results):
    for before, after, dropped_ids in zip(results, results[1:], (JUNK, COPIES, LEAKED)):
        assert_same_rows(after, [row for row in before if row[0] not in dropped_ids])


def test_mixed_documents_are_written_to_token_files(results):
    *_, clean_rows, mixed_rows, written_rows = results
    assert set(mixed_rows) <= set(clean_rows) and set(Counter(mixed_rows).values()) == {
        1,
        2,
    }
    sorted_rows = sorted(written_rows, key=lambda row: row[1])
    assert [row[0] for row in sorted_rows] == sorted(row[0] for row in mixed_rows)
    assert [row[1] for row in sorted_rows] == [
        0,
        *(row[1] + row[2] for row in sorted_rows[:-1]),
    ]


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stage_handles_null_ids_duplicate_rows_and_column_name_collisions(
    spark, corpus, results, number
):
    input_df = add_noise_rows_and_columns(
        create_literal_df(spark, results[number], SCHEMAS["documents"])
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, input_df, corpus)
    if "n_tokens" in result_df.columns:
        assert_same_rows(
            result_df.select("doc_id"), [row[:1] for row in results[number]] * 3
        )
    else:
        assert_same_rows(result_df, results[number + 1])


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (corpus_pipeline.run, "doc_id start n_tokens ids_crc32"),
        (queries.token_planes, "doc_id start n_tokens ids_crc32"),
        (
            queries.substring_dedup,
            "doc_id n_bytes n_removed n_spans kept_sha256:string",
        ),
        (queries.source_mix, "doc_id size source_size target:double taken copies:int"),
        (queries.simhash_dedup, "doc_id fingerprint:string component_id"),
        (queries.line_dedup, "doc_id n_lines n_removed n_runs text:string"),
        (queries.embedding_dedup, "vec_id n_links component_id kept:boolean"),
        (
            queries.license_scan,
            "doc_id n_words n_base first_word last_word base_labels:string",
        ),
        (
            queries.quality_classifier,
            "doc_id held_out:boolean score:double predicted:int",
        ),
        (queries.decontamination, "doc_id n_words n_hit n_items items_sha256:string"),
        (queries.html_extraction, "page_id url:string text:string n_chars"),
    ],
)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, tmp_path, query, columns
):
    result_df = query(spark, write_corpus(tmp_path))
    actual_schema = " ".join(
        f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in result_df.dtypes
    )
    assert f"{actual_schema} ".startswith(f"{columns} ") and result_df.collect() == []
