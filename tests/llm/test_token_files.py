"""Tests for writing and reading token IDs as compressed byte or bit planes."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logstencil.llm import queries
from logstencil.llm.output import token_files, tokenizing
from logstencil.llm.output.planes import PlaneLayout
from logstencil.llm.output.token_files import (
    read_chunk_index,
    read_token_files,
    write_token_files,
)
from logstencil.llm.output.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_noise_rows_and_columns,
    make_random_text,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_encodings(rows, path: str, end_id: int) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, ids)`` per row, encoding each full text in one call."""
    doc_ids, texts = zip(*sorted((doc_id, text or "") for doc_id, text in rows))
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ids = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    lengths = list(map(len, ids))
    return list(zip(doc_ids, accumulate(lengths, initial=0), lengths, map(bytes, ids)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.integers(1, 20), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, block_ids, plane_bits):
    layout = PlaneLayout(block_ids, plane_bits)
    assert (
        layout.decompress(layout.compress(np.array(ids, "<u4")), len(ids)).tolist()
        == ids
    )


def test_blocks_store_least_significant_plane_first():
    blocks = PlaneLayout(block_ids=2).compress(np.array([0x0102, 0x0304, 0x05], "<u4"))
    planes = [[zstandard.decompress(frame) for frame in frames] for frames in blocks]
    assert planes == [[b"\x02\x04", b"\x01\x03"], [b"\x05"]]


def test_decompress_raises_on_corrupted_plane():
    layout = PlaneLayout()
    ((frame,),) = layout.compress(np.arange(200, dtype="<u4"))
    # Deliberately corrupt one byte of the frame.
    with pytest.raises(zstandard.ZstdError):
        layout.decompress([[frame[:50] + b"\xff" + frame[51:]]], 200)


def test_writes_edge_case_rows_and_refuses_to_overwrite(spark, tmp_path):
    vocabulary = Vocabulary(tokenizer_path(), end_id=1, by_word=True)
    write_token_files(
        add_noise_rows_and_columns(make_documents_df(spark, EDGE_CASE_TEXTS)),
        str(tmp_path),
        vocabulary,
    )
    rows = [*EDGE_CASE_TEXTS.items()] * 2 + [
        (doc_id, None) for doc_id in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        expected_encodings(rows, vocabulary.path, 1),
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, {}), str(tmp_path), vocabulary)


def test_chunk_index_supports_doc_id_range_reads(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(token_files, "CHUNK_TEXT_BYTES", 300)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = {n * 37 % 101: make_random_text(n, n % 30) for n in range(101)}
    output_dir = f"{tmp_path}/out [1]"
    vocabulary = Vocabulary(tokenizer_path("byte_bpe_50k.json"), end_id=70_000)
    write_token_files(
        make_documents_df(spark, texts),
        output_dir,
        vocabulary,
        PlaneLayout(50, plane_bits=1),
    )
    expected = expected_encodings(texts.items(), vocabulary.path, 70_000)

    index = read_chunk_index(spark, output_dir).orderBy("start").collect()
    assert len(index) > len({chunk.file for chunk in index}) > 1
    assert [chunk.file for chunk in index] == sorted(chunk.file for chunk in index)
    assert all(chunk.start == expected[chunk.first_doc_id][1] for chunk in index)
    assert_same_rows(read_token_files(spark, output_dir), expected)
    range_df = read_token_files(spark, output_dir, doc_ids=(40, 44))
    assert sum("/chunks/" in file for file in range_df.inputFiles()) <= 2
    assert_same_rows(range_df, expected[40:45])
    assert read_token_files(spark, output_dir, doc_ids=(500, 600)).isEmpty()


def test_word_caching_and_eviction_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    word_encoder, text_encoder = (
        Encoder(Vocabulary(tokenizer_path(), 1, by_word)) for by_word in (True, False)
    )
    for seed in [0, 0, 1, 2, 0, 3, 2, 1]:
        texts = pa.array([make_random_text(seed, 60), "", EDGE_CASE_TEXTS[-2]])
        np.testing.assert_equal(word_encoder.encode(texts), text_encoder.encode(texts))


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="by_word"):
        Encoder(Vocabulary(tokenizer_path("byte_bpe_50k.json"), end_id=0, by_word=True))


def test_token_planes_on_sample_corpus(spark, sample):
    expected = expected_encodings(get_texts_by_id(sample).items(), tokenizer_path(), 1)
    assert_same_rows(
        queries.token_planes(spark, sample.path),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
