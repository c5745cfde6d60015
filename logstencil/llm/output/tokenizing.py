"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logstencil.llm.support import arrays
from logstencil.llm.support.words import TokenizedBatch

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 14
_PROBE_TEXT = " It's  two\twords,\n\n12 Ünits. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path and the end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. Each
    worker then encodes a distinct word once and caches it, producing the same ids much faster.
    """

    path: str
    end_id: int
    by_word: bool = False


class Encoder:
    """A tokenizer with a size-bounded cache of encoded words.

    When broadcast, the instance lives as long as its worker, so the cache is reused across tasks.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(
            Path(vocabulary.path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        text_ids, *word_ids = self._encode_each(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        if vocabulary.by_word and text_ids != b"".join(word_ids):
            raise ValueError(
                f"{vocabulary.path} encodes white space, so by_word must be off"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the count per text."""
        if self._vocabulary.by_word:
            words = TokenizedBatch(texts)
            segments = self._encode_words(words)
            segment_counts = words.counts
        else:
            segments = self._encode_each(texts)
            segment_counts = np.ones(len(texts), int)
        ids = np.frombuffer(arrays.concat_bytes(segments), ID_TYPE)
        segment_offsets = (
            arrays.offsets(arrays.byte_lengths(segments)) // ID_TYPE.itemsize
        )
        text_offsets = segment_offsets[arrays.offsets(segment_counts)]
        return (
            np.insert(ids, text_offsets[1:], self._vocabulary.end_id),
            np.diff(text_offsets) + 1,
        )

    def _encode_words(self, words: TokenizedBatch) -> pa.BinaryArray:
        """Return the packed token ids of each word, calling the tokenizer only on cache misses."""
        if self._memory.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._memory = self._memory[: len(self._memory) // 2]
        distinct_words, inverse_indices = words.distinct()
        match_indices = pc.index_in(self._memory["word"], distinct_words)
        cached_ids = self._memory["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_each(new_words)
        new_entries = pa.table({"word": new_words, "ids": new_ids})
        self._memory = pa.concat_tables([self._memory, new_entries])
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            order[inverse_indices]
        )

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text, without appending ``end_id``."""
        packed = [pa.array([], pa.binary())]
        for batch_slice in arrays.slice_by_size(
            arrays.byte_lengths(texts), _BYTES_PER_CALL
        ):
            raw_texts = (
                texts[batch_slice].cast(pa.binary()).to_numpy(zero_copy_only=False)
            )
            strings = [raw_text.decode(errors="replace") for raw_text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
            byte_lengths = ID_TYPE.itemsize * np.fromiter(map(len, id_lists), int)
            packed.append(arrays.to_binary_array(ids.tobytes(), byte_lengths))
        return pa.concat_arrays(packed)
