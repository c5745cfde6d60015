"""Batch word tokenization and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    posexplode_outer,
    xxhash64,
)
from xxhash import xxh64_intdigest

from logstencil.llm.support import arrays

# Byte translation tables, applied before splitting text on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

Ngrams = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of each n-gram's start index in the flat word array and its hash."""
NgramSelector = Callable[[np.ndarray, np.ndarray], Iterable[Ngrams]]
"""A function that selects n-grams, given all word hashes and the word count per text."""


class TokenizedBatch:
    """A tokenized batch of texts, with all words in ``flat`` and words per text in ``counts``."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = IDENTITY_TABLE
    ) -> None:
        data = arrays.concat_bytes(texts).translate(translation_table)
        translated = arrays.to_binary_array(data, arrays.byte_lengths(texts)).view(
            pa.string()
        )
        trimmed = pc.ascii_trim_whitespace(translated)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = word_lists.flatten()
        self.counts = arrays.list_lengths(word_lists)

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.flat.cast(pa.binary()).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of every word."""
        vocabulary, indices = self.distinct()
        digests = map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(vocabulary))[indices]


def all_ngrams(symbols: np.ndarray, counts: np.ndarray, width: int) -> Ngrams:
    """Return all n-grams of ``width`` symbols that do not cross a text boundary."""
    starts = arrays.window_starts(counts, width)
    return starts, arrays.rolling_hashes(symbols, width)[starts]


def extract_ngrams(texts: DataFrame, selector: NgramSelector) -> DataFrame:
    """Return one row per word n-gram chosen by ``selector``.

    Text is lowercased and split on whitespace and punctuation (ASCII only). The ``text`` column
    is replaced by ``words``, the n-gram's ``position`` in that array, its hash ``gram``, and
    ``leads``, which is true for exactly one row per text. A text with no n-grams still gets that
    row, with a null ``position`` and an arbitrary ``gram`` to avoid join skew.
    Drop ``words`` before a shuffle, since every row references the full array.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text"):
            words = TokenizedBatch(batch["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
            starts, ngram_hashes = map(
                np.concatenate, zip(*selector(words.hashes(), words.counts))
            )
            order = np.argsort(starts, kind="stable")
            starts = starts[order]
            text_offsets = arrays.offsets(words.counts)
            ngram_counts = np.diff(np.searchsorted(starts, text_offsets))
            positions = starts - np.repeat(text_offsets[:-1], ngram_counts)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    "words": arrays.to_list_array(words.flat, words.counts),
                    "grams": arrays.to_list_array(
                        ngram_hashes[order].view(np.int64), ngram_counts
                    ),
                    "positions": arrays.to_list_array(
                        positions.astype(np.int32), ngram_counts
                    ),
                }
            )

    ngram_schema = "words ARRAY<STRING>, grams ARRAY<BIGINT>, positions ARRAY<INT>"
    tokenized = texts.mapInArrow(
        tokenize_batches,
        f"{texts.select(passthrough_cols).schema.toNullable().toDDL()}, {ngram_schema}",
    )
    exploded = tokenized.select("*", posexplode_outer("grams").alias("slot", "gram"))
    return exploded.select(
        *passthrough_cols,
        "words",
        coalesce("gram", xxhash64(*passthrough_cols)).alias("gram"),
        get("positions", "slot").alias("position"),
        expr("coalesce(slot, 0) = 0").alias("leads"),
    )


def words_at_offsets(offsets: Iterable[int]) -> Column:
    """Return the words at ``offsets`` from an :func:`extract_ngrams` position; null if outside."""
    return array(*(get("words", col("position") + offset) for offset in offsets))
