"""Vectorized masking of Arrow batches with the preset rules, several times faster than JVM regexes.

Arrow's digit, word and whitespace classes are ASCII-only. On ASCII text they match the semantics in
:mod:`~logstencil.functions.regex`, so non-ASCII text falls back to the JVM.

No log type's preset rules match across a space, so each distinct word in a batch is masked once.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from logstencil.functions.masks import MASKS_BY_TYPE, MaskRule

# Matches every whitespace run except a single space, which needs no replacement.
_WHITESPACE_RULE = MaskRule(r"[\t-\r\x1c-\x20]{2,}|[\t-\r\x1c-\x1f]", " ")


def _replace_all(texts: pa.Array, rules: Sequence[MaskRule]) -> pa.Array:
    for pattern, replacement in rules:
        texts = pc.replace_substring_regex(
            texts, pattern, replacement.replace("\\", "\\\\")
        )
    return texts


def _mask_words(texts: pa.Array, rules: Sequence[MaskRule]) -> pa.Array:
    word_lists = pc.split_pattern(texts, " ")
    words = pc.dictionary_encode(word_lists.values)
    masked = _replace_all(words.dictionary, rules).take(words.indices)
    space = pa.scalar(b" ", texts.type)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, masked), space)


def _mask_ascii_batch(texts: pa.Array, log_types: pa.Array) -> pa.Array:
    is_ascii = pc.string_is_ascii(texts)
    lines = pa.nulls(len(texts), pa.large_binary())
    for log_type, rules in MASKS_BY_TYPE.items():
        is_selected = pc.and_(is_ascii, pc.equal(log_types, log_type)).fill_null(False)
        masked = _mask_words(texts.filter(is_selected).cast(lines.type), rules)
        lines = pc.replace_with_mask(
            lines, is_selected, _replace_all(masked, [_WHITESPACE_RULE])
        )
    return pc.ascii_trim(lines.cast(texts.type), " ")


def mask_ascii_line(text: Column, log_type: Column) -> Column:
    """Mask ``text`` with its log type's preset rules and normalize whitespace.

    Returns null if the log type has no preset or the text is not ASCII.
    """
    return arrow_udf(_mask_ascii_batch, "STRING")(text, log_type)
