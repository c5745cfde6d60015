"""Whitespace normalization and tokenization.

A *normalized* text consists of tokens joined by single spaces. Lines and templates are kept in
that form because a string is much cheaper to shuffle and compare than an array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from logstencil.functions.regex import to_jvm_regex

WILDCARD = "<*>"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, to_jvm_regex(r"(?s)\S(?:.*\S)?"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of whitespace into a single space.

    Pass a plain column rather than an expression, because it is evaluated several times.
    """
    is_single_spaced = text.rlike(r"^\p{Print}*\z") & ~text.contains("  ")
    return trim(
        when(is_single_spaced, text).otherwise(
            regexp_replace(text, to_jvm_regex(r"\s+"), " ")
        )
    )


def tokens(normalized_text: Column) -> Column:
    """Split a normalized text into tokens. An empty string yields an empty array."""
    return when(normalized_text == "", array()).otherwise(split(normalized_text, " "))


def count_tokens(normalized_text: Column) -> Column:
    """Count the tokens in a normalized text without the cost of splitting it."""
    space_count = octet_length(normalized_text) - octet_length(
        replace(normalized_text, lit(" "))
    )
    return when(normalized_text == "", 0).otherwise(space_count + 1)


def count_wildcards(template_tokens: Column | str) -> Column:
    """Count the tokens that equal the wildcard."""
    return size(template_tokens) - size(array_remove(template_tokens, WILDCARD))


def explode_non_empty(text: Column) -> Column:
    """Select ``text`` and drop the row if it is empty.

    Spark would push a plain filter below the projection and evaluate an expensive ``text`` twice.
    """
    return explode(array_remove(array(text), ""))
