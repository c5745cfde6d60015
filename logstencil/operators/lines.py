"""Preprocess raw records into the masked lines used for mining and matching.

A *record* has ``log_name`` and ``value``. A *message* is a record with a ``log_type`` and a value.
A *line* is a message with ``masked_line``, ``tokens`` and ``n_tokens``. Other columns are passed
through, and Spark prunes the unused ones.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, size, when

from logstencil.functions.batch_masks import mask_ascii_line
from logstencil.functions.log_types import LOG_TYPES, infer_type_by_suffix
from logstencil.functions.masks import MaskRule, mask, mask_by_type
from logstencil.functions.text import (
    normalize_whitespace,
    strip,
    tokens,
    explode_non_empty,
)
from logstencil.runtime.sizing import core_count


def clean_messages(records: DataFrame) -> DataFrame:
    """Add ``message``, the stripped value, and drop records whose value is null or blank."""
    return records.filter("value IS NOT NULL").withColumn(
        "message", explode_non_empty(strip("value"))
    )


def classify_messages(
    records: DataFrame, infer_type: Callable[[Column], Column] = infer_type_by_suffix
) -> DataFrame:
    """Add ``log_type`` and drop records with a null type or value."""
    classified = records.withColumn("log_type", infer_type(col("log_name")))
    return classified.filter("value IS NOT NULL AND log_type IS NOT NULL")


def limit_messages_per_type(
    messages: DataFrame, limit: int, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the first ``limit`` messages of each log type for a trial run; 0 disables the limit."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if not limit:
        return messages
    # Each partition emits its own top rows, so fewer partitions make the final merge smaller.
    coalesced = messages.coalesce(core_count(messages.sparkSession))
    per_type_dfs = (
        coalesced.filter(col("log_type") == log_type) for log_type in LOG_TYPES
    )
    return reduce(
        DataFrame.union, (df.orderBy(*order_by).limit(limit) for df in per_type_dfs)
    )


def with_tokens(df: DataFrame, text_col: str = "masked_line") -> DataFrame:
    """Add ``tokens`` and ``n_tokens`` from ``text_col``, which must be delimited by single spaces."""
    tokenized = df.withColumn("tokens", tokens(col(text_col)))
    return tokenized.withColumn("n_tokens", size("tokens"))


def mask_and_tokenize(
    messages: DataFrame,
    rules: Sequence[MaskRule] | None = None,
    keep_blank: bool = False,
    batched: bool = False,
) -> DataFrame:
    """Mask and tokenise ``value`` with ``rules``, by default the preset of each row's log type.

    Messages left without tokens are dropped unless ``keep_blank`` is set. In that case mining groups
    them under the empty template, which lets a job count them without scanning its input twice.

    With ``batched``, the presets mask ASCII messages in Arrow batches. This gives the same output
    faster but requires Python workers, so it suits jobs that already use them, such as mining.
    """
    value = col("value")
    masked = (
        mask_by_type(value, col("log_type")) if rules is None else mask(value, rules)
    )
    line = normalize_whitespace(col("masked_line"))
    if batched and rules is None:
        messages = messages.withColumn(
            "_ascii_line", mask_ascii_line(value, col("log_type"))
        )
        masked = when(isnull("_ascii_line"), masked)
        line = coalesce("_ascii_line", line)
    return with_tokens(
        messages.withColumn("masked_line", masked)
        .withColumn("masked_line", line if keep_blank else explode_non_empty(line))
        .drop("_ascii_line")
    )


def deduplicate_lines(
    lines: DataFrame, keys: Sequence[str] = ("log_type",)
) -> DataFrame:
    """Deduplicate lines within ``keys``, adding ``line_count`` and the minimum ``seq`` as ``first_seq``."""
    line_counts = lines.groupBy(*keys, "masked_line").agg(
        count("*").alias("line_count"), F.min("seq").alias("first_seq")
    )
    return with_tokens(line_counts)


def tokenize_templates(templates: DataFrame) -> DataFrame:
    """Normalize whitespace in ``template`` and add its ``tokens`` and ``n_tokens``."""
    return with_tokens(
        templates.withColumn("template", normalize_whitespace(col("template"))),
        "template",
    )
