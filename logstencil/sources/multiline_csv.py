"""Reader for CSV exports whose quoted fields may contain line breaks, such as stack traces.

Spark's ``multiLine`` mode reads each file in a single task and cannot distinguish a short record
from one with empty fields. This module scans files as splittable text instead. A line with an odd
number of quotes toggles the in-quotes state (the ``flips`` column), so a running count of toggles
identifies the lines of each record. Only lines of multi-line records are shuffled.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    regexp_replace,
    size,
)

from logstencil.functions.csv_fields import field, with_fields
from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime import files
from logstencil.runtime.scratch import materialize
from logstencil.sources.csv_logs import CSV_FIELDS
from logstencil.sources.positions import mark_first_lines
from logstencil.sources.text_files import scan_files

# Two quotes that enclose more bytes than this are treated as unbalanced, not as one quoted field.
MAX_RECORD_BYTES = 64 << 20

_log = logging.getLogger(__name__)
_RECORD_KEYS = ["file_path", "record"]
_SPLIT_KEYS = ["file_path", "split_start"]


class FileCheckResult(NamedTuple):
    """Input paths, split into existing and missing files."""

    present: list[str]
    missing: list[str]


def check_files_exist(spark: SparkSession, paths: Iterable[str]) -> FileCheckResult:
    """Split ``paths`` into existing and missing files, logging a warning for each missing one."""
    result = FileCheckResult([], [])
    for path in dict.fromkeys(paths):
        if files.exists(spark, path):
            result.present.append(path)
        else:
            _log.warning("skipping missing file %s", path)
            result.missing.append(path)
    return result


def _compute_split_contexts(lines_df: DataFrame) -> DataFrame:
    """For each split, count the quote toggles in the preceding splits and in the whole file."""
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("split_start")
    return (
        lines_df.groupBy(*_SPLIT_KEYS)
        .agg(F.sum("flips").alias("own_flips"))
        .select(
            *_SPLIT_KEYS,
            (F.sum("own_flips").over(running_window) - col("own_flips")).alias(
                "earlier_flips"
            ),
            F.sum("own_flips").over(file_window).alias("file_flips"),
        )
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate materialized lines into records: ``file_path, seq, is_first, text``."""
    contexts_df = materialize(_compute_split_contexts(lines_df))
    starts_in_quotes_df = contexts_df.filter("earlier_flips % 2 = 1").selectExpr(
        *_SPLIT_KEYS, "1 AS inside"
    )
    flagged_df = lines_df.join(
        broadcast_if_small(starts_in_quotes_df), _SPLIT_KEYS, "left"
    )
    is_fragment = expr("flips = 1 OR (coalesce(inside, 0) + flips_so_far) % 2 = 1")
    fragments_df = flagged_df.filter(is_fragment).join(contexts_df, _SPLIT_KEYS)
    fragments_df = fragments_df.withColumn(
        "record", expr("(earlier_flips + flips_so_far - flips) div 2")
    )
    assembled_df = (
        fragments_df.join(_report_unbalanced_quotes(fragments_df), _RECORD_KEYS, "left")
        .groupBy(*_RECORD_KEYS, expr("if(stray_lines IS NULL, NULL, seq)"))
        .agg(
            F.min("seq").alias("seq"),
            bool_or("is_first").alias("is_first"),
            expr(
                r"array_join(sort_array(collect_list(struct(seq, text))).text, '\n') AS text"
            ),
        )
    )
    columns = ["file_path", "seq", "is_first", "text"]
    return (
        flagged_df.filter(~is_fragment)
        .select(columns)
        .union(assembled_df.select(columns))
    )


def _report_unbalanced_quotes(fragments_df: DataFrame) -> DataFrame:
    """Log and return unterminated or oversized records, whose lines are then read individually."""
    record_sizes_df = fragments_df.groupBy(*_RECORD_KEYS, "file_flips").agg(
        count("*").alias("stray_lines"), F.sum(octet_length("text") + 1).alias("size")
    )
    is_unbalanced = f"size > {MAX_RECORD_BYTES} OR record = file_flips div 2"
    unbalanced_df = materialize(
        record_sizes_df.filter(is_unbalanced).select(*_RECORD_KEYS, "stray_lines")
    )
    # Safe to collect: at most one row per file, plus one per MAX_RECORD_BYTES of input.
    for path, _, line_count in unbalanced_df.collect():
        _log.warning(
            "reading %d lines after a stray quote in %s one by one", line_count, path
        )
    return unbalanced_df


def scan_csv_files(
    spark: SparkSession,
    listed: FileCheckResult,
    root: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Scan all records in the files, including headers and short records but not empty lines.

    Returns ``file_path`` (relative to ``root``), ``seq`` (the position in the file),
    ``is_header``, ``field_count`` and the first five fields, with missing fields as empty strings.
    Nothing is trimmed, except that ``crlf`` removes one trailing carriage return per record.
    """
    quote_parity = expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2"""
    )
    lines_df = scan_files(spark, listed.present, root).withColumn("flips", quote_parity)
    # Materialize the scan: a rescan could split files differently if the executor count changes.
    records_df = _assemble_records(
        materialize(mark_first_lines(lines_df, flips_so_far=col("flips")))
    )
    if crlf:
        records_df = records_df.withColumn("text", regexp_replace("text", r"\r\z", ""))
    return with_fields(records_df.filter("is_first OR text != ''")).select(
        "file_path",
        "seq",
        col("is_first").alias("is_header"),
        size("fields").alias("field_count"),
        *(
            coalesce(field(index), lit("")).alias(name)
            for index, name in enumerate(CSV_FIELDS)
        ),
    )


def is_complete_record() -> Column:
    """Return a predicate that matches non-header records with all five fields."""
    return ~col("is_header") & (col("field_count") >= len(CSV_FIELDS))


def read_csv_files(
    spark: SparkSession,
    paths: Iterable[str],
    root: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Read complete records from ``paths``, mapping fields by position. Missing files are skipped."""
    records_df = scan_csv_files(spark, check_files_exist(spark, paths), root, crlf)
    return records_df.filter(is_complete_record()).select(
        "file_path", "seq", *CSV_FIELDS
    )
