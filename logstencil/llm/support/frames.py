"""DataFrame transformations that are robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from logstencil.operators.lookups import broadcast_if_small
from logstencil.runtime.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``content_col`` per key.

    The duplicate check reads only the key column, so full rows are not shuffled in the common
    case where keys are already unique.
    """
    df = df.filter(col(key_col).isNotNull())
    if df.groupBy(key_col).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content_col, to_json(row_struct)))
    return df.groupBy(key_col).agg(max_row.alias("row")).select("row.*")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with unique non-null ids, replacing null text with ``""``."""
    deduplicated = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), "text")
    )
    return deduplicated.withColumn("text", coalesce("text", lit("")))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose id is in ``excluded``, keeping all columns."""
    deduplicated = deduplicate_by_key(documents)
    excluded_ids = materialize(excluded.select("doc_id"))
    return deduplicated.join(
        broadcast_if_small(excluded_ids),
        deduplicated.doc_id == excluded_ids.doc_id,
        "left_anti",
    )


def sample_by_hash(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of ``key_col``, added as ``draw``.

    ``df`` should be materialized and have unique keys. It is prefiltered to a small multiple of
    the sample size so that tasks do not each emit ``sample_size`` rows.
    """
    hashed = df.withColumn("draw", shiftrightunsigned(xxhash64(key_col), 1))
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        hashed.filter(col("draw") < fraction * 2.0**63)
        .orderBy("draw")
        .limit(sample_size)
    )


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    order_by: Column | str,
    block_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are ordered by ``block_col`` and then by ``order_by``. Blocks are summed in parallel, and
    only the block totals are shuffled to a single task.
    """
    keys = [*group_cols, block_col]
    block_totals = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    block_offsets = block_totals.select(
        *keys, prefix_sum(value_col, block_col, group_cols).alias("_base")
    )
    local_sums = df.withColumn("before", prefix_sum(value_col, order_by, keys))
    return (
        local_sums.join(block_offsets, keys)
        .withColumn("before", expr("before + _base"))
        .drop("_base")
    )


def prefix_sum(
    value_col: str, order_by: Column | str, group_cols: Sequence[str]
) -> Column:
    """Return the exclusive prefix sum of ``value_col``. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open ``doc_id, start, stop`` ranges.

    Returns ``doc_id, spans``, where ``spans`` is a sorted array of disjoint ``(start, stop)``.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        coalesce(prev_max_stop < col("start"), lit(True)), col("start")
    )
    span_start = F.max("opens").over(window)
    spans = (
        ranges.select("doc_id", "start", "stop", new_span_start.alias("opens"))
        .select("doc_id", span_start.alias("start"), "stop")
        .groupBy("doc_id", "start")
        .agg(F.max("stop").alias("stop"))
    )
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def with_spans(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each document's ``spans`` from :func:`merge_spans`, defaulting to an empty array."""
    joined = documents.join(merge_spans(ranges), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once per row instead of per lambda element."""
    return transform(array(value), func)[0]
