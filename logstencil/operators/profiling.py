"""Profiling of logs before mining."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    xxhash64,
)

from logstencil.operators.ranking import top_n_per_group
from logstencil.operators.salting import SALT_COLUMN, with_salt
from logstencil.runtime.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14
_QUANTILES = (50, 90, 99)


def compute_volume_rollup(messages: DataFrame) -> DataFrame:
    """Roll up ``record_count`` per type and file, per type, and overall, labeled by ``level``."""
    file_counts = messages.groupBy("log_type", "source_file").count()
    grouping_sets = [["log_type", "source_file"], ["log_type"]]
    subtotals = file_counts.groupingSets(grouping_sets, "log_type", "source_file").agg(
        expr("if(grouping(source_file) = 0, 'file', 'type') AS level"),
        F.sum("count").alias("record_count"),
    )
    grand_total = file_counts.selectExpr(
        "'all' AS level", "coalesce(sum(count), 0) AS record_count"
    )
    combined = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return combined.select("level", "log_type", "source_file", "record_count")


def estimate_distinct(lines: DataFrame) -> DataFrame:
    """Count lines per log name and estimate distinct raw and masked lines with HyperLogLog."""
    source_columns = {"distinct_raw": "value", "distinct_masked": "masked_line"}
    sketches = (
        with_salt(lines)
        .groupBy("log_name", SALT_COLUMN)
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(column, _REGISTER_BITS).alias(name)
                for name, column in source_columns.items()
            ),
        )
    )
    return sketches.groupBy("log_name").agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )


def find_heavy_hitters(
    lines: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find masked lines that make up at least ``min_share`` of their log type.

    Uses fixed-size sketches. ``estimated_count`` is off by at most ``error / 2`` times the type's
    line count, so every line at or above ``min_share`` is reported and none below
    ``min_share - error``.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # A frequent-items sketch that tracks m items has an error below 3.5 / m of its input size.
    max_items_tracked = math.ceil(7 / error)
    top_k = math.ceil(1 / (min_share - error))
    sketches = (
        with_salt(lines)
        .groupBy("log_type", SALT_COLUMN)
        .agg(
            expr(
                f"approx_top_k_accumulate(masked_line, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("lines"),
        )
    )
    merged = sketches.groupBy("log_type").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        (F.sum("lines") * (min_share - error / 2)).alias("cut"),
    )
    candidates = merged.selectExpr(
        "log_type", "cut", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    heavy_hitters = candidates.filter("count >= cut")
    return heavy_hitters.selectExpr(
        "log_type", "item AS masked_line", "count AS estimated_count"
    )


def compute_length_quantiles(records: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum message length per log name.

    Lengths have low cardinality, so an exact histogram is as small as a sketch.
    """
    lengths = records.filter("value IS NOT NULL").withColumn("length", length("value"))
    log_window = Window.partitionBy("log_name")
    histogram = (
        lengths.groupBy("log_name", "length")
        .count()
        .withColumn("so_far", F.sum("count").over(log_window.orderBy("length")))
        .withColumn("total", F.sum("count").over(log_window))
    )
    quantiles = [
        expr(
            f"min(length) FILTER (WHERE 100 * so_far >= {percent} * total) AS p{percent}"
        )
        for percent in _QUANTILES
    ]
    return histogram.groupBy("log_name").agg(
        F.sum("count").alias("record_count"),
        *quantiles,
        F.max("length").alias("max_length"),
    )


def sample_per_file(records: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of ``size`` records from each ``source_file``.

    Sampling runs on the keys only; the full records are then fetched with a semi join.
    """
    hashed_keys = records.select(
        "source_file", "seq", xxhash64(lit(seed), "seq").alias("lot")
    )
    sampled_keys = top_n_per_group(
        hashed_keys, ["source_file"], ["lot", "seq"], size
    ).select("seq")
    return records.join(materialize(sampled_keys), "seq", "semi")
