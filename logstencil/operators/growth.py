"""Growth curves of template count against lines read, showing whether mining saturates."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from logstencil.folding.slices import split_into_slices
from logstencil.runtime.scratch import materialize

MIN_SLICE_LINES = 50_000


def _slice_size(total: int) -> int:
    """Return the lines per slice. The square root keeps each slice and the slice list cheap to sort."""
    return max(MIN_SLICE_LINES, math.isqrt(total))


def _compute_decile_bounds(lines: DataFrame) -> DataFrame:
    """Return the cumulative ``lines_read`` and the ``last_seq`` at each decile of each log type.

    Lines are counted per ``seq`` range, and only ranges containing a decile boundary are sorted.
    """
    keys = ["log_type", "slice"]
    line_seqs = lines.select("log_type", "seq")
    sliced = split_into_slices(line_seqs, ["log_type"], lit(1), _slice_size)
    type_window = Window.partitionBy("log_type")
    slice_counts = sliced.census.withColumnRenamed("weight", "count").withColumns(
        {
            "before": F.sum("count").over(type_window.orderBy("slice")) - col("count"),
            "total": F.sum("count").over(type_window),
        }
    )
    decile_offsets = materialize(
        slice_counts.withColumn("tenth", expr("explode(sequence(1, 10))"))
        .withColumn("lines_read", expr("(total * tenth + 9) div 10"))
        .filter("lines_read - before BETWEEN 1 AND count")
        .selectExpr(*keys, "tenth", "lines_read", "int(lines_read - before) AS place")
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    ranked = sliced.rows.join(decile_offsets, keys, "semi").withColumn(
        "place", row_number
    )
    boundary_rows = ranked.join(decile_offsets, [*keys, "place"])
    return materialize(
        boundary_rows.selectExpr("log_type", "tenth", "lines_read", "seq AS last_seq")
    )


def compute_growth_curve(assignments: DataFrame) -> DataFrame:
    """Compute cumulative counts of distinct lines and clusters at each decile of a log type's lines.

    ``assignments`` is a materialized table of all lines: ``log_type, seq, masked_line, cluster_seq``.
    """
    # The line that creates a cluster may not be the first occurrence of its text, so it is also
    # emitted into a separate group.
    creation_seq = expr("explode(if(seq = cluster_seq, array(NULL, seq), array(NULL)))")
    events = (
        assignments.withColumn("founder", creation_seq)
        .groupBy("log_type", "masked_line", "founder")
        .agg(F.min("seq").alias("seq"), count("founder").alias("founders"))
    )
    cumulative_events = events.join(
        _compute_decile_bounds(assignments), "log_type"
    ).filter("seq <= last_seq")
    return cumulative_events.groupBy("log_type", "tenth", "lines_read").agg(
        expr("count_if(founder IS NULL) AS distinct_lines"),
        expr("coalesce(sum(founders), 0) AS num_templates"),
    )
