"""Ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from logstencil.operators.salting import SALT_COLUMN, with_salt
from logstencil.runtime.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    The top rows per salt are selected first, so the task that ranks a group receives a bounded
    number of rows regardless of the group's size.
    """

    def filter_top_n(input_df: DataFrame, *partition_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= n)

    return filter_top_n(
        filter_top_n(with_salt(df), *keys, SALT_COLUMN).drop(SALT_COLUMN), *keys
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. ``order_by`` must not produce ties.

    Range partitions are ranked in parallel; only their row counts are shuffled to a single task.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "count"
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .count()
        .select(*range_keys, offset.alias("_earlier"))
    )
    local_rank = row_number().over(Window.partitionBy(range_keys).orderBy(*order_by))
    ranked = partitioned.withColumn("_place", local_rank).join(offsets, range_keys)
    return ranked.select(*df.columns, expr("int(_earlier + _place) AS rank"))
