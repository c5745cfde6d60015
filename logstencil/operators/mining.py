"""Two-phase mining: cluster each shard independently, then merge the resulting templates."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from logstencil.folding.rules import LineRule, MergeRule
from logstencil.folding.single_pass import fold_bounded_groups
from logstencil.operators.clustering import MaterializedLines, cluster_with_grid
from logstencil.operators.lines import with_tokens
from logstencil.operators.merging import merge_in_order
from logstencil.operators.routing import with_route
from logstencil.runtime.sizing import core_count
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings

MERGE_FAN_IN = 64


def mine_lines(
    lines: DataFrame,
    settings: MiningSettings = DEFAULT_SETTINGS,
    max_tasks: int | None = None,
) -> DataFrame:
    """Mine ``log_type, template, line_count`` in a single scan, ignoring arrival order.

    This is the cheapest mining strategy. Duplicate lines are pre-aggregated before the first
    shuffle, so a heavily repeated message costs one row. Distinct lines are hash-partitioned into
    shards, which avoids skew from a dominant token count, and clustered by descending frequency.
    Shards are then merged 64 at a time until one remains.

    The result depends only on the settings and the input lines, not on their order or
    partitioning. If set, ``max_tasks`` limits the number of tasks in every stage.
    """

    def limit_partitions(df: DataFrame) -> DataFrame:
        return df.coalesce(max_tasks) if max_tasks else df

    num_shards = settings.shards
    group_keys = ["n_tokens", "log_type", "shard"]
    order_by = [desc("line_count"), "text", "st"]
    line_counts = with_tokens(
        limit_partitions(
            limit_partitions(lines).groupBy("log_type", "masked_line").count()
        )
    )
    sharded = with_route(line_counts, settings.route_length).selectExpr(
        "n_tokens",
        "log_type",
        f"pmod(xxhash64(masked_line), {num_shards}) AS shard",
        "0L AS seq",
        "masked_line AS text",
        "array_join(route, ' ') AS route",
        "count AS line_count",
    )
    num_tasks = max_tasks or core_count(lines.sparkSession)
    clusters = fold_bounded_groups(
        sharded, group_keys, order_by, partial(LineRule, settings), num_tasks
    )
    while True:
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
        sharded = clusters.withColumns(
            {"shard": col("shard") % num_shards, "seq": col("first_seq")}
        )
        clusters = fold_bounded_groups(
            sharded, group_keys, order_by, MergeRule, num_tasks
        )
        if num_shards == 1:
            return clusters.selectExpr("log_type", "text AS template", "line_count")


def mine_shards_then_merge(
    lines: DataFrame | MaterializedLines,
    shard: str,
    grid: Sequence[MiningSettings] = (DEFAULT_SETTINGS,),
) -> DataFrame:
    """Cluster each shard in ``seq`` order, then merge the clusters in creation order.

    ``shard`` names the column that identifies a shard. Each cluster is merged using its own final
    threshold. Returns the entries of :func:`merge_in_order` per ``log_type`` and ``setting``, the
    index into ``grid``.
    """
    clusters = cluster_with_grid(lines, grid, by=["log_type", shard]).clusters
    return merge_in_order(clusters, order="first_seq", by=["log_type", "setting"])
