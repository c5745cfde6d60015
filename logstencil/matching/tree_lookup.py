"""Label lines with mined clusters using the same search as mining: by route, then by score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from logstencil.functions.text import WILDCARD, tokens
from logstencil.matching.catalog import match_lines
from logstencil.operators.routing import with_route
from logstencil.runtime.scratch import materialize
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings

_NODE_KEYS = ["log_type", "n_tokens", "path"]


def _with_leaf_path(
    lines: DataFrame, leaves: DataFrame, route_length: int
) -> DataFrame:
    """Add ``path`` by traversing each line's route, using the wildcard where a child is missing."""
    routed = with_route(lines, route_length).withColumn("path", F.slice("route", 1, 0))
    for level in range(route_length):
        child_path = f"concat(path, slice(route, {level + 1}, 1))"
        nodes = (
            leaves.withColumn("path", F.slice("path", 1, level + 1))
            .select(*_NODE_KEYS)
            .distinct()
        )
        wildcard_path = f"array_append(slice(path, 1, {level}), '{WILDCARD}')"
        routed = (
            routed.withColumn("path", expr(child_path))
            .join(nodes.withColumn("found", lit(True)), _NODE_KEYS, "left")
            .withColumn(
                "path",
                expr(f"if(found OR size(path) <= {level}, path, {wildcard_path})"),
            )
            .drop("found")
        )
    return routed


def _leaf_key() -> Column:
    return concat_ws(" ", "log_type", "path")


def look_up_clusters(
    lines: DataFrame, clusters: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ``cluster_seq`` and ``score`` of each line's matching cluster, or nulls if unmatched.

    ``clusters`` must come from ``cluster_lines`` with the same settings and are not updated. Each
    leaf is treated as a separate log type, so a line is only compared with clusters in its leaf.
    """
    leaves = materialize(clusters).withColumn("path", tokens(col("route")))
    catalog = leaves.select(
        _leaf_key().alias("log_type"),
        col("first_seq").alias("template_id"),
        "template",
        "st",
    )
    routed = _with_leaf_path(lines, leaves, settings.route_length)
    keyed_by_leaf = routed.withColumns(
        {"own_type": col("log_type"), "log_type": _leaf_key()}
    )
    matched = match_lines(keyed_by_leaf, catalog).withColumn(
        "log_type", col("own_type")
    )
    return matched.select(
        *lines.columns, col("template_id").alias("cluster_seq"), "score"
    )
