"""Anomaly detection for templates and log sources. ``matches`` is the output of ``match_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    size,
    struct,
)

from logstencil.functions.access import parse_access_fields, is_error, extract_trace_id
from logstencil.functions.log_types import ENVOY, SERVICE
from logstencil.operators.access import filter_has_field
from logstencil.runtime.scratch import materialize


def count_non200_statuses(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count gateway lines per template and non-200 status. Unmatched lines have a null template.

    The status is parsed from the raw value because masking removes it.
    """
    status = parse_access_fields(col("value"))["status"]
    gateway_lines = matches.filter(col("log_type") == ENVOY).withColumn(
        "status", status
    )
    counts = (
        gateway_lines.filter("status NOT IN ('', '200')")
        .groupBy("template_id", "status")
        .count()
    )
    enriched = counts.join(
        catalog.select("template_id", "template"), "template_id", "left"
    )
    return enriched.selectExpr(
        "template_id", "status", "template", "count AS line_count"
    )


def find_rare_templates(
    matches: DataFrame, catalog: DataFrame, max_share: float = 0.005
) -> DataFrame:
    """Return the templates that account for at most ``max_share`` of their log type's lines."""
    counts = matches.groupBy("log_type", "template_id").agg(
        count("*").alias("line_count")
    )
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy("log_type"))
    rare_templates = counts.withColumn("share", share).filter(col("share") <= max_share)
    enriched = rare_templates.join(
        catalog.select("template_id", "template"), "template_id"
    )
    return enriched.select("template_id", "log_type", "template", "line_count", "share")


def count_lines_by_environment(
    matches: DataFrame, catalog: DataFrame, envs: Sequence[str]
) -> DataFrame:
    """Pivot each template's line counts into ``<env>_lines`` columns and count its environments."""
    env = col("env")
    count_exprs = {f"{name}_lines": count_if(env == name) for name in envs}
    counts = (
        matches.filter(env.isin(list(envs)))
        .groupBy("template_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            size(array_remove(array(*count_exprs.values()), 0)).alias("env_count"),
        )
    )
    return catalog.select("template_id", "log_type", "template").join(
        counts, "template_id"
    )


def compute_peer_distances(matches: DataFrame) -> DataFrame:
    """Compare each instance's template distribution with that of its peers under the same log name.

    The total variation distance is the sum of the shares by which the instance exceeds its peers,
    so only the templates that the instance itself logs need to be considered.
    """
    instance_keys = ["log_name", "env", "cmdb_id"]
    # Wrap the id in a struct so that the join is null-safe for unmatched lines.
    template_key = struct("template_id").alias("kind")
    instance_counts = materialize(
        matches.filter("cmdb_id IS NOT NULL")
        .groupBy(*instance_keys, template_key)
        .count()
    )
    pooled_counts = instance_counts.groupBy("log_name", "kind").agg(
        F.sum("count").alias("pooled")
    )
    pooled_counts = pooled_counts.withColumn(
        "all_lines", F.sum("pooled").over(Window.partitionBy("log_name"))
    )
    with_totals = (
        instance_counts.join(pooled_counts, ["log_name", "kind"])
        .withColumn(
            "line_count", F.sum("count").over(Window.partitionBy(*instance_keys))
        )
        .withColumn("peer_lines", F.expr("all_lines - line_count"))
    )
    excess_share = (
        "greatest(count / line_count - try_divide(pooled - count, peer_lines), 0)"
    )
    distances = with_totals.groupBy(*instance_keys, "line_count", "peer_lines").agg(
        F.expr(f"least(sum({excess_share}), 1) AS distance")
    )
    distance_expr = "CASE WHEN peer_lines = 0 THEN NULL WHEN distance < 1e-9 THEN 0 ELSE distance END"
    return distances.withColumn("distance", F.expr(distance_expr))


def count_failed_trace_lines(matches: DataFrame, access: DataFrame) -> DataFrame:
    """Count the traced lines of each service template that belong to failed requests.

    Both sides are pre-aggregated by trace so that a hot trace id does not skew the join.
    """
    by_trace = filter_has_field(access, "trace_id").groupBy("trace_id")
    outcomes = by_trace.agg(bool_or(is_error(col("status"))).alias("failed"))
    service_lines = matches.filter(col("log_type") == SERVICE)
    traced = service_lines.withColumn(
        "trace_id", extract_trace_id(col("value"))
    ).filter("trace_id != ''")
    joined = (
        traced.groupBy("trace_id", "template_id").count().join(outcomes, "trace_id")
    )
    totals = joined.groupBy("template_id").agg(
        F.sum("count").alias("traced_lines"),
        F.expr("sum(if(failed, count, 0)) AS failed_lines"),
        count_if("failed").alias("failed_traces"),
    )
    return totals.withColumn("failed_share", F.expr("failed_lines / traced_lines"))
