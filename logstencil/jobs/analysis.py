"""Mine a log table and analyse the resulting templates in the same run."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from logstencil.functions.access import parse_access_fields
from logstencil.functions.event_time import parse_epoch_seconds, truncate_to_hour
from logstencil.functions.log_types import ENVOY
from logstencil.operators.access import parse_access_records, error_shares
from logstencil.operators.clustering import cluster_with_grid
from logstencil.operators.lines import mask_and_tokenize, classify_messages
from logstencil.operators.merging import merge_with_members
from logstencil.operators.ranking import with_rank
from logstencil.operators.template_metrics import summarize_mining
from logstencil.operators.trends import find_bursts
from logstencil.runtime.files import unused
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.exports import publish_report, publish_table

TOP_TEMPLATES = 5
RARE_TEMPLATE_DIVISOR = 200
_ENTRY_COLUMNS = ["log_type", "first_seq", "template", "line_count"]


class AnalysisResult(NamedTuple):
    """Outputs of :func:`analyze_records`, each read back from the subfolder of the same name.

    Attributes:
        templates: One row per template, with its ``rank`` within its log type, ``is_rare``,
            ``env_count``, ``non200_lines`` and ``burst_hours``.
        hourly_lines: Line counts per template, deployment and hour. The hour is null for lines
            without a timestamp.
        summary: Message count, template count and compression per log type.
        top_templates: The five most frequent templates per log type.
        error_shares: HTTP error rate per deployment.
    """

    templates: DataFrame
    hourly_lines: DataFrame
    summary: DataFrame
    top_templates: DataFrame
    error_shares: DataFrame


def analyze_records(
    records: DataFrame, output_folder: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> AnalysisResult:
    """Mine each ``source_file``, merge the results, and compute metrics per merged template.

    Each line is attributed to the template that its cluster was merged into. Lines are not
    re-matched, so all metrics reconcile with the mined counts.
    """
    spark = records.sparkSession
    paths = AnalysisResult._make(
        unused(spark, f"{output_folder}/{name}") for name in AnalysisResult._fields
    )
    with scratch_scope():
        messages = classify_messages(records)
        clustering = cluster_with_grid(
            mask_and_tokenize(messages, keep_blank=True),
            [settings],
            by=["log_type", "source_file"],
            assign=col("n_tokens") > 0,
        )
        entries, members = merge_with_members(clustering.clusters, order="first_seq")
        hourly_counts = materialize(
            _aggregate_hourly_counts(messages, clustering.assignments, members)
        )
        templates = publish_table(
            _summarize_templates(entries.filter("n_tokens > 0"), hourly_counts),
            paths.templates,
        )
        summary = summarize_mining(entries.withColumn("setting", lit(0)), [settings])
        top_templates = templates.filter(col("rank") <= TOP_TEMPLATES)
        return AnalysisResult(
            templates,
            publish_table(hourly_counts.drop("non200_lines"), paths.hourly_lines),
            publish_report(summary, paths.summary),
            publish_report(
                top_templates.select("log_type", "rank", *_ENTRY_COLUMNS[2:]),
                paths.top_templates,
            ),
            publish_report(
                error_shares(parse_access_records(records)), paths.error_shares
            ),
        )


def _aggregate_hourly_counts(
    messages: DataFrame, assignments: DataFrame, members: DataFrame
) -> DataFrame:
    """Count lines per template, deployment and hour, pre-aggregating by cluster before the join."""
    status = when(col("log_type") == ENVOY, parse_access_fields(col("value"))["status"])
    line_attributes = messages.select(
        "seq",
        "env",
        truncate_to_hour(parse_epoch_seconds(col("timestamp"))).alias("hour_start"),
        (~status.isin("", "200")).alias("is_non200"),
    )
    cluster_counts = (
        line_attributes.join(assignments.select("seq", "cluster_seq"), "seq")
        .groupBy(col("cluster_seq").alias("seq"), "env", "hour_start")
        .agg(count("*").alias("lines"), count_if("is_non200").alias("non200"))
    )
    return (
        cluster_counts.join(members, "seq")
        .groupBy("first_seq", "env", "hour_start")
        .agg(F.sum("lines").alias("line_count"), F.sum("non200").alias("non200_lines"))
    )


def _summarize_templates(entries: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    type_totals = entries.groupBy("log_type").agg(
        F.sum("line_count").alias("type_lines")
    )
    template_stats = hourly_counts.groupBy("first_seq").agg(
        count_distinct("env").cast("int").alias("env_count"),
        F.sum("non200_lines").alias("non200_lines"),
    )
    timestamped = hourly_counts.filter("hour_start IS NOT NULL").withColumnRenamed(
        "first_seq", "template_id"
    )
    hourly_totals = timestamped.groupBy("template_id", "hour_start").agg(
        F.sum("line_count").alias("line_count")
    )
    burst_counts = (
        find_bursts(hourly_totals)
        .groupBy("template_id")
        .count()
        .toDF("first_seq", "burst_hours")
    )
    return (
        with_rank(
            entries.select(_ENTRY_COLUMNS),
            ["log_type"],
            [desc("line_count"), "first_seq"],
        )
        .join(type_totals, "log_type")
        .withColumn(
            "is_rare", col("line_count") * RARE_TEMPLATE_DIVISOR <= col("type_lines")
        )
        .join(template_stats, "first_seq")
        .join(burst_counts, "first_seq", "left")
        .fillna({"burst_hours": 0})
        .select(
            *_ENTRY_COLUMNS,
            "rank",
            "is_rare",
            "env_count",
            "non200_lines",
            "burst_hours",
        )
    )
