"""Queries that mine templates from logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from logstencil.jobs.analysis import analyze_records
from logstencil.jobs.mine_with_rules import mine_with_rules
from logstencil.matching.tree_lookup import look_up_clusters
from logstencil.operators.catalog_health import with_raw_value
from logstencil.operators.clustering import assign_lines, cluster_lines, structured_log
from logstencil.operators.generalizing import generalize_lines, split_overmerged
from logstencil.operators.lines import deduplicate_lines, mask_and_tokenize
from logstencil.operators.mining import mine_lines, mine_shards_then_merge
from logstencil.operators.routing import cap_fanout, with_route
from logstencil.plans import inputs
from logstencil.runtime.scratch import create_scratch_folder
from logstencil.runtime.sizing import repartition_if_small
from logstencil.settings import ADAPTIVE_TEXT_SETTINGS, DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.exports import (
    publish_table,
    read_shard_templates,
    replace_shard_templates,
)
from logstencil.sources.tables import read_table

_CLUSTER_COLUMNS = ("log_type", "first_seq", "template", "line_count")


def mine_templates(
    spark: SparkSession, data_dir: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine templates and their line counts for each log type in a single scan."""
    return mine_lines(inputs.lines(spark, data_dir, batched=True), settings)


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's blocking key: its token count and up to two stable tokens from its ends."""
    return with_route(inputs.lines(spark, data_dir)).select(
        "seq", "log_type", "n_tokens", "route"
    )


def cap_route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's route, mapping keys beyond a node's fan-out limit to the wildcard key."""
    return cap_fanout(inputs.lines(spark, data_dir))


def generalize_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one template per log name, length and route from the tokens common to all its lines."""
    keys = ["log_name", "n_tokens", "route_text"]
    routed = with_route(deduplicate_lines(inputs.lines(spark, data_dir), ["log_name"]))
    groups = generalize_lines(
        routed.withColumn("route_text", array_join("route", " ")), keys
    )
    return groups.select(*keys, "template", "line_count")


def cluster_ordered(
    spark: SparkSession, data_dir: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all lines in one pass in arrival order, as the baseline for sharded mining."""
    return cluster_lines(inputs.lines(spark, data_dir), settings).select(
        *_CLUSTER_COLUMNS
    )


def cluster_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the unmasked text logs, raising each cluster's threshold as it generalises."""
    lines = mask_and_tokenize(inputs.load_plain_records(spark, data_dir), rules=())
    clusters = cluster_lines(lines, ADAPTIVE_TEXT_SETTINGS, by=())
    return clusters.select("first_seq", "template", "line_count", "st")


def cluster_by_shard(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Mine each export file independently, write the ``shard_clusters`` table and read it back."""
    table_path = f"{output_folder or create_scratch_folder(spark)}/shard_clusters"
    clusters = cluster_lines(
        inputs.lines(spark, data_dir), by=["log_type", "source_file"]
    )
    replace_shard_templates(clusters, inputs.records(spark, data_dir), table_path)
    return read_shard_templates(spark, table_path)


def mine_files_then_merge(
    spark: SparkSession, data_dir: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run deterministic two-phase mining: mine each export file independently, then merge."""
    merged = mine_shards_then_merge(
        inputs.lines(spark, data_dir), "source_file", [settings]
    )
    return merged.select(*_CLUSTER_COLUMNS)


def mine_adaptive_then_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-phase mining in which a generalised cluster accepts only exact matches."""
    return mine_files_then_merge(spark, data_dir, MiningSettings(adaptive=True))


def mine_with_user_rules(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run two-phase mining with the ``mask_rules`` table and write ranked lists to ``templates``."""
    records = inputs.records(spark, data_dir)
    rules = read_table(spark, data_dir, "mask_rules")
    return mine_with_rules(
        repartition_if_small(records),
        rules,
        output_folder or create_scratch_folder(spark),
        settings,
    )


def analyze_mined_templates(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine templates and report their rank, rarity, deployments, abnormal statuses and bursts."""
    records = repartition_if_small(inputs.records(spark, data_dir))
    return analyze_records(
        records, output_folder or create_scratch_folder(spark), settings
    ).templates


def assign_line_clusters(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Label each line with its assigned template and write the ``structured_log`` table."""
    labelled = structured_log(assign_lines(inputs.lines(spark, data_dir)))
    return publish_table(
        labelled, f"{output_folder or create_scratch_folder(spark)}/structured_log"
    )


def match_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct line by route against the final clusters from serial mining."""
    clustering = assign_lines(inputs.lines(spark, data_dir))
    matches = look_up_clusters(
        deduplicate_lines(clustering.assignments), clustering.clusters
    )
    return matches.select("first_seq", "log_type", "line_count", "cluster_seq", "score")


def split_overmerged_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the serial clusters until at most a third of each template's tokens are wildcards."""
    return split_overmerged(assign_lines(inputs.lines(spark, data_dir)).assignments)


def mine_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine new templates from lines with no catalog match, with an example line for each."""
    unmatched = inputs.matches(spark, data_dir).filter("template_id IS NULL")
    clusters = cluster_lines(unmatched).select(*_CLUSTER_COLUMNS)
    with_examples = with_raw_value(
        clusters, inputs.records(spark, data_dir), "first_seq"
    )
    return with_examples.selectExpr(*_CLUSTER_COLUMNS, "value AS example")
