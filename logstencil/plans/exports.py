"""Queries that merge, measure and publish the templates exported by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.jobs.rebuild_catalog import export_clusters
from logstencil.operators import template_metrics, template_relations
from logstencil.operators.merging import (
    merge_in_order,
    merge_until_converged,
    prepare_exports,
)
from logstencil.operators.template_metrics import sum_counts_by_text
from logstencil.plans import inputs
from logstencil.runtime.scratch import create_scratch_folder, scratch_scope
from logstencil.sinks.exports import read_cluster_records
from logstencil.sinks.ranked_lists import read_ranked_list, write_ranked_list
from logstencil.sinks.snapshots import publish_snapshots, read_snapshots

_ENTRY_COLUMNS = ("log_type", "first_seq", "template", "line_count")
_RUN_KEYS = ("run_ts", "log_type")


def merge_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports of all shards and runs by similarity, summing their line counts."""
    return merge_in_order(prepare_exports(inputs.load_exports(spark, data_dir))).select(
        *_ENTRY_COLUMNS
    )


def merge_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports repeatedly until no two entries can be merged."""
    merged = merge_in_order(prepare_exports(inputs.load_exports(spark, data_dir)))
    return merge_until_converged(merged).select(*_ENTRY_COLUMNS)


def wildcard_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure over-merging per run and log type as the line-weighted share of wildcard tokens."""
    return template_metrics.compute_wildcard_ratios(
        inputs.load_exports(spark, data_dir), _RUN_KEYS
    )


def topk_coverage(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Compute the percentage of each run's lines covered by its most frequent templates."""
    totals = sum_counts_by_text(inputs.load_exports(spark, data_dir), _RUN_KEYS)
    return template_metrics.compute_top_coverage(totals, count, _RUN_KEYS)


def top_templates(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent templates of each log type across all runs."""
    return template_metrics.get_most_frequent(
        sum_counts_by_text(inputs.load_exports(spark, data_dir)), count
    )


def compare_template_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which templates were added, removed or retained between consecutive runs."""
    return template_metrics.compare_runs(inputs.load_exports(spark, data_dir))


def redundant_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported templates that are already covered by a more general template."""
    return template_relations.find_covered_templates(
        inputs.load_exports(spark, data_dir)
    )


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the exported templates into families of near-duplicates."""
    return template_relations.group_into_families(inputs.load_exports(spark, data_dir))


def snapshot_template_runs(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Publish a snapshot for each run that lacks one, and return the contents of all snapshots."""
    folder = output_folder or create_scratch_folder(spark)
    publish_snapshots(inputs.load_exports(spark, data_dir), folder)
    return read_snapshots(spark, folder)


def write_count_tsv(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write each exported template's total count to ``templates``, as a ranked list per log type."""
    folder = f"{output_folder or create_scratch_folder(spark)}/templates"
    write_ranked_list(
        sum_counts_by_text(inputs.load_exports(spark, data_dir)),
        folder,
        per=["log_type"],
    )
    return read_ranked_list(spark, folder, per=["log_type"])


def write_template_records(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write each file's mined clusters to ``records`` as JSON, for later merging or matching."""
    folder = f"{output_folder or create_scratch_folder(spark)}/records"
    with scratch_scope():
        export_clusters(inputs.lines(spark, data_dir, batched=True), folder)
    return read_cluster_records(spark, folder)
