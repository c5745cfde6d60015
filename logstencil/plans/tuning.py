"""Queries that evaluate mining runs and tune their settings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from logstencil.jobs.scaling import measure_scaling
from logstencil.learning.labels import predict_labels, compute_holdout_accuracy
from logstencil.learning.thresholds import evaluate_thresholds
from logstencil.operators.clustering import (
    assign_lines,
    cluster_lines,
    materialize_lines,
)
from logstencil.operators.growth import compute_growth_curve
from logstencil.operators.lines import with_tokens
from logstencil.operators.mining import mine_shards_then_merge
from logstencil.operators.routing import profile_routes
from logstencil.operators.template_metrics import (
    compare_template_counts,
    summarize_mining,
)
from logstencil.plans import inputs
from logstencil.runtime.scratch import materialize, create_scratch_folder
from logstencil.runtime.sizing import is_small_input, repartition_if_small
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings, build_settings_grid
from logstencil.sinks.exports import publish_report
from logstencil.sources.tables import read_table

_log = logging.getLogger(__name__)


def _mine_and_summarize(
    spark: SparkSession, data_dir: str, grid: list[MiningSettings]
) -> DataFrame:
    lines = inputs.lines(spark, data_dir, keep_blank=True)
    return summarize_mining(mine_shards_then_merge(lines, "source_file", grid), grid)


def compression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, template count and their ratio per log type for per-file mining."""
    return _mine_and_summarize(spark, data_dir, [DEFAULT_SETTINGS]).drop(
        "depth", "st", "wildcard_ratio"
    )


def param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report template count, compression and over-merging for each depth and threshold."""
    return _mine_and_summarize(spark, data_dir, build_settings_grid()).drop(
        "total_lines", "mined_lines"
    )


def write_sweep_csv(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Sweep thresholds at the default depth, write the result to ``sweep`` as CSV and read it back."""
    summary = _mine_and_summarize(
        spark, data_dir, build_settings_grid(depths=[DEFAULT_SETTINGS.depth])
    )
    folder = f"{output_folder or create_scratch_folder(spark)}/sweep"
    return publish_report(summary.drop("total_lines", "mined_lines"), folder)


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the children, clusters and lines under each tree node to show skew and overflow."""
    return profile_routes(cluster_lines(inputs.lines(spark, data_dir)))


def compare_serial_and_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each template's line count between serial and per-file mining."""
    columns = ["seq", "source_file", "log_type", "masked_line"]
    lines = with_tokens(materialize(inputs.lines(spark, data_dir).select(*columns)))
    materialized = materialize_lines(lines, by=["log_type", "source_file"])
    return compare_template_counts(
        serial_count=cluster_lines(materialized),
        sharded_count=mine_shards_then_merge(materialized, "source_file"),
    )


def template_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct lines and templates after each 10% of the log, to check for saturation."""
    return compute_growth_curve(assign_lines(inputs.lines(spark, data_dir)).assignments)


def learn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each threshold's clusters against the ground-truth labels and identify the best."""
    labels = read_table(spark, data_dir, "line_labels")
    return evaluate_thresholds(inputs.lines(spark, data_dir), labels)


def learn_line_labels(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Predict a log statement label for each line and write the holdout accuracy to ``accuracy``."""
    labels = read_table(spark, data_dir, "line_labels")
    predictions = predict_labels(inputs.lines(spark, data_dir), labels)
    folder = f"{output_folder or create_scratch_folder(spark)}/accuracy"
    report = publish_report(compute_holdout_accuracy(predictions), folder).first()
    _log.info(
        "accuracy on %s held-out lines: %s", report.holdout_lines, report.accuracy
    )
    return predictions.drop("event_label")


def measure_mining_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark mining run time, throughput and speed-up as data size and worker count grow."""
    records = inputs.records(spark, data_dir)
    # Materialise small inputs with one partition per core first, so timings exclude the repartition.
    return measure_scaling(
        materialize(repartition_if_small(records))
        if is_small_input(records)
        else records
    )
