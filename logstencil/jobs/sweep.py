"""Run a parameter sweep on a CSV folder to see how the settings affect the mining results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logstencil.jobs.mine_folder import read_masked_lines
from logstencil.operators.clustering import cluster_with_grid
from logstencil.operators.merging import merge_in_order
from logstencil.operators.template_metrics import summarize_mining
from logstencil.runtime.files import unused
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.settings import (
    DEFAULT_SETTINGS,
    SWEEP_DEPTHS,
    SWEEP_THRESHOLDS,
    build_settings_grid,
)
from logstencil.sinks.exports import publish_report
from logstencil.sources.positions import number_across_files


def sweep_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    depths: Sequence[int] = SWEEP_DEPTHS,
    max_children: int = DEFAULT_SETTINGS.max_children,
    limit: int = 0,
) -> DataFrame:
    """Mine each file and merge the results for every combination of depth and threshold.

    The logs are read, masked and shuffled once for the whole grid. The template count, compression
    and wildcard fraction per log type and setting are returned and written to
    ``<output_folder>/sweep``.
    """
    grid = build_settings_grid(depths, thresholds, max_children)
    report_path = unused(spark, f"{output_folder}/sweep")
    with scratch_scope():
        lines = read_masked_lines(spark, input_folder, limit)
        file_clusters = cluster_with_grid(
            lines, grid, by=["log_type", "file_path"]
        ).clusters
        numbered_clusters = number_across_files(materialize(file_clusters), "first_seq")
        merged = merge_in_order(
            numbered_clusters, "first_seq", by=["log_type", "setting"]
        )
        summary = summarize_mining(merged, grid).drop("total_lines", "mined_lines")
        return publish_report(summary, report_path)
