"""Mine templates from unstructured plain text logs."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.functions.masks import GENERIC_MASKS
from logstencil.operators.clustering import cluster_lines
from logstencil.operators.lines import mask_and_tokenize
from logstencil.runtime.files import unused
from logstencil.runtime.scratch import scratch_scope
from logstencil.settings import MiningSettings
from logstencil.sinks.exports import read_template_records, write_template_records
from logstencil.sources.text_logs import read_text_folder

TEXT_SETTINGS = MiningSettings(depth=5, max_children=5, threshold=0.4)


def mine_text_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: MiningSettings = TEXT_SETTINGS,
) -> DataFrame:
    """Mask IP addresses and digits, then cluster each file independently in line order.

    Writes one ``file_path, template, line_count, st`` record per cluster to
    ``<output_folder>/clusters`` and returns those records.
    """
    clusters_path = unused(spark, f"{output_folder}/clusters")
    with scratch_scope():
        lines = mask_and_tokenize(read_text_folder(spark, input_folder), GENERIC_MASKS)
        clusters = cluster_lines(lines, settings, by=["file_path"])
        write_template_records(clusters, clusters_path, "file_path")
    return read_template_records(spark, clusters_path, "file_path")
