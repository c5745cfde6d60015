"""Build a catalog in steps that can be scheduled separately: export, merge and verify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from logstencil.matching.catalog import match_lines
from logstencil.operators.clustering import cluster_with_grid
from logstencil.operators.merging import merge_with_members, prepare_exports
from logstencil.runtime.files import unused
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.exports import (
    as_catalog,
    publish_table,
    read_cluster_records,
    write_cluster_records,
)


def export_clusters(
    lines: DataFrame, folder: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster each ``source_file`` independently and write the cluster records to ``folder``.

    Returns the masked lines from the scratch table used for clustering, so that a later step in
    the same scratch scope can reuse them without masking again.
    """
    unused(lines.sparkSession, folder)
    clustering = cluster_with_grid(lines, [settings], ["log_type", "source_file"])
    write_cluster_records(clustering.clusters, folder)
    return clustering.lines


def merge_exports(
    spark: SparkSession,
    exports_folder: str,
    catalog_table: str,
    threshold: float = DEFAULT_SETTINGS.threshold,
) -> DataFrame:
    """Merge exported cluster records, in ``first_seq`` order, into a new catalog table.

    Every template uses ``threshold`` as its match threshold. Returns the catalog read back from
    storage, with ``file_count``, the number of files that contributed to each template.
    """
    clusters = prepare_exports(read_cluster_records(spark, exports_folder))
    entries, members = merge_with_members(clusters, order="first_seq")
    catalog = publish_table(
        as_catalog(entries.withColumn("st", lit(threshold))), catalog_table
    )
    member_files = members.join(
        clusters.selectExpr("first_seq AS seq", "source_file"), "seq"
    )
    file_counts = member_files.groupBy(col("first_seq").alias("template_id")).agg(
        count_distinct("source_file").alias("file_count")
    )
    return catalog.join(file_counts, "template_id", "left")


def with_matched_lines(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``matched_lines``, the number of ``lines`` for which each template is the best match."""
    # Duplicate lines match the same template, so count them in one scan and match each only once.
    line_counts = lines.groupBy("log_type", "masked_line").count()
    matched_lines = F.sum("count").alias("matched_lines")
    match_counts = (
        match_lines(line_counts, catalog, are_distinct=True)
        .groupBy("template_id")
        .agg(matched_lines)
    )
    return catalog.join(match_counts, "template_id", "left").fillna(
        {"matched_lines": 0}
    )
