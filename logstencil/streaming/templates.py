"""Incremental template updates from lines or exports that arrive in ``seq`` order.

All state lives in the template table: each batch resumes the fold from the stored rows and upserts
the ones it changed. Keyed streaming state would process all lines with the same token count in a
single task, whereas this approach parallelizes a large micro-batch exactly like a batch job.
"""

from pyspark.sql import DataFrame

from logstencil.operators.clustering import cluster_lines
from logstencil.operators.lines import mask_and_tokenize, classify_messages
from logstencil.operators.merging import merge_in_order, prepare_exports
from logstencil.settings import ADAPTIVE_TEXT_SETTINGS, DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.upsert_table import UpsertTable
from logstencil.streaming.job import StreamJob, for_each_batch

_CLUSTER_SCHEMA = "first_seq BIGINT, template STRING, line_count BIGINT"
_ENTRY_SCHEMA = f"log_type STRING, {_CLUSTER_SCHEMA}"
_TREE_STATE_SCHEMA = "n_tokens INT, route STRING, st DOUBLE, digits INT, drift BIGINT"


def stream_clusters(
    records_df: DataFrame, folder: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> StreamJob:
    """Cluster incoming lines and upsert the changed clusters into ``<folder>/clusters``."""
    spark = records_df.sparkSession
    table = UpsertTable(
        spark,
        f"{folder}/clusters",
        f"{_ENTRY_SCHEMA}, {_TREE_STATE_SCHEMA}",
        ["first_seq"],
    )

    def cluster_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = mask_and_tokenize(classify_messages(batch_df))
        clusters_df = cluster_lines(
            lines_df, settings, resume_from=table.read(before=batch_id)
        )
        table.upsert(clusters_df.filter("took_rows"), batch_id)

    return StreamJob(
        for_each_batch(
            records_df.select("seq", "log_name", "value"), folder, cluster_batch
        ),
        lambda: table.read().select("log_type", "first_seq", "template", "line_count"),
    )


def stream_text_clusters(
    plain_lines_df: DataFrame,
    folder: str,
    settings: MiningSettings = ADAPTIVE_TEXT_SETTINGS,
) -> StreamJob:
    """Cluster incoming unmasked text lines into ``<folder>/clusters``, with per-cluster thresholds.

    The state behind each adaptive threshold is persisted with its cluster, so it survives restarts.
    """
    spark = plain_lines_df.sparkSession
    table = UpsertTable(
        spark,
        f"{folder}/clusters",
        f"{_CLUSTER_SCHEMA}, {_TREE_STATE_SCHEMA}",
        ["first_seq"],
    )

    def cluster_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = mask_and_tokenize(batch_df, rules=())
        previous_clusters_df = table.read(before=batch_id)
        table.upsert(
            cluster_lines(lines_df, settings, (), previous_clusters_df).filter(
                "took_rows"
            ),
            batch_id,
        )

    return StreamJob(
        for_each_batch(
            plain_lines_df.selectExpr("seq", "line_text AS value"),
            folder,
            cluster_batch,
        ),
        lambda: table.read().select("first_seq", "template", "line_count", "st"),
    )


def stream_merged_templates(exports_df: DataFrame, folder: str) -> StreamJob:
    """Merge incoming template exports and upsert the changed entries into ``<folder>/entries``."""
    spark = exports_df.sparkSession
    table = UpsertTable(
        spark,
        f"{folder}/entries",
        f"{_ENTRY_SCHEMA}, merged_rows BIGINT",
        ["first_seq"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = merge_in_order(
            prepare_exports(batch_df), resume_from=table.read(before=batch_id)
        )
        table.upsert(entries_df.filter("took_rows"), batch_id)

    return StreamJob(for_each_batch(exports_df, folder, merge_batch), table.read)
