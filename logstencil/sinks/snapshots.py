"""Immutable template snapshots, one ``templates_<log_type>_<run_ts>`` folder per run and log type."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, url_decode, url_encode

from logstencil.operators.template_metrics import sum_counts_by_text
from logstencil.runtime import files
from logstencil.runtime.literals import create_literal_df
from logstencil.sinks.ranked_lists import parse_ranked_columns, write_ranked_list
from logstencil.sources.positions import file_path

_SNAPSHOT_PREFIX = "templates_"


def _list_published_snapshots(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.children(spark, folder)
        if name.startswith(_SNAPSHOT_PREFIX)
    ]


def publish_snapshots(templates_df: DataFrame, folder: str) -> list[str]:
    """Publish a snapshot for each new ``run_ts`` and ``log_type`` pair and return the new names.

    A single job writes all snapshots to a hidden staging folder before they are renamed into
    place, so each one is published atomically. Existing snapshots are never modified.
    """
    spark = templates_df.sparkSession
    snapshot_name = concat(
        lit(_SNAPSHOT_PREFIX), url_encode("log_type"), lit("_"), "run_ts"
    )
    published_df = create_literal_df(
        spark,
        [(name,) for name in _list_published_snapshots(spark, folder)],
        "snapshot STRING",
    )
    unpublished_df = templates_df.withColumn("snapshot", snapshot_name).join(
        published_df, "snapshot", "anti"
    )
    with files.TemporaryFolder(spark, folder, "_draft") as staging_dir:
        lists_dir = f"{staging_dir}/lists"
        write_ranked_list(
            sum_counts_by_text(unpublished_df, ["snapshot"]),
            lists_dir,
            per=["snapshot"],
        )
        partitions = [
            partition
            for partition in files.children(spark, lists_dir)
            if partition.startswith("snapshot=")
        ]
        names = [
            unquote(partition.removeprefix("snapshot=")) for partition in partitions
        ]
        for partition, name in zip(partitions, names):
            files.move(spark, f"{lists_dir}/{partition}", f"{folder}/{name}")
    return names


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read all published snapshots as ``log_type, run_ts, template, line_count``."""
    paths = [
        files.escape_glob(f"{folder}/{name}")
        for name in _list_published_snapshots(spark, folder)
    ]
    path_col = file_path()
    path_pattern = f"/{_SNAPSHOT_PREFIX}([^/]*)_(-?[0-9]+)/[^/]+$"
    return spark.read.text(paths, lineSep="\n").select(
        url_decode(regexp_extract(path_col, path_pattern, 1)).alias("log_type"),
        regexp_extract(path_col, path_pattern, 2).cast("long").alias("run_ts"),
        *parse_ranked_columns(),
    )
