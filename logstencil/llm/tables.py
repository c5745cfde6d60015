"""Schemas and readers for the corpus tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.runtime.files import escape_glob
from logstencil.runtime.sizing import repartition_if_small

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table. Its files may have wider types or more columns than ``SCHEMAS``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning it by id if small so expensive per-row work uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name), SCHEMAS[table_name].split()[0]
    )
