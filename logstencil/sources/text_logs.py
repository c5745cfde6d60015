"""Reader for headerless text logs with one message per line."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.functions.text import strip, explode_non_empty
from logstencil.sources.text_files import scan_folder


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-blank lines under ``folder``: ``file_path``, per-file ``seq``, stripped ``value``."""
    value = explode_non_empty(strip("text")).alias("value")
    return scan_folder(spark, folder).select("file_path", "seq", value)
