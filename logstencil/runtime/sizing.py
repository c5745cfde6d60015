"""Cheap input size checks that use file metadata instead of scanning rows."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from logstencil.runtime.files import size_in_bytes

SMALL_INPUT_BYTES = 16 << 20
_SMALL_INPUT_FILES = 64


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` reads from a few small files. Non-file sources count as large."""
    # The public inputFiles() would copy a large table's paths out of the JVM one by one.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_FILES:
        return False
    spark = df.sparkSession
    return (
        sum(size_in_bytes(spark, unquote(file)) for file in files) <= SMALL_INPUT_BYTES
    )


def repartition_if_small(df: DataFrame, key: str = "seq") -> DataFrame:
    """Repartition a small input across all cores for costly per-row work; return others as is."""
    if not is_small_input(df):
        return df
    return df.repartition(core_count(df.sparkSession), key)


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism
