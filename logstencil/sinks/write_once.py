"""Atomic writes for file systems that support atomic folder renames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logstencil.runtime import files


def write_once(df: DataFrame, table_path: str, partition: str) -> None:
    """Write ``df`` as the Parquet folder ``partition`` in ``table_path``, unless it already exists.

    ``df`` is evaluated either way, because a stream only commits its state once a batch is fully
    consumed. Output goes to a hidden staging folder first, so partial writes are never visible.
    """
    spark = df.sparkSession
    with files.TemporaryFolder(spark, table_path, "_draft") as staging_dir:
        df.write.parquet(f"{staging_dir}/{partition}")
        if not files.exists(spark, f"{table_path}/{partition}"):
            files.move(spark, f"{staging_dir}/{partition}", f"{table_path}/{partition}")


@contextmanager
def staged_overwrite(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose entries replace same-named entries in ``folder`` on success.

    If the block raises, existing entries are left in place. Nothing is deleted: replaced entries
    are archived in ``_replaced/1``, ``_replaced/2`` and so on.
    """
    with files.TemporaryFolder(spark, folder, "_draft") as staging_dir:
        yield staging_dir
        archive_ids = filter(
            str.isdecimal, files.children(spark, f"{folder}/_replaced")
        )
        archive_dir = f"{folder}/_replaced/{max(map(int, archive_ids), default=0) + 1}"
        for name in files.children(spark, staging_dir):
            if files.exists(spark, f"{folder}/{name}"):
                files.move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
            files.move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
