"""Idempotent appends to plain Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstencil.runtime import files
from logstencil.sinks.write_once import write_once


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by batch id. Appending the same batch again is a no-op."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Project ``df`` to the table's columns and write it to the partition for ``batch_id``."""
        columns = StructType.fromDDL(self.schema).names
        write_once(df.select(*columns), self.folder, f"batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch id less than ``before``."""
        paths = (
            [files.escape_glob(self.folder)]
            if files.exists(self.spark, self.folder)
            else []
        )
        df = self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(*paths)
        return (df if before is None else df.filter(f"batch < {before}")).drop("batch")
