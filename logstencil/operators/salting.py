"""Salting for two-stage aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

SALT_COLUMN = "_salt"
_NUM_SALTS = 256


def with_salt(df: DataFrame) -> DataFrame:
    """Add ``SALT_COLUMN``, which takes up to 256 values and is constant within a partition.

    Spark sends every task's partial aggregate for a key to one reducer, which overloads it when
    the aggregates are large and there are many tasks. Grouping by the salt first limits that
    reducer to 256 partial aggregates per key.
    """
    return df.withColumn(SALT_COLUMN, spark_partition_id() % _NUM_SALTS)
