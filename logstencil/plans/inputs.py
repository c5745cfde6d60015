"""Common input DataFrames that most queries build on."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.matching.catalog import match_lines
from logstencil.operators.access import parse_access_records
from logstencil.operators.lines import mask_and_tokenize, classify_messages
from logstencil.runtime.sizing import repartition_if_small
from logstencil.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log records."""
    return read_table(spark, data_dir, "log_records")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gateway and service records that have a value."""
    return classify_messages(repartition_if_small(records(spark, data_dir)))


def lines(
    spark: SparkSession, data_dir: str, keep_blank: bool = False, batched: bool = False
) -> DataFrame:
    """Load the messages, mask them with the preset for their log type and tokenise them."""
    return mask_and_tokenize(
        messages(spark, data_dir), keep_blank=keep_blank, batched=batched
    )


def load_plain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless text logs, with each line in the ``value`` column."""
    return read_table(spark, data_dir, "plain_lines").withColumnRenamed(
        "line_text", "value"
    )


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unmerged templates exported by earlier runs."""
    return read_table(spark, data_dir, "shard_templates")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog of known templates."""
    return read_table(spark, data_dir, "known_templates")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its best catalog template and score, or nulls if unmatched."""
    return match_lines(lines(spark, data_dir), catalog(spark, data_dir))


def load_access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gateway records and parse their access log fields."""
    return parse_access_records(repartition_if_small(records(spark, data_dir)))
