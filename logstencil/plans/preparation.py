"""Queries that filter, clean and profile records before mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logstencil.functions.log_types import (
    infer_type_by_substring,
    infer_type_by_suffix,
    infer_type_or_default,
)
from logstencil.operators import profiling
from logstencil.operators.lines import (
    clean_messages,
    limit_messages_per_type,
    classify_messages,
)
from logstencil.plans import inputs
from logstencil.runtime.scratch import materialize, create_scratch_folder
from logstencil.sinks.exports import write_log_csv


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null or blank records and trim the remaining messages."""
    return clean_messages(inputs.records(spark, data_dir)).select(
        "seq", "log_name", "message"
    )


def filter_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway and service records, classified by substring and by the stricter suffix rule."""
    log_name = col("log_name")
    classified = inputs.records(spark, data_dir).select(
        "seq",
        "value",
        infer_type_by_substring(log_name).alias("substring_type"),
        infer_type_by_suffix(log_name).alias("suffix_type"),
    )
    return classified.filter("substring_type IS NOT NULL")


def classify_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a log type to every record, defaulting to service for non-gateway logs."""
    log_type = infer_type_or_default(col("log_name")).alias("log_type")
    return inputs.records(spark, data_dir).select("seq", "log_name", log_type)


def limit_per_type(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` messages of each log type, for a quick trial run."""
    messages = classify_messages(inputs.records(spark, data_dir)).select(
        "seq", "log_type", "value"
    )
    return limit_messages_per_type(messages, limit)


def sample_log_files(
    spark: SparkSession,
    data_dir: str,
    size: int = 200,
    output_folder: str | None = None,
) -> DataFrame:
    """Return a reproducible random sample of each export file and write it to ``samples`` as CSV."""
    sample = materialize(
        profiling.sample_per_file(inputs.records(spark, data_dir), size)
    )
    write_log_csv(sample, f"{output_folder or create_scratch_folder(spark)}/samples")
    return sample


def log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per log type and file, with subtotals per type and a grand total."""
    return profiling.compute_volume_rollup(
        classify_messages(inputs.records(spark, data_dir))
    )


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw and masked messages per log name."""
    return profiling.estimate_distinct(inputs.lines(spark, data_dir))


def approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the masked lines that account for at least 0.5% of their log type."""
    return profiling.find_heavy_hitters(inputs.lines(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message length quantiles per log name, to find long lines that are costly to mine."""
    return profiling.compute_length_quantiles(inputs.records(spark, data_dir))
