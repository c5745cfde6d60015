"""Queries on gateway access logs: call patterns, error rates and service dependencies."""

from pyspark.sql import DataFrame, SparkSession

from logstencil.functions.access import ACCESS_FIELDS
from logstencil.operators import access
from logstencil.operators.graphs import find_shortest_call_chains
from logstencil.plans import inputs
from logstencil.runtime.scratch import create_scratch_folder
from logstencil.sinks.ranked_lists import read_ranked_list, write_ranked_list


def extract_access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gateway record as a TCP, proxy-runtime or HTTP line and return its fields."""
    return inputs.load_access_records(spark, data_dir).select("seq", *ACCESS_FIELDS)


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested URL path with its normalised endpoint and request count."""
    return access.count_endpoints(inputs.load_access_records(spark, data_dir))


def label_access_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each gateway record with its call pattern."""
    return access.with_pattern(inputs.load_access_records(spark, data_dir)).select(
        "seq", "pattern"
    )


def count_access_patterns(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Count records per call pattern, write the ranked list ``envoy_patterns`` and read it back."""
    folder = f"{output_folder or create_scratch_folder(spark)}/envoy_patterns"
    counts = access.count_patterns(inputs.load_access_records(spark, data_dir))
    write_ranked_list(counts, folder, "pattern", header=True)
    return read_ranked_list(spark, folder, "pattern")


def count_endpoint_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per call pattern, ignoring the response status."""
    return access.count_patterns(
        inputs.load_access_records(spark, data_dir), with_status=False
    )


def service_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and errors from each instance to each service or TCP target."""
    return access.count_calls(inputs.load_access_records(spark, data_dir))


def service_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of each service."""
    return find_shortest_call_chains(
        access.build_call_edges(inputs.load_access_records(spark, data_dir))
    )


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gateway lines by trace id into one summary per request."""
    return access.summarize_traces(inputs.load_access_records(spark, data_dir))


def error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HTTP error rate per deployment."""
    return access.error_shares(inputs.load_access_records(spark, data_dir))


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error rate per called service and deployment."""
    return access.compute_hourly_error_rates(
        inputs.load_access_records(spark, data_dir)
    )
