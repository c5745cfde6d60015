"""Gateway analytics on the access table, which has one row per gateway record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    regexp_replace,
    timestamp_seconds,
    try_divide,
)

from logstencil.functions.access import (
    parse_access_fields,
    format_call_pattern,
    normalize_endpoint,
    is_error,
)
from logstencil.functions.event_time import parse_epoch_seconds, truncate_to_hour
from logstencil.functions.log_types import GATEWAY_MARKER
from logstencil.functions.text import explode_non_empty


def parse_access_records(records: DataFrame) -> DataFrame:
    """Filter to gateway records with a non-null value and add the parsed access fields."""
    gateway_records = records.filter(
        col("log_name").contains(GATEWAY_MARKER) & col("value").isNotNull()
    )
    return gateway_records.withColumns(parse_access_fields(col("value")))


def filter_has_field(access: DataFrame, field: str) -> DataFrame:
    """Keep the rows where ``field`` is non-empty."""
    return access.withColumn(field, explode_non_empty(col(field)))


def _error_count() -> Column:
    return count_if(is_error(col("status")))


def with_pattern(access: DataFrame, with_status: bool = True) -> DataFrame:
    """Add each row's call pattern as ``pattern``."""
    return access.withColumn("pattern", format_call_pattern(with_status))


def count_patterns(access: DataFrame, with_status: bool = True) -> DataFrame:
    """Count rows per call pattern, returning ``pattern, line_count``."""
    labelled = with_pattern(access, with_status)
    return labelled.groupBy("pattern").agg(count("*").alias("line_count"))


def count_endpoints(access: DataFrame) -> DataFrame:
    """Count requests per distinct path, returning ``path, endpoint, request_count``."""
    path_counts = (
        filter_has_field(access, "path")
        .groupBy("path")
        .agg(count("*").alias("request_count"))
    )
    return path_counts.select(
        "path", normalize_endpoint(col("path")).alias("endpoint"), "request_count"
    )


def count_calls(access: DataFrame) -> DataFrame:
    """Count calls and errors from each instance to each service or TCP target."""
    calls = access.withColumn(
        "target", explode_non_empty(expr("if(is_tcp, tcp_target, service)"))
    )
    return calls.groupBy("env", "cmdb_id", "target").agg(
        count("*").alias("call_count"), _error_count().alias("error_count")
    )


def build_call_edges(access: DataFrame) -> DataFrame:
    """Return distinct ``env, caller, callee`` edges; the caller is ``cmdb_id`` without its numeric suffix."""
    calls = filter_has_field(access.filter("cmdb_id IS NOT NULL"), "service")
    caller = regexp_replace("cmdb_id", r"-[0-9]+\z", "")
    return calls.select(
        "env", caller.alias("caller"), col("service").alias("callee")
    ).distinct()


def summarize_traces(access: DataFrame) -> DataFrame:
    """Aggregate to one row per trace id. Hot trace ids are partially aggregated before the shuffle."""
    traced = filter_has_field(access, "trace_id").withColumn(
        "time", parse_epoch_seconds(col("timestamp"))
    )
    per_service = traced.groupBy("trace_id", "service").agg(
        count("*").alias("calls"),
        _error_count().alias("errors"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    return per_service.groupBy("trace_id").agg(
        F.sum("calls").alias("call_count"),
        count_if(col("service") != "").alias("service_count"),
        F.sum("errors").alias("error_count"),
        timestamp_seconds(F.min("earliest")).alias("first_time"),
        timestamp_seconds(F.max("latest")).alias("last_time"),
    )


def error_shares(access: DataFrame, by: Sequence[str] = ("env",)) -> DataFrame:
    """Compute ``http_lines``, ``error_lines`` and the error rate (null without HTTP lines) per group."""
    counts = access.groupBy(*by).agg(
        count_if(col("status") != "").alias("http_lines"),
        _error_count().alias("error_lines"),
    )
    return counts.withColumn("error_share", try_divide("error_lines", "http_lines"))


def compute_hourly_error_rates(access: DataFrame) -> DataFrame:
    """Compute :func:`error_shares` per environment, called service and event-time hour."""
    with_hour = access.withColumn(
        "hour_start", truncate_to_hour(parse_epoch_seconds(col("timestamp")))
    )
    http_responses = filter_has_field(
        with_hour.filter("hour_start IS NOT NULL"), "status"
    )
    return error_shares(http_responses, ["env", "service", "hour_start"])
