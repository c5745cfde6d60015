"""Classify logs as gateway or service logs based on the log name."""

from pyspark.sql import Column
from pyspark.sql.functions import when

ENVOY = "envoy"
SERVICE = "service"
LOG_TYPES = (ENVOY, SERVICE)

# Substrings that identify each log type in a log name.
GATEWAY_MARKER = "envoy_gateway"
SERVICE_MARKER = "service_application"


def infer_type_by_suffix(log_name: Column) -> Column:
    """Infer the log type from the name's suffix, or return null. This is the rule mining uses."""
    is_gateway = log_name.endswith(GATEWAY_MARKER)
    is_service = log_name.endswith(SERVICE_MARKER)
    return when(is_gateway, ENVOY).when(is_service, SERVICE)


def infer_type_by_substring(log_name: Column) -> Column:
    """Infer the log type from a marker anywhere in the name (gateway first), or return null."""
    is_gateway = log_name.contains(GATEWAY_MARKER)
    is_service = log_name.contains(SERVICE_MARKER)
    return when(is_gateway, ENVOY).when(is_service, SERVICE)


def infer_type_or_default(log_name: Column) -> Column:
    """Detect gateway logs by suffix and default to the service type, even for a null name."""
    return when(log_name.endswith(GATEWAY_MARKER), ENVOY).otherwise(SERVICE)
