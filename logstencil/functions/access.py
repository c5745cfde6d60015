"""Parse fields and call patterns from gateway access log lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from logstencil.functions.regex import to_jvm_regex
from logstencil.functions.text import WILDCARD

# Patterns for gateway log lines: TCP connections, internal proxy messages and HTTP requests.
TCP_LINE = r'^"-\s+-\s+-"'
TCP_TARGET = r'"(\d{1,3}(?:\.\d{1,3}){3}):\d{2,5}"\s+outbound\|(\d+)'
INTERNAL_LINE = r"(?i)^(?:warning|error|info|debug|trace)\s"
REQUEST = r'"([A-Z]+)\s+(/\S*?)\s+(HTTP/\d(?:\.\d)?)"'
STATUS = r'HTTP/\d(?:\.\d)?"\s+(\d{3})'
TRACE_ID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
CALLED_SERVICE = r'"(\w[\w.-]*):\d{2,5}"'
ID_SEGMENT = r"[A-Z0-9_-]+"

_HTTP_FIELDS = {
    "method": (REQUEST, 1),
    "path": (REQUEST, 2),
    "protocol": (REQUEST, 3),
    "status": (STATUS, 1),
    "trace_id": (f'"({TRACE_ID})"', 1),
    "service": (CALLED_SERVICE, 1),
}
ACCESS_FIELDS = ("is_tcp", "is_internal", *_HTTP_FIELDS, "tcp_target")


def parse_access_fields(message: Column) -> dict[str, Column]:
    """Parse ``ACCESS_FIELDS`` from a raw gateway message. Fields that do not apply are empty."""

    def extract(pattern: str, group: int) -> Column:
        return regexp_extract(message, to_jvm_regex(pattern), group)

    is_tcp = message.rlike(to_jvm_regex(TCP_LINE))
    is_internal = message.rlike(to_jvm_regex(INTERNAL_LINE))
    not_http = is_tcp | is_internal
    target = btrim(
        concat_ws(":", extract(TCP_TARGET, 1), extract(TCP_TARGET, 2)), lit(":")
    )
    return {
        "is_tcp": is_tcp,
        "is_internal": is_internal,
        **{
            name: when(not_http, "").otherwise(extract(*spec))
            for name, spec in _HTTP_FIELDS.items()
        },
        "tcp_target": when(is_tcp, target).otherwise(""),
    }


def is_error(status: Column) -> Column:
    """Return whether an HTTP status is 400 or higher. A missing status is not an error."""
    return status.rlike("^[4-9]")


def extract_trace_id(message: Column) -> Column:
    """Extract the first trace id in a message, or an empty string if there is none."""
    return regexp_extract(message, TRACE_ID, 0)


def normalize_endpoint(path: Column) -> Column:
    """Normalize a URL path to an endpoint: ``/img/AB12/logo.min.svg?v=3`` gives ``img/<*>/svg``."""
    without_query = substring_index(path, "?", 1)
    segments = regexp_replace(btrim(without_query, lit("/")), "//+", "/")
    without_ids = regexp_replace(segments, f"(?<![^/]){ID_SEGMENT}(?![^/])", WILDCARD)
    without_stems = regexp_replace(without_ids, r"(?<![^/])[^/]*\.", "")
    return when(without_query.rlike("[^/]"), without_stems).otherwise(without_query)


def format_call_pattern(with_status: bool = True) -> Column:
    """Format a row's ``ACCESS_FIELDS`` as a call pattern, such as ``GET sailing/<*> → 200``."""
    tcp = expr(
        "if(tcp_target = '', 'TCP', 'TCP → port:' || split_part(tcp_target, ':', 2))"
    )
    http = concat(
        expr("if(method = '', '?', method) || ' '"),
        normalize_endpoint(col("path")),
        expr("if(status = '', '', ' → ' || status)") if with_status else lit(""),
    )
    return (
        when(col("is_tcp"), tcp)
        .when(col("is_internal"), "envoy internal")
        .otherwise(http)
    )
