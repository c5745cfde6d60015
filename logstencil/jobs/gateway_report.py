"""Build a report of gateway call patterns and service templates from a list of CSV exports."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from logstencil.functions.access import parse_access_fields
from logstencil.functions.log_types import ENVOY, SERVICE, infer_type_by_substring
from logstencil.functions.masks import TERMINAL_MASKS, mask
from logstencil.operators.access import with_pattern
from logstencil.operators.clustering import cluster_lines
from logstencil.operators.lines import mask_and_tokenize
from logstencil.operators.template_metrics import (
    get_most_frequent,
    compute_top_coverage,
)
from logstencil.runtime.files import unused
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.settings import MiningSettings
from logstencil.sinks.exports import publish_report
from logstencil.sinks.ranked_lists import read_ranked_list, write_ranked_list
from logstencil.sources.multiline_csv import (
    check_files_exist,
    is_complete_record,
    scan_csv_files,
)
from logstencil.sources.positions import number_across_files

REPORT_SETTINGS = MiningSettings(depth=4, threshold=0.4)
MAX_LISTED_ENTRIES = 20
COVERAGE_TOP_N = 5


class GatewayReport(NamedTuple):
    """Outputs of :func:`build_gateway_report`.

    Attributes:
        entries: The union of both ranked lists, as ``log_type, template, line_count``.
        record_counts: Gateway and service record counts per file, plus a total with a null path.
        coverage: The size of each list and the fraction of its lines covered by its top five.
        top_entries: The top 20 entries of each list.
        missing_files: Input files that were not found and were skipped.
    """

    entries: DataFrame
    record_counts: DataFrame
    coverage: DataFrame
    top_entries: DataFrame
    missing_files: list[str]


def _write_ranked_list(
    counts: DataFrame, folder: str, text_column: str, log_type: str
) -> DataFrame:
    write_ranked_list(counts, folder, text_column, header=True)
    ranked_list = read_ranked_list(counts.sparkSession, folder, text_column)
    return ranked_list.selectExpr(
        f"'{log_type}' AS log_type", f"{text_column} AS template", "line_count"
    )


def _normalize_records(raw_records: DataFrame, with_status: bool) -> DataFrame:
    """Return ``file_path, seq, log_type`` and ``value`` (the call pattern or masked message)."""
    classified = raw_records.withColumn(
        "log_type", when(is_complete_record(), infer_type_by_substring(col("log_name")))
    )
    is_gateway, is_service = (
        col("log_type") == log_type for log_type in (ENVOY, SERVICE)
    )
    parsed = classified.withColumns(parse_access_fields(when(is_gateway, col("value"))))
    normalized_value = when(is_gateway, col("pattern")).when(
        is_service, mask(classified.value, TERMINAL_MASKS)
    )
    enriched = with_pattern(parsed, with_status)
    return enriched.select(
        "file_path", "seq", "log_type", normalized_value.alias("value")
    )


def _count_records_by_file(records: DataFrame) -> DataFrame:
    return records.rollup("file_path").agg(
        count_if(col("log_type") == ENVOY).alias("gateway_records"),
        count_if(col("log_type") == SERVICE).alias("service_records"),
    )


def build_gateway_report(
    spark: SparkSession,
    paths: Iterable[str],
    output_folder: str,
    settings: MiningSettings = REPORT_SETTINGS,
    with_status: bool = True,
    crlf: bool = False,
) -> GatewayReport:
    """Count gateway call patterns and mine service templates, preserving multi-line messages.

    Service lines are clustered as one sequence, with files ordered by path. Both ranked lists and
    the summary tables are written under ``output_folder``. If ``with_status`` is false, calls that
    differ only in their HTTP status share a pattern. Set ``crlf`` if records end with CRLF.
    """
    patterns_path = unused(spark, f"{output_folder}/envoy_patterns")
    templates_path = unused(spark, f"{output_folder}/service_templates")
    input_files = check_files_exist(spark, paths)
    with scratch_scope():
        records = materialize(
            _normalize_records(
                scan_csv_files(spark, input_files, crlf=crlf), with_status
            )
        )
        gateway_records = records.filter(col("log_type") == ENVOY)
        patterns = (
            gateway_records.groupBy("value").count().toDF("pattern", "line_count")
        )
        service_records = number_across_files(
            records.filter(col("log_type") == SERVICE)
        )
        templates = materialize(
            cluster_lines(mask_and_tokenize(service_records, rules=()), settings)
        )
        entries = _write_ranked_list(patterns, patterns_path, "pattern", ENVOY).union(
            _write_ranked_list(templates, templates_path, "template", SERVICE)
        )
        top_entries = get_most_frequent(entries, MAX_LISTED_ENTRIES)
        return GatewayReport(
            entries,
            publish_report(
                _count_records_by_file(records), f"{output_folder}/record_counts"
            ),
            publish_report(
                compute_top_coverage(entries, COVERAGE_TOP_N),
                f"{output_folder}/coverage",
            ),
            publish_report(top_entries, f"{output_folder}/top_entries"),
            input_files.missing,
        )
