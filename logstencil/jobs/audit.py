"""Run data quality checks on CSV exports before mining."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from logstencil.runtime.files import unused
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.sinks.exports import publish_report
from logstencil.sources.csv_logs import CSV_FIELDS
from logstencil.sources.multiline_csv import check_files_exist, scan_csv_files

_EXPECTED_FIELD_COUNT = len(CSV_FIELDS)
# Maps each per-file metric to the SQL predicate that a data record must satisfy to be counted.
_AUDIT_CHECKS = {
    "record_count": "true",
    "short_records": f"field_count < {_EXPECTED_FIELD_COUNT}",
    "overlong_records": f"field_count > {_EXPECTED_FIELD_COUNT}",
    "empty_values": f"field_count >= {_EXPECTED_FIELD_COUNT} AND value = ''",
    "multiline_values": "contains(value, char(10))",
    "escape_values": "contains(value, char(27))",
}


def audit_files(
    spark: SparkSession,
    paths: Iterable[str],
    output_folder: str,
    root: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Count each file's short, overlong, empty, multi-line and colour-coded records.

    The counts are returned and written to ``<output_folder>/audit``. Short records cannot be mined
    and are written to ``<output_folder>/quarantine`` as JSON Lines with ``file_path`` and
    ``fields``. Set ``crlf`` if records end with CRLF.
    """
    quarantine_path = unused(spark, f"{output_folder}/quarantine")
    present_fields_expr = f"slice(array({', '.join(CSV_FIELDS)}), 1, field_count)"
    with scratch_scope():
        check_results = materialize(
            scan_csv_files(
                spark, check_files_exist(spark, paths), root, crlf
            ).selectExpr(
                "file_path",
                f"if(field_count < {_EXPECTED_FIELD_COUNT}, {present_fields_expr}, NULL) AS fields",
                *(
                    f"NOT is_header AND {predicate} AS {name}"
                    for name, predicate in _AUDIT_CHECKS.items()
                ),
            )
        )
        check_results.filter("short_records").select("file_path", "fields").write.json(
            quarantine_path
        )
        count_exprs = [count_if(name).alias(name) for name in _AUDIT_CHECKS]
        return publish_report(
            check_results.groupBy("file_path").agg(*count_exprs),
            f"{output_folder}/audit",
        )
