"""Routing and alerting for incoming lines that match no catalog template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from logstencil.matching.catalog import match_records
from logstencil.operators.lines import deduplicate_lines
from logstencil.operators.routing import with_route
from logstencil.runtime.scratch import materialize
from logstencil.sinks.append_table import AppendTable
from logstencil.sinks.upsert_table import UpsertTable
from logstencil.streaming.job import StreamJob, for_each_batch

_RECORD_COLUMNS = ["seq", "log_name", "value"]
_LINE_SCHEMA = "seq BIGINT, log_type STRING"
_ALERT_KEY_SCHEMA = "env STRING, log_type STRING, n_tokens INT, route ARRAY<STRING>"
_ALERT_SCHEMA = f"seq BIGINT, {_ALERT_KEY_SCHEMA}, masked_line STRING"
_ALERT_KEYS = ["env", "log_type", "n_tokens", "route"]


def stream_matches(
    records_df: DataFrame, catalog_df: DataFrame, folder: str
) -> StreamJob:
    """Append template ids to ``<folder>/matched`` and raw messages to ``<folder>/unmatched``."""
    spark = records_df.sparkSession
    matched_table = AppendTable(
        spark, f"{folder}/matched", f"{_LINE_SCHEMA}, template_id BIGINT"
    )
    unmatched_table = AppendTable(
        spark, f"{folder}/unmatched", f"{_LINE_SCHEMA}, unmatched_value STRING"
    )

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = match_records(batch_df, catalog_df).selectExpr(
            "seq",
            "log_type",
            "template_id",
            "nvl2(template_id, NULL, value) AS unmatched_value",
        )
        materialized_df = materialize(labelled_df)
        matched_table.append(
            materialized_df.filter("template_id IS NOT NULL"), batch_id
        )
        unmatched_table.append(materialized_df.filter("template_id IS NULL"), batch_id)

    return StreamJob(
        for_each_batch(records_df.select(*_RECORD_COLUMNS), folder, split_batch),
        lambda: matched_table.read().unionByName(
            unmatched_table.read(), allowMissingColumns=True
        ),
    )


def stream_unmatched_alerts(
    records_df: DataFrame, catalog_df: DataFrame, folder: str
) -> StreamJob:
    """Append only the first unmatched line for each alert key to ``<folder>/alerts``.

    The alert key is the environment, log type, token count and route. Seen keys are stored in
    ``<folder>/seen``, which is compacted, so a batch does not read one folder per earlier batch.
    """
    alerts_table = AppendTable(
        records_df.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA
    )
    seen_keys_table = UpsertTable(
        records_df.sparkSession, f"{folder}/seen", _ALERT_KEY_SCHEMA, _ALERT_KEYS
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = match_records(batch_df, catalog_df).filter("template_id IS NULL")
        candidates_df = (
            with_route(deduplicate_lines(unmatched_df, ["env", "log_type"]))
            .groupBy(*_ALERT_KEYS)
            .agg(
                F.min("first_seq").alias("seq"),
                min_by("masked_line", "first_seq").alias("masked_line"),
            )
        )
        new_alerts_df = materialize(
            candidates_df.join(
                seen_keys_table.read(before=batch_id), _ALERT_KEYS, "anti"
            )
        )
        alerts_table.append(new_alerts_df, batch_id)
        seen_keys_table.upsert(new_alerts_df, batch_id)

    return StreamJob(
        for_each_batch(
            records_df.select("env", *_RECORD_COLUMNS), folder, append_new_alerts
        ),
        alerts_table.read,
    )
