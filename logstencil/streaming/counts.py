"""Incremental counts. Batches are pre-aggregated before the shuffle, and cost scales with changes."""

from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logstencil.matching.catalog import match_records
from logstencil.operators.access import parse_access_records, with_pattern
from logstencil.operators.trends import find_bursts, count_by_hour
from logstencil.runtime.scratch import materialize
from logstencil.sinks.daily_table import DailyTable, epoch_day
from logstencil.sinks.upsert_table import UpsertTable
from logstencil.streaming.job import StreamJob, for_each_batch

_PATTERN_COUNT_SCHEMA = "env STRING, pattern STRING, line_count BIGINT, last_seq BIGINT"
_HOURLY_COUNT_SCHEMA = "template_id BIGINT, hour_start TIMESTAMP, line_count BIGINT"
_TEMPLATE_HOUR_KEYS = ["template_id", "hour_start"]
_HOURS_PER_DAY = 24
_TIMESTAMPED_RECORD_COLUMNS = ["timestamp", "log_name", "value"]


def stream_pattern_counts(records_df: DataFrame, folder: str) -> StreamJob:
    """Upsert counts per environment and gateway call pattern into ``<folder>/patterns``."""
    spark = records_df.sparkSession
    table = UpsertTable(
        spark, f"{folder}/patterns", _PATTERN_COUNT_SCHEMA, ["env", "pattern"]
    )
    counts_df = (
        with_pattern(parse_access_records(records_df))
        .groupBy("env", "pattern")
        .agg(count("*").alias("line_count"), F.max("seq").alias("last_seq"))
    )
    return StreamJob(for_each_batch(counts_df, folder, table.upsert), table.read)


def _upsert_hourly_counts(
    hours: DailyTable,
    by: Sequence[str],
    catalog: DataFrame,
    batch: DataFrame,
    batch_id: int,
) -> set[int]:
    """Add a batch's line counts to the stored hourly counts and return the affected days.

    Late data can update any past hour, so streaming state would grow unbounded in executor memory.
    """
    batch_counts_df = materialize(count_by_hour(match_records(batch, catalog), by))
    days = {day for (day,) in batch_counts_df.select(epoch_day()).distinct().collect()}
    grouped_counts = batch_counts_df.unionByName(
        hours.read(days, before=batch_id)
    ).groupBy(*by, *_TEMPLATE_HOUR_KEYS)
    hours.replace(
        days, grouped_counts.agg(F.sum("line_count").alias("line_count")), batch_id
    )
    return days


def stream_hourly_counts(
    records_df: DataFrame, catalog: DataFrame, folder: str
) -> StreamJob:
    """Upsert hourly template counts per environment into ``<folder>/hours``, including late data."""
    hours = DailyTable(
        records_df.sparkSession,
        f"{folder}/hours",
        f"env STRING, {_HOURLY_COUNT_SCHEMA}",
    )
    upsert_batch = partial(_upsert_hourly_counts, hours, ["env"], catalog)
    return StreamJob(
        for_each_batch(
            records_df.select("env", *_TIMESTAMPED_RECORD_COLUMNS), folder, upsert_batch
        ),
        hours.read,
    )


def stream_burst_alerts(
    records_df: DataFrame, catalog: DataFrame, folder: str
) -> StreamJob:
    """Keep ``<folder>/alerts`` in sync with the bursts detected in all data received so far.

    A late-arriving line can add, update or retract alerts in its own hour and the next seven, so
    each batch recomputes the alerts for every affected day and the day after it.
    """
    spark = records_df.sparkSession
    hours = DailyTable(spark, f"{folder}/hours", _HOURLY_COUNT_SCHEMA)
    alerts_table = DailyTable(
        spark, f"{folder}/alerts", f"{_HOURLY_COUNT_SCHEMA}, direction STRING"
    )

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        if not (
            batch_days := _upsert_hourly_counts(hours, [], catalog, batch, batch_id)
        ):
            return
        affected_days = batch_days | _get_crossed_boundary_days(
            hours, batch_days, batch_id
        )
        days_to_recompute = affected_days | {day + 1 for day in affected_days}
        days_to_read = days_to_recompute | {day - 1 for day in days_to_recompute}
        unread_hours = [
            day * _HOURS_PER_DAY for day in hours.days() if day not in days_to_read
        ]
        alerts_table.replace(
            days_to_recompute,
            find_bursts(hours.read(days_to_read), unread_hours),
            batch_id,
        )

    return StreamJob(
        for_each_batch(
            records_df.select(*_TIMESTAMPED_RECORD_COLUMNS), folder, update_alerts
        ),
        alerts_table.read,
    )


def _get_crossed_boundary_days(
    hours: DailyTable, batch_days: set[int], batch_id: int
) -> set[int]:
    """Return the previous first or last day if the batch extends past it, making more hours eligible for alerts."""
    stored_days, boundary_days = hours.days(), set()
    for ordered_days in (stored_days, stored_days[::-1]):
        if ordered_days[0] in batch_days:
            preexisting_days = (
                day for day in ordered_days if hours.version(day, batch_id) is not None
            )
            boundary_days.update(islice(preexisting_days, 1))
    return boundary_days
