"""Template frequencies over event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from logstencil.functions.event_time import (
    HOUR_SECONDS,
    parse_epoch_seconds,
    truncate_to_hour,
)
from logstencil.runtime.scratch import materialize

BASELINE_HOURS = 7
BURST_STDDEV_THRESHOLD = 3
_TEMPLATE_HOUR_KEYS = ["template_id", "hour_start"]


def _filter_timestamped_matches(matches: DataFrame) -> DataFrame:
    bucketed = matches.withColumn(
        "hour_start", truncate_to_hour(parse_epoch_seconds(col("timestamp")))
    )
    return bucketed.filter("hour_start IS NOT NULL AND template_id IS NOT NULL")


def count_by_hour(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``line_count`` per template and UTC hour for matched lines with a valid timestamp."""
    return (
        _filter_timestamped_matches(matches)
        .groupBy(*by, *_TEMPLATE_HOUR_KEYS)
        .agg(count("*").alias("line_count"))
    )


def find_bursts(hourly_counts: DataFrame, other_hours: Sequence[int] = ()) -> DataFrame:
    """Flag hours that differ from the trailing seven-hour mean by three or more standard deviations.

    The difference must also be at least 3 lines. The comparison uses integer arithmetic and is
    therefore exact.

    ``hourly_counts`` is read twice, so it should be materialized. Missing hours count as 0, but no
    dense time grid is built: each count is exploded to the seven hours whose baseline includes it,
    so an outlier timestamp adds no overhead.

    Hours are evaluated from the eighth to the last of the overall time range. If ``hourly_counts``
    is only a subset of the data, ``other_hours`` (hours since the Unix epoch) extends that range
    to cover the rest.
    """
    n = BASELINE_HOURS
    counts = hourly_counts.selectExpr(
        "template_id",
        f"unix_seconds(hour_start) div {HOUR_SECONDS} AS hour",
        "CAST(line_count AS DECIMAL(13)) AS lines",
    )
    input_bounds = counts.agg(F.min("hour"), F.max("hour")).first()
    bounds = [hour for hour in (*input_bounds, *other_hours) if hour is not None]
    first_hour = min(bounds, default=0)
    last_hour = max(bounds, default=0)
    exploded = counts.withColumn("lag", expr(f"explode(sequence(0, {n}))"))
    in_range = exploded.withColumn("hour", expr("hour + lag")).filter(
        col("hour").between(first_hour + n, last_hour)
    )
    rolling_sums = in_range.groupBy("template_id", "hour").agg(
        expr("max(if(lag = 0, lines, 0)) AS lines"),
        expr("CAST(sum(if(lag > 0, lines, 0)) AS DECIMAL(15)) AS total"),
        expr("CAST(sum(if(lag > 0, lines * lines, 0)) AS DECIMAL(28)) AS squares"),
    )
    # `gap` is the deviation from the mean times n; `spread` is the variance times n squared.
    scaled = rolling_sums.selectExpr(
        "*", f"{n} * lines - total AS gap", f"{n} * squares - total * total AS spread"
    )
    bursts = scaled.filter(
        f"gap * gap >= {BURST_STDDEV_THRESHOLD**2} * greatest(spread, {n * n})"
    )
    return bursts.selectExpr(
        "template_id",
        f"timestamp_seconds(hour * {HOUR_SECONDS}) AS hour_start",
        "bigint(lines) AS line_count",
        f"double(total) / {n} AS baseline_mean",
        f"sqrt(spread) / {n} AS baseline_stddev",
        "if(gap > 0, 'up', 'down') AS direction",
    )


def attribute_bursts(matches: DataFrame) -> DataFrame:
    """For each upward burst, count the contributing instances and find the top contributor."""
    source_counts = materialize(
        _filter_timestamped_matches(matches)
        .groupBy(*_TEMPLATE_HOUR_KEYS, "env", "cmdb_id")
        .agg(count("*").alias("lines"), F.min("seq").alias("first_seq"))
    )
    hourly_counts = source_counts.groupBy(*_TEMPLATE_HOUR_KEYS).agg(
        F.sum("lines").alias("line_count")
    )
    bursts = (
        find_bursts(hourly_counts)
        .filter("direction = 'up'")
        .select(*_TEMPLATE_HOUR_KEYS, "line_count")
    )
    burst_sources = (
        source_counts.join(bursts, _TEMPLATE_HOUR_KEYS)
        .groupBy(*_TEMPLATE_HOUR_KEYS, "line_count")
        .agg(
            count("*").alias("source_count"),
            expr(
                "min_by(struct(env, cmdb_id, lines), struct(-lines, first_seq)) AS top"
            ),
        )
    )
    return burst_sources.selectExpr(
        *_TEMPLATE_HOUR_KEYS,
        "line_count",
        "source_count",
        "top.env AS top_env",
        "top.cmdb_id AS top_cmdb_id",
        "top.lines AS top_lines",
    )
