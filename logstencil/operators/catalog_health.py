"""Coverage and quality metrics for a template catalog.

``matches`` is the output of ``match_lines``. ``distinct_matches`` is labelled in the same way but
deduplicated to one row per distinct line, with its ``line_count`` and ``first_seq``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    timestamp_seconds,
)

from logstencil.functions.event_time import parse_epoch_seconds, truncate_to_hour
from logstencil.functions.text import WILDCARD
from logstencil.operators.lines import tokenize_templates
from logstencil.operators.ranking import top_n_per_group
from logstencil.runtime.scratch import materialize


def _with_wildcard_positions(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep matched lines and add ``slots``, the 1-based positions of their template's wildcards."""
    slots_expr = f"array_compact(transform(tokens, (token, i) -> if(token = '{WILDCARD}', i + 1, NULL)))"
    positions = tokenize_templates(catalog).selectExpr(
        "template_id", f"{slots_expr} AS slots"
    )
    return matches.join(positions, "template_id")


def with_parameters(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep exact matches and add ``parameters``, the tokens at the template's wildcard positions."""
    parameters = expr("transform(slots, slot -> element_at(tokens, slot))")
    return _with_wildcard_positions(matches.filter("score = 1"), catalog).withColumn(
        "parameters", parameters
    )


def count_slot_values(distinct_matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines per wildcard value: ``log_type, template_id, token_position, slot_value, lines``."""
    exploded = _with_wildcard_positions(distinct_matches, catalog).withColumn(
        "token_position", explode("slots")
    )
    slot_value = expr("element_at(tokens, token_position) AS slot_value")
    grouped = exploded.groupBy("log_type", "template_id", "token_position", slot_value)
    return grouped.agg(F.sum("line_count").alias("lines"))


def profile_slots(distinct_matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the cardinality and most frequent value of each wildcard.

    Low cardinality suggests an over-merged constant; very high cardinality suggests a missing mask.
    """
    return (
        count_slot_values(distinct_matches, catalog)
        .groupBy("template_id", "token_position")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("distinct_values"),
            expr("min(struct(-lines, slot_value)).slot_value AS top_value"),
            F.max("lines").alias("top_count"),
        )
    )


def compute_coverage_by_source(matches: DataFrame) -> DataFrame:
    """Count exact matches, partial matches and unmatched lines per environment and log name."""
    return matches.groupBy("env", "log_name").agg(
        expr("count(*) AS line_count"),
        expr("count_if(score = 1) AS exact_lines"),
        expr("count_if(score < 1) AS loose_lines"),
        expr("count_if(score IS NULL) AS unmatched_lines"),
        expr("count(score) / count(*) AS coverage"),
    )


def get_lowest_scoring_lines(distinct_matches: DataFrame, n: int) -> DataFrame:
    """Return ``template_id, rank, seq, score`` for each template's ``n`` lowest-scoring distinct lines."""
    matched = distinct_matches.filter("template_id IS NOT NULL")
    candidates = matched.selectExpr("template_id", "first_seq AS seq", "score")
    return top_n_per_group(candidates, ["template_id"], ["score", "seq"], n)


def with_raw_value(
    df: DataFrame, records: DataFrame, seq_col: str = "seq"
) -> DataFrame:
    """Add the raw ``value`` by joining ``seq_col`` to the ``seq`` of ``records``.

    Joining back a few messages afterwards is cheaper than carrying all of them through a shuffle.
    """
    return materialize(df).join(
        records.selectExpr(f"seq AS {seq_col}", "value"), seq_col
    )


def compute_template_lifetimes(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalog template's first and last event time and its number of active hours."""
    with_time = matches.withColumn("time", parse_epoch_seconds(col("timestamp")))
    lifetimes = with_time.groupBy("template_id").agg(
        count("*").alias("line_count"),
        timestamp_seconds(F.min("time")).alias("first_seen"),
        timestamp_seconds(F.max("time")).alias("last_seen"),
        count_distinct(truncate_to_hour(col("time"))).alias("active_hours"),
    )
    return (
        catalog.select("template_id", "log_type")
        .join(lifetimes, "template_id", "left")
        .fillna(0)
    )
