"""Masking with a table of user-defined rules: ``rule_id, log_type, pattern, replacement``."""

from collections import defaultdict

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count_if, inline, lit, when

from logstencil.functions.masks import MaskRule, mask_by_type, count_matches
from logstencil.functions.regex import to_jvm_regex
from logstencil.functions.text import strip
from logstencil.operators.lines import mask_and_tokenize

# Rules are inlined into the query plan so that each task compiles a pattern only once.
MAX_RULES = 10_000
# Every record evaluates the nested expressions of all log types, so larger rule tables count
# matches in loops instead.
_MAX_NESTED_RULES = 128


def _validate_pattern(spark: SparkSession, rule_id: int, pattern: str) -> None:
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(to_jvm_regex(pattern))
    except PySparkException as error:
        raise ValueError(
            f"mask rule {rule_id} has an invalid pattern: {pattern!r}"
        ) from error


def load_rules(rules: DataFrame) -> dict[str, dict[int, MaskRule]]:
    """Collect and validate the rules, grouped by log type and ordered by ascending rule id."""
    rows = rules.select("rule_id", "log_type", "pattern", "replacement").head(
        MAX_RULES + 1
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} mask rules are supported")
    rules_by_type = defaultdict(dict)
    for rule_id, log_type, pattern, replacement in sorted(rows):
        _validate_pattern(rules.sparkSession, rule_id, pattern)
        rules_by_type[log_type][rule_id] = MaskRule(pattern, replacement)
    return dict(rules_by_type)


def apply_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``masked``: ``value`` with the rules of its log type applied, if there are any."""
    rules_by_type = {
        log_type: list(type_rules.values())
        for log_type, type_rules in load_rules(rules).items()
    }
    value = col("value")
    return messages.withColumn(
        "masked", mask_by_type(value, col("log_type"), rules_by_type, value)
    )


def mask_and_tokenize_with_rules(
    messages: DataFrame, rules: DataFrame, keep_blank: bool = False
) -> DataFrame:
    """Like :func:`mask_and_tokenize`, but mask stripped values with ``rules`` instead of a preset."""
    masked = apply_rules(messages.withColumn("value", strip("value")), rules)
    return mask_and_tokenize(
        masked.withColumn("value", col("masked")), rules=(), keep_blank=keep_blank
    )


def count_rule_hits(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute ``records_hit`` and ``match_count`` per rule in one scan, applying rules in order.

    A rule with zero counts either never matches or is shadowed by an earlier rule.
    """
    rules_by_type = load_rules(rules)
    use_nested = sum(map(len, rules_by_type.values())) <= _MAX_NESTED_RULES
    rule_counts = lit(None).cast("ARRAY<STRUCT<rule_id BIGINT, n INT>>")
    count_columns = {}
    for log_type, type_rules in rules_by_type.items():
        rule_ids = lit(list(type_rules)).cast("ARRAY<BIGINT>").alias("rule_id")
        is_log_type = col("log_type") == log_type
        column_name = f"_counts{len(count_columns)}"
        count_columns[column_name] = count_matches(
            when(is_log_type, col("value")), list(type_rules.values()), use_nested
        )
        rule_counts = when(
            is_log_type, arrays_zip(rule_ids, col(column_name).alias("n"))
        ).otherwise(rule_counts)
    totals = (
        messages.withColumns(count_columns)
        .select(inline(rule_counts))
        .groupBy("rule_id")
        .agg(
            count_if(col("n") > 0).alias("records_hit"), F.sum("n").alias("match_count")
        )
    )
    return rules.select("rule_id", "log_type").join(totals, "rule_id", "left").fillna(0)
