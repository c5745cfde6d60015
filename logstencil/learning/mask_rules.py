"""Proposing mask rules from the values captured by template wildcards.

Each word containing a digit generates up to two candidate patterns: one from its digit structure
(``37ms`` gives digits followed by ``ms``) and one from its character class and length (``K3WZ7QPA``
gives eight uppercase letters or digits). Each word is then assigned to its candidate that covers
the most distinct words, and candidates with enough assigned words become rules.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    format_string,
    inline,
    lag,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    when,
)

from logstencil.functions.masks import mask_by_type
from logstencil.functions.regex import to_jvm_regex
from logstencil.operators.ranking import with_rank
from logstencil.operators.user_masks import load_rules
from logstencil.runtime.scratch import materialize

# Id character classes and their mask tokens. The first class that matches a word is used.
_ID_CHAR_CLASSES = {"[0-9a-f]": "<HEX>", "[A-Z0-9]": "<CODE>"}
_MIN_ID_LENGTH = 6
_RULE_COLUMNS = ["log_type", "pattern", "replacement"]


def _build_candidate_rules(word: Column) -> Column:
    def build_rule(body: Column, replacement: Column) -> Column:
        pattern = concat(lit(r"\b"), body, lit(r"\b"))
        return struct(pattern.alias("pattern"), replacement.alias("replacement"))

    digits = to_jvm_regex(r"\d+")
    numeric_rule = build_rule(
        regexp_replace(word, digits, r"\\d+"), regexp_replace(word, digits, "<NUM>")
    )
    id_rules = [
        when(
            word.rlike(f"^{char_class}{{{_MIN_ID_LENGTH},}}$"),
            build_rule(
                format_string(char_class + "{%d}", length(word)), lit(mask_token)
            ),
        )
        for char_class, mask_token in _ID_CHAR_CLASSES.items()
    ]
    return array_compact(array(numeric_rule, coalesce(*id_rules)))


def propose_rules(slot_values: DataFrame, min_values: int = 10) -> DataFrame:
    """Return the mask rules that cover at least ``min_values`` distinct words.

    ``slot_values`` has ``log_type, slot_value, lines``. The result can be used as a table of mask
    rules, with the extra columns ``distinct_values``, ``occurrences`` and ``example``. Within each
    log type, rules are numbered in descending order of ``distinct_values``.
    """
    words = explode(regexp_extract_all("slot_value", lit(to_jvm_regex(r"\w+")), 0))
    digit_words = slot_values.withColumn("word", words).filter(
        col("word").rlike(to_jvm_regex(r"\d"))
    )
    word_counts = digit_words.groupBy("log_type", "word").agg(
        F.sum("lines").alias("lines")
    )
    candidates = materialize(
        word_counts.select("*", inline(_build_candidate_rules(col("word"))))
    )
    support = (
        candidates.groupBy(*_RULE_COLUMNS).count().filter(col("count") >= min_values)
    )
    by_word = candidates.join(materialize(support), _RULE_COLUMNS).groupBy(
        "log_type", "word", "lines"
    )
    assignments = by_word.agg(
        expr("min(struct(-count, pattern, replacement)) AS choice")
    )
    rules = assignments.groupBy("log_type", "choice.pattern", "choice.replacement").agg(
        count("*").alias("distinct_values"),
        F.sum("lines").alias("occurrences"),
        F.min("word").alias("example"),
    )
    supported_rules = materialize(rules.filter(col("distinct_values") >= min_values))
    ranked = with_rank(
        supported_rules, [], ["log_type", desc("distinct_values"), "pattern"]
    )
    return materialize(ranked.selectExpr("bigint(rank) AS rule_id", *rules.columns))


def _count_distinct_lines_per_step(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the distinct lines ``remaining`` per ``log_type`` after its first ``step`` rules."""
    rules_by_type = {
        log_type: list(by_id.values()) for log_type, by_id in load_rules(rules).items()
    }
    step_cols = ["masked_line"]
    for step in range(max(map(len, rules_by_type.values()), default=0)):
        text = col(step_cols[-1])
        step_rules = {
            log_type: type_rules[step : step + 1]
            for log_type, type_rules in rules_by_type.items()
        }
        step_cols.append(f"after_{step}")
        lines = lines.withColumn(
            step_cols[-1], mask_by_type(text, col("log_type"), step_rules, text)
        )
    texts = lines.select(
        "log_type", posexplode(array(*step_cols)).alias("step", "text")
    )
    return texts.groupBy("log_type", "step").agg(
        count_distinct("text").alias("remaining")
    )


def with_distinct_line_counts(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the number of distinct lines of its log type before and after each rule is applied."""
    type_window = Window.partitionBy("log_type")
    line_counts = _count_distinct_lines_per_step(lines, rules).select(
        "log_type",
        "step",
        lag("remaining")
        .over(type_window.orderBy("step"))
        .alias("distinct_lines_before"),
        col("remaining").alias("distinct_lines_after"),
    )
    numbered = rules.withColumn(
        "step", row_number().over(type_window.orderBy("rule_id"))
    )
    return numbered.join(line_counts, ["log_type", "step"]).select(
        *rules.columns, "distinct_lines_before", "distinct_lines_after"
    )
