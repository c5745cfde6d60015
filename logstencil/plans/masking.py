"""Queries that mask and tokenise messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logstencil.functions import masks
from logstencil.functions.log_types import ENVOY, SERVICE, infer_type_by_substring
from logstencil.learning.mask_rules import propose_rules, with_distinct_line_counts
from logstencil.matching.catalog import match_lines
from logstencil.operators.catalog_health import count_slot_values
from logstencil.operators.lines import (
    clean_messages,
    deduplicate_lines,
    classify_messages,
    with_tokens,
)
from logstencil.operators.user_masks import apply_rules, count_rule_hits
from logstencil.plans import inputs
from logstencil.runtime.scratch import materialize
from logstencil.runtime.sizing import repartition_if_small
from logstencil.sources.tables import read_table


def _mask_messages(
    messages: DataFrame, log_type: str, rules: Sequence[masks.MaskRule]
) -> DataFrame:
    filtered = messages.filter(col("log_type") == log_type)
    return filtered.select("seq", masks.mask(col("value"), rules).alias("masked"))


def mask_envoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask trace ids, addresses and numbers in gateway messages."""
    return _mask_messages(
        inputs.messages(spark, data_dir), ENVOY, masks.get_mask_rules(ENVOY)
    )


def mask_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip colour codes and mask trace ids and numbers in service messages."""
    return _mask_messages(
        inputs.messages(spark, data_dir), SERVICE, masks.get_mask_rules(SERVICE)
    )


def mask_service_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify by substring and apply terminal masks to service messages, as the gateway report does."""
    messages = classify_messages(
        repartition_if_small(inputs.records(spark, data_dir)), infer_type_by_substring
    )
    return _mask_messages(messages, SERVICE, masks.TERMINAL_MASKS)


def mask_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim plain-text lines and mask addresses and all digit sequences."""
    masked = masks.mask(col("message"), masks.GENERIC_MASKS).alias("masked")
    return clean_messages(inputs.load_plain_records(spark, data_dir)).select(
        "seq", "file_path", masked
    )


def mask_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask all messages in one pass, using the preset for each message's log type."""
    masked = masks.mask_by_type(col("value"), col("log_type")).alias("masked")
    return inputs.messages(spark, data_dir).select("seq", "log_type", masked)


def mask_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user-defined mask rules. An invalid pattern fails before any message is read."""
    rules = read_table(spark, data_dir, "mask_rules")
    return apply_rules(inputs.messages(spark, data_dir), rules).select(
        "seq", "log_type", "masked"
    )


def mask_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per user-defined rule, to find unused or shadowed rules."""
    rules = read_table(spark, data_dir, "mask_rules")
    return count_rule_hits(inputs.messages(spark, data_dir), rules)


def learn_mask_rules(
    spark: SparkSession, data_dir: str, min_values: int = 10
) -> DataFrame:
    """Propose rules for ids matched by catalog wildcards, with the reduction in distinct lines."""
    catalog = inputs.catalog(spark, data_dir)
    distinct_lines = with_tokens(materialize(masked_line_counts(spark, data_dir)))
    slot_values = count_slot_values(match_lines(distinct_lines, catalog), catalog)
    return with_distinct_line_counts(
        propose_rules(slot_values, min_values), distinct_lines
    )


def tokenize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used for mining, skipping messages that have none after masking."""
    return inputs.lines(spark, data_dir).select("seq", "log_type", "tokens", "n_tokens")


def masked_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate masked lines to show how much masking alone compresses the logs."""
    return deduplicate_lines(inputs.lines(spark, data_dir)).drop("tokens", "n_tokens")
