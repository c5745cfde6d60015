"""Mask the variable parts of a log message with named placeholders."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    elt,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    struct,
    transform,
    when,
)

from logstencil.functions.log_types import ENVOY, SERVICE
from logstencil.functions.regex import to_jvm_regex

# Longer rule lists run as a loop, because nested calls would overflow the query planner's stack.
_MAX_NESTING_DEPTH = 32
# Matches are counted by inserting a one-byte sentinel at each one. This is unsafe if the text
# already contains the sentinel, or a character beyond U+FFFF, whose surrogate pair would be split
# by a sentinel inserted at an empty match.
_SENTINEL = "\x01"
_SENTINEL_UNSAFE_CHARS = f"[{_SENTINEL}\U00010000-\U0010ffff]"


class MaskRule(NamedTuple):
    """Replace every match of ``pattern`` with the literal text ``replacement``."""

    pattern: str
    replacement: str


# Regex patterns for the values that the presets mask.
UUID = r"\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b"
LOWER_CASE_UUID = r"\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b"
IP_WITH_PORT = r"\b\d{1,3}(?:\.\d{1,3}){3}:\d+\b"
IP = r"\b\d{1,3}(?:\.\d{1,3}){3}\b"
INTEGER = r"\b\d+\b"
DIGITS = r"\d+"
# Log collectors often drop the escape character, so it is optional. As a side effect, "[main]"
# becomes "ain]".
COLOUR_CODE = r"\x1b?\[[0-9;]*m"
CONTROL_SEQUENCE = r"\x1b\[[\d;]*[a-zA-Z]"
BRACKET_PREFIX = r"\[\d{2,3}m"

# Preset rule lists. Order matters: each rule is applied to the output of the previous one.
GATEWAY_MASKS = (
    MaskRule(UUID, "<TID>"),
    MaskRule(IP_WITH_PORT, "<ADDR>"),
    MaskRule(IP, "<IP>"),
    MaskRule(INTEGER, "<NUM>"),
)
SERVICE_MASKS = (
    MaskRule(COLOUR_CODE, ""),
    MaskRule(UUID, "<TID>"),
    MaskRule(INTEGER, "<NUM>"),
)
TERMINAL_MASKS = (
    MaskRule(CONTROL_SEQUENCE, ""),
    MaskRule(BRACKET_PREFIX, "[<TIME>m"),
    MaskRule(LOWER_CASE_UUID, "<UUID>"),
    MaskRule(IP, "<IP>"),
    MaskRule(INTEGER, "<NUM>"),
)
GENERIC_MASKS = (
    MaskRule(IP, "<IP>"),
    MaskRule(DIGITS, "<NUM>"),
)
MASKS_BY_TYPE = {ENVOY: GATEWAY_MASKS, SERVICE: SERVICE_MASKS}


def get_mask_rules(log_type: str) -> Sequence[MaskRule]:
    """Return the preset rules used to mine ``log_type``. Raises ``ValueError`` if it is unknown."""
    if log_type not in MASKS_BY_TYPE:
        raise ValueError(
            f"no masks for log type {log_type!r}; known: {', '.join(MASKS_BY_TYPE)}"
        )
    return MASKS_BY_TYPE[log_type]


def _apply_rule(text: Column, rule: MaskRule) -> Column:
    pattern, replacement = rule
    escaped_replacement = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return regexp_replace(text, to_jvm_regex(pattern), escaped_replacement)


def _build_rule_indices(rules: Sequence[MaskRule]) -> Column:
    return sequence(lit(1), lit(len(rules)))


def _apply_rule_at_index(
    text: Column, rule_index: Column, rules: Sequence[MaskRule]
) -> Column:
    return elt(rule_index, *(_apply_rule(text, rule) for rule in rules))


def mask(text: Column, rules: Sequence[MaskRule]) -> Column:
    """Apply ``rules`` to ``text`` in order."""
    if len(rules) <= _MAX_NESTING_DEPTH:
        return reduce(_apply_rule, rules, text)
    return aggregate(
        _build_rule_indices(rules),
        text,
        lambda acc, i: _apply_rule_at_index(acc, i, rules),
    )


def _count_matches_with_sentinel(text: Column, rules: Sequence[MaskRule]) -> Column:
    """Count and replace matches in one regex pass per rule. Sentinel-unsafe text yields nulls."""
    maybe_unsafe = text.contains(_SENTINEL) | (length(text) < octet_length(text))
    current_text = when(~(maybe_unsafe & text.rlike(_SENTINEL_UNSAFE_CHARS)), text)
    counts = []
    for pattern, replacement in rules:
        with_sentinels = _apply_rule(
            current_text, MaskRule(pattern, _SENTINEL + replacement)
        )
        current_text = replace(with_sentinels, lit(_SENTINEL))
        counts.append(octet_length(with_sentinels) - octet_length(current_text))
    return array(*counts)


def _count_matches_iteratively(text: Column, rules: Sequence[MaskRule]) -> Column:
    """Count and then replace matches in a loop. Supports any text and any number of rules."""

    def count_and_mask(state: Column, rule_index: Column) -> Column:
        current_text = state["text"]
        counts = (
            regexp_count(current_text, lit(to_jvm_regex(rule.pattern)))
            for rule in rules
        )
        match_count = elt(rule_index, *(count.cast("string") for count in counts)).cast(
            "int"
        )

        def build_next_state(count: Column) -> Column:
            masked = when(count == 0, current_text).otherwise(
                _apply_rule_at_index(current_text, rule_index, rules)
            )
            updated_counts = array_append(state["counts"], count)
            return struct(masked.alias("text"), updated_counts.alias("counts"))

        # Wrap the count in a one-element array so it is evaluated once despite being used twice.
        return transform(array(match_count), build_next_state)[0]

    initial_state = struct(text, array()).cast("STRUCT<text STRING, counts ARRAY<INT>>")
    return aggregate(_build_rule_indices(rules), initial_state, count_and_mask)[
        "counts"
    ]


def count_matches(
    text: Column, rules: Sequence[MaskRule], nested: bool = False
) -> Column:
    """Count each rule's matches in ``text`` after the preceding rules have been applied.

    ``rules`` must not be empty. With ``nested``, a short rule list runs as nested calls, which
    gives the same counts faster. In that case, select the result as its own column: inside a
    conditional, Spark would not reuse the subexpressions common to the counts.
    Returns null for a null text.
    """
    iterative_counts = when(text.isNotNull(), _count_matches_iteratively(text, rules))
    is_sentinel_safe = not any(
        re.search(_SENTINEL_UNSAFE_CHARS, rule.replacement) for rule in rules
    )
    if not (nested and is_sentinel_safe and len(rules) <= _MAX_NESTING_DEPTH):
        return iterative_counts
    counts = _count_matches_with_sentinel(text, rules)
    return when(array_max(counts).isNotNull(), counts).otherwise(iterative_counts)


def mask_by_type(
    text: Column,
    log_type: Column,
    rules_by_type: Mapping[str, Sequence[MaskRule]] = MASKS_BY_TYPE,
    otherwise: Column | None = None,
) -> Column:
    """Mask logs of mixed types in one pass.

    A log type without rules falls back to ``otherwise``, or fails the job if that is not given.
    """
    masked = otherwise
    if masked is None:
        masked = raise_error(format_string("no masks for log type %s", log_type))
    for type_name, rules in rules_by_type.items():
        masked = when(log_type == type_name, mask(text, rules)).otherwise(masked)
    return masked
