"""Tests on a small synthetic plant log with hand-computed templates and metrics."""

import pytest

from logstencil import MiningSettings
from logstencil.functions.masks import GENERIC_MASKS
from logstencil.operators.clustering import cluster_lines
from logstencil.operators.lines import mask_and_tokenize
from logstencil.operators.merging import merge_in_order
from logstencil.operators.mining import mine_lines
from logstencil.operators.template_metrics import (
    compute_top_coverage,
    compute_wildcard_ratios,
)
from logstencil.runtime.literals import create_literal_df
from tests.support.compare import assert_same_rows

SETTINGS = MiningSettings(max_children=3)
LOG_LINES = [
    "valve 1 opened by ann",
    "tick 1",
    "valve 2 opened by bob",
    "pump at 10.0.0.1 is hot",
    "valve 3 opened by cy",
    "tick 2",
    "pump at 10.0.0.2 is cold",
    "valve 4 opened by di",
    "pump at rest since noon",
    "valve 5 opened by ann",
    "tick 3",
    "restarting",
]
TOTAL_TOKENS = 47
# The last pump line matches exactly half of the constant tokens in the first two lines' template.
COMMON_TEMPLATE_COUNTS = {"pump at <*> <*> <*>": 3, "tick <NUM>": 3, "restarting": 1}
# Valve lines are routed by user name, and max_children allows two names plus the wildcard per node.
SERIAL_TEMPLATE_COUNTS = COMMON_TEMPLATE_COUNTS | {
    "valve <NUM> opened by ann": 2,
    "valve <NUM> opened by bob": 1,
    "valve <NUM> opened by <*>": 2,
}
MERGED_TEMPLATE_COUNTS = COMMON_TEMPLATE_COUNTS | {"valve <NUM> opened by <*>": 5}


@pytest.fixture
def lines(spark):
    messages_df = create_literal_df(
        spark,
        [(seq, "service", text) for seq, text in enumerate(LOG_LINES)],
        "seq BIGINT, log_type STRING, value STRING",
    )
    return mask_and_tokenize(messages_df, GENERIC_MASKS)


def assert_template_metrics(
    templates_df, expected_counts: dict, wildcard_tokens: int, top_two_lines: int
) -> None:
    assert_same_rows(
        templates_df.select("template", "line_count"), expected_counts.items()
    )
    expected_ratio = (
        "service",
        TOTAL_TOKENS,
        wildcard_tokens,
        wildcard_tokens / TOTAL_TOKENS,
    )
    assert_same_rows(compute_wildcard_ratios(templates_df), [expected_ratio])
    expected_coverage = (
        "service",
        len(expected_counts),
        len(LOG_LINES),
        top_two_lines,
        100 * top_two_lines / len(LOG_LINES),
    )
    assert_same_rows(compute_top_coverage(templates_df, 2), [expected_coverage])


def test_single_pass_clusters_each_route_separately(lines):
    assert_template_metrics(
        cluster_lines(lines, SETTINGS),
        SERIAL_TEMPLATE_COUNTS,
        wildcard_tokens=11,
        top_two_lines=6,
    )


def test_merge_combines_templates_across_routes(lines):
    merged_df = merge_in_order(cluster_lines(lines, SETTINGS), order="first_seq")
    assert_template_metrics(
        merged_df, MERGED_TEMPLATE_COUNTS, wildcard_tokens=14, top_two_lines=8
    )


def test_two_phase_mining_finds_the_merged_templates(lines):
    mined_df = mine_lines(lines, SETTINGS)
    assert_template_metrics(
        mined_df, MERGED_TEMPLATE_COUNTS, wildcard_tokens=14, top_two_lines=8
    )
