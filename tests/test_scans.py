"""Tests that tables with one row per log line are scanned no more often than necessary."""

import math
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from logstencil import MiningSettings
from logstencil.folding import fold
from logstencil.folding.slices import split_into_slices
from logstencil.operators import growth
from logstencil.operators.clustering import (
    assign_lines,
    cluster_lines,
    materialize_lines,
)
from logstencil.operators.mining import mine_shards_then_merge
from logstencil.operators.template_metrics import compare_template_counts
from logstencil.plans import inputs, tuning
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.metrics import with_read_counter
from tests.support.odd_rows import SERVICE
from tests.support.store import Store

ASSIGNMENTS_SCHEMA = (
    "log_type STRING, seq BIGINT, masked_line STRING, cluster_seq BIGINT"
)


@pytest.fixture
def fold_tables(monkeypatch) -> list:
    """Capture each table that a fold materializes, with a counter of the rows read from it."""
    tables = []

    def materialize_with_counter(df):
        counted_df, rows_read = with_read_counter(table := materialize(df))
        tables.append((table, rows_read))
        return counted_df

    monkeypatch.setattr(fold, "materialize", materialize_with_counter)
    return tables


def test_slicing_scans_once_for_sizes_and_once_per_split(spark):
    df, rows_read = with_read_counter(
        spark.range(100).selectExpr("'hot' AS kind", "id AS seq")
    )
    slicing = split_into_slices(df, ["kind"], lit(1), lambda total: 10)
    assert rows_read.value == 2 * 100
    slice_stats = slicing.rows.groupBy("kind", "slice").agg(
        F.min("seq"), F.max("seq"), count("*")
    )
    assert_same_rows(slicing.census, slice_stats)


def test_sliced_fold_scans_each_pass_output_once(spark, tiny_slices, fold_tables):
    line_expr = "if(id < 100, 'disk is full', 'user signed in') AS masked_line"
    clustering = assign_lines(
        spark.range(200).selectExpr("id AS seq", "'service' log_type", line_expr)
    )
    pass_outputs = [
        (table, rows_read)
        for table, rows_read in fold_tables
        if "shaping" in table.columns
    ]
    assert len(pass_outputs) == 3
    assert [rows_read.value for _, rows_read in pass_outputs] == [
        table.count() for table, _ in pass_outputs
    ]
    assert_same_rows(
        clustering.assignments.select("seq", "cluster_seq"),
        [(seq, seq // 100 * 100) for seq in range(200)],
    )


@pytest.mark.parametrize(("slice_lines", "scans"), [(1000, 3), (10, 4)])
def test_growth_curve_scan_count(spark, monkeypatch, slice_lines, scans):
    monkeypatch.setattr(growth, "MIN_SLICE_LINES", slice_lines)
    rows = [("service", seq, f"line {seq // 2}", seq // 10 * 10) for seq in range(100)]
    assignments, rows_read = with_read_counter(
        create_literal_df(spark, rows, ASSIGNMENTS_SCHEMA)
    )
    assert_same_rows(
        growth.compute_growth_curve(assignments),
        [
            ("service", decile, 10 * decile, 5 * decile, decile)
            for decile in range(1, 11)
        ],
    )
    assert rows_read.value == scans * len(rows)


@pytest.mark.parametrize("slice_lines", [1000, 1])
def test_growth_curve_handles_nulls_and_duplicate_ids(spark, monkeypatch, slice_lines):
    monkeypatch.setattr(growth, "MIN_SLICE_LINES", slice_lines)
    texts = [None, "", "a", "b", "c"]
    rows = [("service", seq, texts[seq % 5], seq // 7 * 7) for seq in range(-20, 60)]
    rows += [*rows[::3], ("service", 14, "same id, other text", 14)]
    rows += [("envoy", 1, "no cluster", None), ("envoy", 2, "a", 0)]
    untyped_rows = [(None, seq, "a", seq) for seq in range(80)]
    expected = []
    for log_type in ("service", "envoy"):
        type_rows = [row[1:] for row in rows if row[0] == log_type]
        seqs = sorted(seq for seq, _, _ in type_rows)
        for decile in range(1, 11):
            lines_read = math.ceil(len(type_rows) * decile / 10)
            prefix = [row for row in type_rows if row[0] <= seqs[lines_read - 1]]
            cluster_count = sum(seq == cluster_seq for seq, _, cluster_seq in prefix)
            expected.append(
                (
                    log_type,
                    decile,
                    lines_read,
                    len({row[1] for row in prefix}),
                    cluster_count,
                )
            )
    assignments = create_literal_df(spark, rows + untyped_rows, ASSIGNMENTS_SCHEMA)
    assert_same_rows(growth.compute_growth_curve(assignments), expected)
    assert_same_rows(growth.compute_growth_curve(assignments.limit(0)), [])


def write_service_log_store(directory, rows: list[tuple]) -> str:
    """Write ``(seq, file, value)`` rows to a store as service records and return its path."""
    records = [
        (seq, "site1", file, None, None, None, SERVICE, value)
        for seq, file, value in rows
    ]
    return Store.create(directory, log_records=records).path


def test_serial_and_sharded_mining_share_materialized_lines(
    spark, tmp_path, fold_tables
):
    path = write_service_log_store(
        tmp_path, [(seq, f"{seq % 3}.csv", f"took {seq}") for seq in range(30)]
    )
    comparison_df = tuning.compare_serial_and_sharded(spark, path)
    assert_same_rows(comparison_df, [("service", "took <NUM>", 30, 30)])
    # One scan to compute group sizes, plus one for each of the two folds.
    assert [
        rows_read.value for table, rows_read in fold_tables if table.count() == 30
    ] == [3 * 30]


@pytest.mark.parametrize("sliced", [False, True])
def test_sharing_materialized_lines_preserves_edge_case_results(
    spark, tmp_path, request, monkeypatch, sliced
):
    if sliced:
        request.getfixturevalue("tiny_slices")
    files = ["a.csv", "b.csv", "", None]
    values = [
        "disk is full",
        "disk is gone",
        "größe ist 7",
        "disk is full",
        None,
        " ",
        "up",
    ]
    rows = [(seq, files[seq % 4], values[seq % 7]) for seq in range(84)]
    path = write_service_log_store(tmp_path, rows + rows[::5])
    lines = inputs.lines(spark, path)
    expected_df = compare_template_counts(
        serial_count=cluster_lines(lines),
        sharded_count=mine_shards_then_merge(lines, "source_file"),
    )
    monkeypatch.setattr(
        fold, "_fold_slices", fold_slices_spy := Mock(wraps=fold._fold_slices)
    )
    assert_same_rows(tuning.compare_serial_and_sharded(spark, path), expected_df)
    assert fold_slices_spy.called == sliced


def test_materialized_lines_reject_incompatible_options(spark, empty):
    materialized_lines = materialize_lines(
        inputs.lines(spark, empty.path), by=["log_type"]
    )
    with pytest.raises(ValueError, match="depth"):
        cluster_lines(materialized_lines, MiningSettings(depth=6))
    with pytest.raises(ValueError, match="assignments"):
        assign_lines(materialized_lines)
