"""Tests for the on-disk output of the sinks."""

import pytest
from pyspark.sql.functions import expr

from logstencil.plans import exports, gateway, inputs
from logstencil.plans.sql import build_sql
from logstencil.runtime.literals import create_literal_df
from logstencil.sinks.append_table import AppendTable
from logstencil.sinks.ranked_lists import write_ranked_list
from logstencil.sinks.snapshots import publish_snapshots, read_snapshots
from logstencil.sinks.upsert_table import UpsertTable
from tests.support.compare import assert_same_rows, read_part_files, to_tuples


def format_ranked_counts(counts) -> str:
    return "".join(
        f"{count}\t{text}\n"
        for text, count in sorted(counts, key=lambda row: (-row[1], row[0]))
    )


def test_ranked_list_is_globally_sorted_across_part_files(
    spark, sample, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    counts = to_tuples(gateway.count_access_patterns(spark, sample.path, str(tmp_path)))
    assert len(list(tmp_path.glob("envoy_patterns/part-*"))) > 1
    assert read_part_files(
        tmp_path / "envoy_patterns"
    ) == "count\tpattern\n" + format_ranked_counts(counts)


def test_writes_sorted_list_per_log_type_partition(spark, sample, tmp_path):
    rows = to_tuples(exports.write_count_tsv(spark, sample.path, str(tmp_path)))
    for log_type in ("envoy", "service"):
        expected = format_ranked_counts(row[1:] for row in rows if row[0] == log_type)
        assert (
            read_part_files(tmp_path / "templates" / f"log_type={log_type}") == expected
        )


def test_ranked_list_rejects_text_with_line_feed(spark, tmp_path):
    counts = create_literal_df(
        spark, [("two\nlines", 1)], "template STRING, line_count BIGINT"
    )
    with pytest.raises(Exception, match="line feed"):
        write_ranked_list(counts, str(tmp_path / "list"))


def test_snapshots_are_sorted_and_immutable(spark, odd, tmp_path):
    exports_df = inputs.load_exports(spark, odd.path)
    output_dir = str(tmp_path)
    assert "templates_service_100" in publish_snapshots(
        exports_df.filter("run_ts = 100"), output_dir
    )
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/part-*")
    }
    modified_df = exports_df.withColumn(
        "line_count", expr("if(run_ts = 100, 0, line_count)")
    )
    assert not any(
        name.endswith("_100") for name in publish_snapshots(modified_df, output_dir)
    )
    assert publish_snapshots(exports_df, output_dir) == []
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*_100/part-*")
    } == initial_mtimes
    assert all(child.name.startswith("templates_") for child in tmp_path.iterdir())
    expected = to_tuples(odd.query(build_sql("snapshot_template_runs")))
    assert_same_rows(read_snapshots(spark, output_dir), expected)
    expected_text = format_ranked_counts(
        row[2:] for row in expected if row[:2] == ("service", 200)
    )
    assert read_part_files(tmp_path / "templates_service_200") == expected_text


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key STRING, n INT", ["key"], compact_every=3
    )
    expected = {}
    changes_by_version = {
        0: [("a", 1, False), ("b", 1, False), ("never", 1, True)],
        1: [("a", 2, False), (None, 1, False)],
        2: [("b", None, True), (None, 2, False)],
        4: [("c", 1, False), ("a", None, True)],
        5: [("b", 5, False)],
        6: [],
    }
    for version, changes in changes_by_version.items():
        for _ in range(2):
            table.upsert(
                create_literal_df(
                    spark, changes, "key STRING, n INT, withdrawn BOOLEAN"
                ),
                version,
            )
        assert_same_rows(table.read(before=version), expected.items())
        expected |= {key: None if is_deleted else n for key, n, is_deleted in changes}
        expected = {key: n for key, n in expected.items() if n}
        assert_same_rows(table.read(), expected.items())
    assert (table.versions(), table.versions(before=6)) == ([6], [4, 5])


def test_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id BIGINT")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert_same_rows(table.read(before=1), [(0,)])
