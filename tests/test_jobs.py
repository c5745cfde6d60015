"""Tests for the file-to-file jobs and their CLI."""

from collections import Counter
from pathlib import Path

import pytest

from logstencil import cli
from logstencil.jobs.audit import audit_files
from logstencil.jobs.gateway_report import build_gateway_report
from logstencil.jobs.mine_folder import mine_folder
from logstencil.jobs.mine_text import mine_text_folder
from logstencil.jobs.sweep import sweep_folder
from logstencil.plans import tuning
from logstencil.plans.sql import build_sql
from logstencil.sinks.write_once import staged_overwrite
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, read_part_files, to_tuples
from tests.support.laws import assert_valid_mining
from tests.support.odd_rows import GATEWAY, HEADER, SERVICE
from tests.support.store import Store, write_files

SMALL_EXPORT = f"""{HEADER}
1,,,{SERVICE},door 1 opened by ann
2,,,{SERVICE},door 2 opened by bob
3,,,{SERVICE},"  "
4,,,{SERVICE},shutting down
5,,,{GATEWAY},"\"\"GET /a/B1 HTTP/2"" 404"
"""


@pytest.fixture
def exports(store, tmp_path) -> tuple[str, dict[str, str]]:
    """Write the store's CSV files to disk and return the folder path and file contents."""
    texts = store.file_texts("csv_lines")
    return write_files(tmp_path / "in", texts), texts


def csv_paths(root: str, texts: dict[str, str]) -> list[str]:
    return [
        f"{root}/{name}" for name in reversed(texts) if name.lower().endswith(".csv")
    ]


def rank_top_templates(rows: list[tuple], top_n: int) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    return [
        (log_type, rank, template, line_count)
        for group in group_by_key(sorted_rows, lambda row: row[0]).values()
        for rank, (log_type, template, line_count) in enumerate(group[:top_n], 1)
    ]


@pytest.mark.parametrize("limit", [0, 70])
def test_mine_folder(spark, exports, tmp_path, limit):
    root, texts = exports
    messages_by_type = group_by_key(
        brute_force.messages(brute_force.parse_single_line_records(texts)),
        lambda m: m.log_type,
    )
    messages_by_type = {
        log_type: messages_by_type[log_type][: limit or None]
        for log_type in ("envoy", "service")
    }
    result = mine_folder(spark, root, str(tmp_path / "out"), limit=limit)
    templates = to_tuples(result.templates)
    assert_valid_mining(
        templates,
        [
            message
            for messages in messages_by_type.values()
            for message in messages
            if message.tokens
        ],
    )
    template_counts = Counter(row[0] for row in templates)
    assert_same_rows(
        result.summary.select(
            "log_type", "total_lines", "num_templates", "compression_ratio"
        ),
        [
            (
                t,
                len(messages),
                template_counts[t],
                brute_force.round_ratio_half_up(len(messages), template_counts[t], 1),
            )
            for t, messages in messages_by_type.items()
        ],
    )
    assert_same_rows(result.top_templates, rank_top_templates(templates, 5))


def test_ignored_files_do_not_affect_templates(spark, sample, tmp_path):
    root = write_files(tmp_path / "in", sample.file_texts("csv_lines"))
    expected = to_tuples(mine_folder(spark, root, str(tmp_path / "out")).templates)
    write_files(tmp_path / "in", {"notes.txt": "n" * 60_000_000})
    assert_same_rows(
        mine_folder(spark, root, str(tmp_path / "out")).templates, expected
    )


def test_rerun_overwrites_template_output(spark, tmp_path):
    first_input = write_files(tmp_path / "first", {"a.csv": SMALL_EXPORT})
    second_input = write_files(
        tmp_path / "second", {"a.csv": f"{HEADER}\n,,,{SERVICE},up\n"}
    )
    templates_dir = tmp_path / "out" / "templates"
    mine_folder(spark, first_input, str(templates_dir.parent))
    assert (
        read_part_files(templates_dir / "log_type=service")
        == "2\tdoor <NUM> opened by <*>\n1\tshutting down\n"
    )
    mine_folder(spark, second_input, str(templates_dir.parent))
    assert read_part_files(templates_dir / "log_type=service") == "1\tup\n"
    assert not (templates_dir / "log_type=envoy").exists()
    assert read_part_files(
        tmp_path / "out/_replaced/1/templates/log_type=service"
    ).startswith("2\tdoor")


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    output_dir = write_files(tmp_path, {"summary/part.csv": "old"})
    with pytest.raises(InterruptedError), staged_overwrite(
        spark, output_dir
    ) as staging_dir:
        write_files(Path(staging_dir), {"summary/part.csv": "new"})
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["summary"]
    assert (tmp_path / "summary/part.csv").read_text() == "old"


def test_sweep_does_not_overwrite_existing_output(spark, tmp_path):
    root = write_files(
        tmp_path, {"in/a.csv": SMALL_EXPORT, "out/sweep/notes.txt": "keep"}
    )
    with pytest.raises(FileExistsError):
        sweep_folder(spark, f"{root}/in", f"{root}/out")
    assert (tmp_path / "out/sweep/notes.txt").read_text() == "keep"


def test_sweep_folder(spark, exports, tmp_path):
    root, texts = exports
    messages = brute_force.messages(brute_force.parse_single_line_records(texts))
    expected = brute_force.sweep_parameters(
        messages, lambda line: line.file_path, (4, 5, 6), (0.3, 0.4, 0.5, 0.6, 0.7)
    )
    assert_same_rows(sweep_folder(spark, root, str(tmp_path / "out")), expected)


def test_gateway_report(spark, exports, tmp_path):
    root, texts = exports
    records = brute_force.parse_multiline_records(texts)
    gateway_records = [
        record for record in records if "envoy_gateway" in record.log_name
    ]
    service_records = [
        r
        for r in records
        if "service_application" in r.log_name and "envoy_gateway" not in r.log_name
    ]
    gateway_rows = [
        (r.seq, "", "", None, None, None, r.log_name, r.value) for r in gateway_records
    ]
    patterns = Store.create(tmp_path / "table", log_records=gateway_rows).query(
        build_sql("count_access_patterns")
    )
    lines = brute_force.tokenize_rows(
        service_records, "value", brute_force.MASK_PRESETS["terminal"]
    )
    expected = [("envoy", *row) for row in to_tuples(patterns)]
    expected += [
        ("service", c.template, c.line_count)
        for c in brute_force.cluster(lines, depth=4, st=0.4)
    ]

    paths = csv_paths(root, texts)
    report = build_gateway_report(
        spark, [*paths, f"{root}/gone.csv"], str(tmp_path / "out")
    )
    assert_same_rows(report.entries, expected)
    assert_same_rows(report.top_entries, rank_top_templates(expected, 20))
    assert report.missing_files == [f"{root}/gone.csv"]
    assert read_part_files(tmp_path / "out/envoy_patterns").startswith(
        "count\tpattern\n"
    )
    assert read_part_files(tmp_path / "out/service_templates").startswith(
        "count\ttemplate\n"
    )
    counts_by_file = [
        Counter(f"{root}/{record.file_path}" for record in group)
        for group in (gateway_records, service_records)
    ]
    expected_counts = [
        (path, counts_by_file[0][path], counts_by_file[1][path]) for path in paths
    ]
    assert_same_rows(
        report.record_counts,
        expected_counts
        + [(None, len(gateway_records), len(service_records))] * bool(paths),
    )
    top_entries_by_type = group_by_key(
        rank_top_templates(expected, 5), lambda row: row[0]
    )
    top_lines = [
        (log_type, sum(row[3] for row in rows))
        for log_type, rows in top_entries_by_type.items()
    ]
    assert_same_rows(report.coverage.select("log_type", "top_lines"), top_lines)


def test_audit(spark, exports, tmp_path):
    root, texts = exports
    expected, short_records = [], []
    for name in (name for name in texts if name.lower().endswith(".csv")):
        rows = brute_force.parse_csv_rows(texts[name])
        values = [row[4] for row in rows if len(row) >= 5]
        short_records += [(name, row) for row in rows if len(row) < 5]
        row_counts = (
            len(rows),
            len(rows) - len(values),
            sum(len(row) > 5 for row in rows),
        )
        expected.append(
            (
                name,
                *row_counts,
                values.count(""),
                *(sum(c in v for v in values) for c in "\n\x1b"),
            )
        )
    assert_same_rows(
        audit_files(spark, csv_paths(root, texts), str(tmp_path / "out"), root),
        expected,
    )
    quarantine_df = spark.read.schema("file_path STRING, fields ARRAY<STRING>").json(
        str(tmp_path / "out/quarantine")
    )
    assert_same_rows(quarantine_df, short_records)


@pytest.mark.parametrize("sliced", [False, True])
def test_mine_text_folder(spark, store, tmp_path, request, set_conf, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
        set_conf("spark.sql.files.maxPartitionBytes", 4000)
    root = write_files(tmp_path / "in", store.file_texts("plain_lines"))
    lines = brute_force.tokenize_rows(
        store.rows("plain_lines"), "line_text", brute_force.MASK_PRESETS["generic"]
    )
    clusters = brute_force.cluster_per_shard(
        lines, lambda line: line.file_path, children=5, st=0.4
    )
    expected = [
        (cluster.members[0].file_path, cluster.template, cluster.line_count, 0.4)
        for cluster in clusters
    ]
    assert_same_rows(mine_text_folder(spark, root, str(tmp_path / "out")), expected)


def test_scaling_trials_increase_to_full_table(spark, sample):
    trials = group_by_key(
        tuning.measure_mining_scaling(spark, sample.path).collect(),
        lambda row: row.experiment,
    )
    fractions = [trial.line_count / len(sample.lines) for trial in trials["data"]]
    assert fractions == pytest.approx([0.25, 0.5, 1.0], abs=0.02)
    assert {(trial.line_count, trial.num_templates) for trial in trials["workers"]} == {
        (len(sample.lines), trials["data"][-1].num_templates)
    }
    for experiment_trials in trials.values():
        assert [t.speed_up for t in experiment_trials] == pytest.approx(
            [
                t.lines_per_second / experiment_trials[0].lines_per_second
                for t in experiment_trials
            ]
        )


@pytest.mark.parametrize(
    ("command", "source", "written", "shown"),
    [
        (
            "mine --depth 4 --children 9 --threshold 0.9 --limit 2",
            "",
            "templates",
            "opened by bob",
        ),
        ("mine --adaptive", "", "summary", "opened by <*>"),
        ("sweep --depths 4 --thresholds 0.35 0.9", "", "sweep", "0.35"),
        ("report", "/a.csv", "envoy_patterns", "GET a/<*> → 404"),
        ("report --no-status", "/a.csv", "service_templates", "GET a/<*>|"),
        ("mine-text", "", "clusters", "a.csv"),
        ("audit --crlf", "/a.csv", "quarantine", "short_records"),
        ("audit-headers", "", "headers", "standard"),
        ("ingest", "", "lines", "service"),
    ],
)
def test_cli_writes_and_prints_results(
    spark, tmp_path, capsys, monkeypatch, command, source, written, shown
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    root = write_files(tmp_path / "in", {"a.csv": SMALL_EXPORT})
    cli.main(
        [*command.split(), "--input", root + source, "--output", str(tmp_path / "out")]
    )
    assert (tmp_path / "out" / written).is_dir()
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--input no/such/folder", "does not exist"),
        ("--input . --threshold 0", "threshold must"),
    ],
)
def test_cli_reports_invalid_arguments(
    spark, tmp_path, capsys, monkeypatch, options, complaint
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(SystemExit):
        cli.main(["mine", *options.split(), "--output", str(tmp_path)])
    assert complaint in capsys.readouterr().err
