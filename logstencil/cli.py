"""Command-line interface for the file-based jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from logstencil.jobs.analysis import analyze_records
from logstencil.jobs.audit import audit_files
from logstencil.jobs.gateway_report import REPORT_SETTINGS, build_gateway_report
from logstencil.jobs.header_audit import audit_headers
from logstencil.jobs.mine_folder import mine_folder
from logstencil.jobs.mine_text import TEXT_SETTINGS, mine_text_folder
from logstencil.jobs.sweep import sweep_folder
from logstencil.runtime.files import exists
from logstencil.runtime.session import build_session
from logstencil.settings import (
    DEFAULT_SETTINGS,
    SWEEP_DEPTHS,
    SWEEP_THRESHOLDS,
    MiningSettings,
)
from logstencil.sources.tables import read_mask_rules, read_table
from logstencil.streaming.ingest import ingest_folder

_MAX_DISPLAY_ROWS = 60
_MAX_DISPLAY_CHARS = 120


def _settings(args: argparse.Namespace) -> MiningSettings:
    return MiningSettings(args.depth, args.children, args.threshold, args.adaptive)


def _run_mine(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Mine a folder tree of CSV exports into ranked template lists."""
    rules = read_mask_rules(spark, args.rules) if args.rules else None
    settings = replace(_settings(args), shards=args.shards)
    result = mine_folder(spark, args.input, args.output, settings, args.limit, rules)
    return [result.summary, result.top_templates]


def _run_sweep(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Mine a folder tree of CSV exports at every depth and threshold."""
    param_grid = (args.thresholds, args.depths, args.children)
    return [sweep_folder(spark, args.input, args.output, *param_grid, args.limit)]


def _run_report(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Count gateway call patterns and mine service templates in multi-line CSV files."""
    options = {"with_status": not args.no_status, "crlf": args.crlf}
    report = build_gateway_report(
        spark, args.input, args.output, _settings(args), **options
    )
    return [report.record_counts, report.coverage, report.top_entries]


def _run_mine_text(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Mine each headerless text log under a folder."""
    return [mine_text_folder(spark, args.input, args.output, _settings(args))]


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Count malformed records in CSV files and quarantine the unusable ones."""
    return [audit_files(spark, args.input, args.output, crlf=args.crlf)]


def _run_audit_headers(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    """Find the files under a folder whose columns are reordered or missing."""
    return [
        audit_headers(spark, args.input, args.output)
        .groupBy("is_csv", "status")
        .count()
    ]


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Mine the log_records table in a folder and analyse the resulting templates."""
    records = read_table(spark, args.input, "log_records")
    analysis = analyze_records(records, args.output, _settings(args))
    return [analysis.summary, analysis.top_templates, analysis.error_shares]


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Incrementally append the masked lines of new CSV exports to a table."""
    job = ingest_folder(spark, args.input, args.output)
    job.catch_up()
    return [job.result().groupBy("log_type").count()]


def _add_mining_options(
    command: argparse.ArgumentParser, defaults: MiningSettings
) -> None:
    add_arg = command.add_argument
    add_arg(
        "--depth", type=int, default=defaults.depth, help="depth of the routing tree"
    )
    add_arg(
        "--children",
        type=int,
        default=defaults.max_children,
        help="children per tree node",
    )
    add_arg(
        "--threshold",
        type=float,
        default=defaults.threshold,
        help="similarity needed to join",
    )
    add_arg(
        "--adaptive", action="store_true", help="let each cluster set its own threshold"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="logstencil", description="Log template mining on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, many_inputs: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        input_kwargs = (
            {"nargs": "+", "help": "files"} if many_inputs else {"help": "folder"}
        )
        command.add_argument("--input", required=True, **input_kwargs)
        command.add_argument("--output", required=True, help="folder for the results")
        return command

    mine = add_command("mine", _run_mine)
    sweep = add_command("sweep", _run_sweep)
    _add_mining_options(mine, DEFAULT_SETTINGS)
    mine.add_argument("--rules", help="own mask rules, as Parquet or JSON lines")
    mine.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SETTINGS.shards,
        help="parts per line length",
    )
    sweep.add_argument("--depths", type=int, nargs="+", default=SWEEP_DEPTHS)
    sweep.add_argument("--thresholds", type=float, nargs="+", default=SWEEP_THRESHOLDS)
    sweep.add_argument("--children", type=int, default=DEFAULT_SETTINGS.max_children)
    for command in (mine, sweep):
        command.add_argument(
            "--limit", type=int, default=0, help="records per log type; 0 means all"
        )
    report = add_command("report", _run_report, many_inputs=True)
    _add_mining_options(report, REPORT_SETTINGS)
    report.add_argument(
        "--no-status", action="store_true", help="leave the status out of patterns"
    )
    _add_mining_options(add_command("mine-text", _run_mine_text), TEXT_SETTINGS)
    for command in (report, add_command("audit", _run_audit, many_inputs=True)):
        command.add_argument(
            "--crlf", action="store_true", help="records end with CR LF"
        )
    add_command("audit-headers", _run_audit_headers)
    _add_mining_options(add_command("analyze", _run_analyze), DEFAULT_SETTINGS)
    add_command("ingest", _run_ingest)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(args.master)
    if isinstance(args.input, str) and not exists(spark, args.input):
        parser.error(f"{args.input} does not exist")
    try:
        tables = args.run(spark, args)
    except (FileExistsError, ValueError) as error:
        parser.error(str(error))
    for table in tables:
        table.show(_MAX_DISPLAY_ROWS, truncate=_MAX_DISPLAY_CHARS)
