"""CLI entry point: ``python -m fleetvitals`` with subcommands assess, report, logs, maintain, ignored and query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.plans.assessment import (
    collect_slow_logs,
    find_ignored_files,
    rebuild_reports,
    run_assessment,
)
from fleetvitals.plans.maintenance import DEFAULT_GRACE_PERIOD, maintain
from fleetvitals.plans.options import DEFAULT_OPTIONS, Options
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.queries.registry import all_queries
from fleetvitals.runtime import scratch_space
from fleetvitals.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetvitals").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    with scratch_space():
        arguments.command(spark, arguments).show(truncate=60)


def _run_assess(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = (arguments.inputs, arguments.calendars, arguments.output)
    return run_assessment(
        spark, *paths, arguments.week, _build_options(arguments), arguments.instances
    )


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.store, arguments.file_format)
    return rebuild_reports(
        warehouse, arguments.week, _build_options(arguments), arguments.instances
    )


def _run_logs(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return collect_slow_logs(
        Warehouse(spark, arguments.output, arguments.file_format), arguments.inputs
    )


def _run_maintain(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, arguments.store, arguments.file_format)
    return _write_and_reload(
        maintain(
            warehouse, timedelta(hours=arguments.grace_hours), arguments.keep_weeks
        ),
        arguments.output,
    )


def _run_ignored(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _write_and_reload(
        find_ignored_files(spark, arguments.inputs, _build_options(arguments).layout),
        arguments.output,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _write_and_reload(
        all_queries()[arguments.name](spark, arguments.data), arguments.output
    )


def _build_options(arguments: argparse.Namespace) -> Options:
    return Options(
        **{
            name: value
            for name, value in vars(arguments).items()
            if hasattr(DEFAULT_OPTIONS, name)
        }
    )


def _write_and_reload(df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return df
    df.write.parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetvitals",
        description="Health assessment of a fleet of MySQL databases.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else this machine",
    )
    subparsers = parser.add_subparsers(required=True)

    storage_options = argparse.ArgumentParser(add_help=False)
    storage_options.add_argument(
        "--format",
        dest="file_format",
        choices=["parquet", "csv"],
        default=DEFAULT_OPTIONS.file_format,
    )

    report_options = argparse.ArgumentParser(add_help=False, parents=[storage_options])
    add = report_options.add_argument
    add("--week", type=date.fromisoformat, help="only this week")
    add(
        "--instance",
        dest="instances",
        action="append",
        help="only this instance; may be repeated",
    )
    add("--pages", dest="pages_root", help="also publish HTML pages under this folder")
    add("--listing-limit", type=int, help="length of the longer object listings")
    add(
        "--preview-chars",
        type=int,
        default=DEFAULT_OPTIONS.preview_chars,
        help="length of statement previews",
    )

    landing_options = argparse.ArgumentParser(add_help=False)
    add = landing_options.add_argument
    add(
        "--inputs",
        required=True,
        help="landing folder, with one subfolder per instance",
    )
    add(
        "--wide-sheets",
        action="store_true",
        help="use hand-made metric sheets for runs without exports",
    )
    add(
        "--metrics-dir",
        help="template of the folders of metric exports, such as 'metrics/{week}/{instance}'",
    )
    add("--objects-dir", help="template of the folders of object snapshots")

    assess_parser = subparsers.add_parser(
        "assess",
        parents=[landing_options, report_options],
        help="take raw files through to reports",
    )
    assess_parser.set_defaults(command=_run_assess)
    add = assess_parser.add_argument
    add(
        "--calendars",
        help="support calendars for configs that name none; by default shared/support in --inputs",
    )
    add("--output", required=True, help="root folder of the stored tables")
    add(
        "--standing-configs",
        action="store_true",
        help="apply every config to --week, whatever week it names",
    )
    add(
        "--runs-without-files",
        action="store_true",
        help="also assess configured runs for which nothing arrived",
    )
    add(
        "--tz-offset-hours",
        type=int,
        default=DEFAULT_OPTIONS.tz_offset_hours,
        help="UTC offset if a config has none",
    )
    add(
        "--engine",
        help="engine hint that decides which metric exports are ingested, whatever the configs say",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        help="count support deadlines from this day, not from each run's week",
    )
    add(
        "--run-buckets",
        type=int,
        help="from now on store the wide series in this many buckets by run; 0 for none",
    )
    add(
        "--strict",
        action="store_true",
        help="fail at the end if a run lacks a required metric",
    )

    report_parser = subparsers.add_parser(
        "report",
        parents=[report_options],
        help="build reports from the stored tables alone",
    )
    report_parser.set_defaults(command=_run_report)
    report_parser.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )

    logs_parser = subparsers.add_parser(
        "logs",
        parents=[storage_options],
        help="store the executions in the servers' own slow logs",
    )
    logs_parser.set_defaults(command=_run_logs)
    logs_parser.add_argument(
        "--inputs",
        required=True,
        help="landing folder, with one subfolder per instance",
    )
    logs_parser.add_argument(
        "--output", required=True, help="root folder of the stored tables"
    )

    maintain_parser = subparsers.add_parser(
        "maintain",
        parents=[storage_options],
        help="expire old runs and drop superseded loads",
    )
    maintain_parser.set_defaults(command=_run_maintain)
    add = maintain_parser.add_argument
    add("--store", required=True, help="root folder of the stored tables")
    add(
        "--keep-weeks",
        type=int,
        help="expire all but this many of each instance's newest weeks; by default none",
    )
    add(
        "--grace-hours",
        type=float,
        default=DEFAULT_GRACE_PERIOD / timedelta(hours=1),
        help="the longest that a reader takes",
    )
    add(
        "--output",
        help="write the list of what is no longer in force to this new Parquet folder",
    )

    ignored_parser = subparsers.add_parser(
        "ignored",
        parents=[landing_options],
        help="list the files that no assessment will read",
    )
    ignored_parser.set_defaults(command=_run_ignored)
    ignored_parser.add_argument(
        "--output", help="write the whole list to this new Parquet folder"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser


if __name__ == "__main__":
    main()
