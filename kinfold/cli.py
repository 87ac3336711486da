"""Command-line interface. Run ``python -m kinfold`` or pass this file to ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from kinfold import tables
from kinfold.catalog import jobs
from kinfold.plans.auditing import CheckOutcome
from kinfold.plans.refresh import Refresh
from kinfold.plans.schedule import utc_now
from kinfold.session import build_session
from kinfold.settings import DEFAULT_SETTINGS, Settings
from kinfold.sources.configuration import read_config_files, settings_from
from kinfold.sources.warehouse import Warehouse

_STEPS = {
    "configure": Refresh.configure,
    "build": Refresh.build,
    "test": Refresh.test,
    "snapshot": Refresh.snapshot,
}


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the input tables")
    common.add_argument("--output", required=True, help="root folder of the warehouse")
    common.add_argument("--config", help="folder of the configuration CSV files")
    common.add_argument(
        "--run-ts", type=datetime.fromisoformat, help="run time; default: now"
    )
    common.add_argument(
        "--rule-version",
        default=DEFAULT_SETTINGS.rule_version,
        help="thresholds to use",
    )
    common.add_argument(
        "--id-width",
        type=int,
        default=DEFAULT_SETTINGS.id_width,
        help="golden id digits",
    )
    common.add_argument("--master", help="Spark master; default: that of spark-submit")

    parser = argparse.ArgumentParser(
        prog="kinfold", description="Master customer records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, step in _STEPS.items():
        subparsers.add_parser(name, parents=[common], help=_get_doc_summary(step))
    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common], help="Run all four steps in order."
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="skip the steps done for --run-ts"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="Run one job and store its result."
    )
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--earlier-runs",
        type=datetime.fromisoformat,
        nargs="+",
        default=[],
        help="past run times for the history jobs to backfill",
    )
    subparsers.add_parser("jobs", help="List the jobs.")
    return parser


def _build_settings(base: Settings, args: argparse.Namespace) -> Settings:
    return replace(base, rule_version=args.rule_version, id_width=args.id_width)


def _run_job(spark: SparkSession, args: argparse.Namespace, run_ts: datetime) -> bool:
    """Run a job with the options its signature accepts, and write the result to a table.

    Return True if the job ran data tests and any of them failed.
    """
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    run_times = [*args.earlier_runs, run_ts]
    options = {"output_dir": args.output, "run_ts": run_ts, "run_times": run_times}
    options["config_dir"] = args.config
    if "settings" in parameters:
        settings = _build_settings(parameters["settings"].default, args)
        if args.config:
            settings = settings_from(read_config_files(spark, args.config), settings)
        options["settings"] = settings
    job_kwargs = {name: value for name, value in options.items() if name in parameters}
    warehouse = Warehouse(spark, args.output)
    previous_report_version = warehouse.version(tables.TEST_REPORT)
    warehouse.replace(
        f"results.{args.job}", job(spark, args.input, **job_kwargs)
    ).show()
    tests_ran = warehouse.version(tables.TEST_REPORT) != previous_report_version
    return tests_ran and bool(CheckOutcome.read(warehouse).failed)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if data tests ran and any failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "refresh" and args.resume and not args.run_ts:
        parser.error("--resume needs the --run-ts of the refresh to finish")
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {_get_doc_summary(job)}")
        return 0

    spark = build_session(args.master)
    run_ts = args.run_ts or utc_now()
    if args.command == "run":
        return int(_run_job(spark, args, run_ts))

    warehouse = Warehouse(spark, args.output)
    settings = _build_settings(DEFAULT_SETTINGS, args)
    refresh = Refresh(warehouse, args.input, run_ts, settings, args.config)
    if args.command == "refresh":
        outcome = refresh.run(args.resume)
    else:
        outcome = _STEPS[args.command](refresh)
    return 1 if outcome and outcome.failed else 0


if __name__ == "__main__":
    sys.exit(main())
