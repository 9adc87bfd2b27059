"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vitalstar.jobs import Job, all_jobs, get_job_description
from vitalstar.operators.constraints import ConstraintViolation
from vitalstar.plans.loads.steps import UnfinishedBatch
from vitalstar.plans.warehouse import BatchIdConflict
from vitalstar.session import build_session
from vitalstar.settings import ReportingWindow, Run, utc_now
from vitalstar.sources.catalog import register_views

# Maps each job parameter to its CLI flag and argparse settings.
_OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "warehouse_dir": (
        "--warehouse",
        {"help": "folder to store tables in; a new one by default"},
    ),
    "source": (
        "--source",
        {"help": "workbook file, folder or pattern, if not those of --data"},
    ),
    "legacy": (
        "--legacy",
        {"action": "store_true", "help": "also read binary .xls workbooks"},
    ),
    "headers": (
        "--headers",
        {"type": json.loads, "help": "JSON: source column to its header"},
    ),
    "window": (
        "--window",
        {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    ),
    "cutoff": (
        "--cutoff",
        {"type": datetime.fromisoformat, "help": "reports from then are late"},
    ),
    "hold_out_from": (
        "--hold-out-from",
        {"type": date.fromisoformat, "metavar": "DATE"},
    ),
    "country": ("--country", {"help": "the one country that reports may name"}),
    "tolerance": ("--tolerance", {"type": float}),
    "months_ahead": ("--months-ahead", {"type": int}),
    "query": ("--query", {"required": True}),
    "top": ("--top", {"type": int, "help": "how many to rank"}),
}
_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    ConstraintViolation,
    UnfinishedBatch,
    BatchIdConflict,
)


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables in a data directory or warehouse."""
    register_views(spark, data_dir)
    return spark.sql(query)


def _get_commands() -> dict[str, Job]:
    return {**all_jobs(), "sql": sql}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--data", help="input tables or a warehouse; default: --warehouse"
    )
    subparser.add_argument(
        "--output", default=None, help="new folder for the result, as Parquet"
    )
    subparser.add_argument(
        "--master", default=None, help="Spark master, unless spark-submit sets it"
    )
    parameters = inspect.signature(job).parameters
    if "run" in parameters:
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
        )
        subparser.add_argument(
            "--batch-id", help="default: run_<date>; a batch is loaded only once"
        )
    for name in parameters:
        if name in _OPTIONS:
            flag, settings = _OPTIONS[name]
            subparser.add_argument(flag, dest=name, **settings)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="vitalstar", description="Run one job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(_get_commands().items()):
        subparser = subparsers.add_parser(
            name,
            help=get_job_description(job),
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    job_kwargs = {name: value for name, value in options.items() if name in _OPTIONS}
    if "window" in job_kwargs:
        job_kwargs["window"] = ReportingWindow(*job_kwargs["window"])
    if "run" in inspect.signature(job).parameters:
        default_run = Run.at(options.get("run_time") or utc_now())
        job_kwargs["run"] = Run(
            default_run.time, options.get("batch_id", default_run.batch_id)
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    options = vars(args)
    data_dir = options.get("data") or options.get("warehouse_dir")
    if not data_dir:
        parser.error("say what to read, with --data or --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitalstar").setLevel(logging.INFO)
    job = _get_commands()[args.job]
    spark = build_session(args.master)
    try:
        result_df = job(spark, data_dir, **_build_job_arguments(job, options))
    except _USER_ERRORS as error:
        print(f"vitalstar {args.job}: {error}", file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0
