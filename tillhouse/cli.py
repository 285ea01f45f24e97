"""Command-line interface: ``tillhouse JOB --landing FOLDER`` runs a job and shows or saves its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.catalog import Job, get_all_jobs
from tillhouse.session import build_session
from tillhouse.storage.warehouse import Warehouse


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job (default: all registered jobs) and options from its signature."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, warehouse=None)
        subparser.add_argument(
            "--landing", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show its first rows)",
        )
        subparser.add_argument(
            "--master", help="the Spark master (default: as Spark is configured)"
        )
        if "warehouse" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--warehouse",
                help="the folder for what the job stores (default: a new one)",
            )
            subparser.add_argument(
                "--namespace",
                default=Warehouse.namespace,
                help="the catalog namespace of its tables",
            )
        for option, default in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments."""
    options = {option: getattr(args, option) for option in _get_job_options(args.job)}
    if args.warehouse:
        options["warehouse"] = Warehouse(spark, args.warehouse, args.namespace)
    result = args.job(spark, args.landing, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run the job in its own SparkSession."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their defaults, excluding ``warehouse``."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not p.empty and p.name != "warehouse"
    }
