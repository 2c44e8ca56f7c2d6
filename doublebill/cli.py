"""Command-line interface with one subcommand per job, generated from the job's signature and docstring."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from doublebill import plans
from doublebill.plans.reruns import list_runs, read_run
from doublebill.streaming import jobs as streams

JobRegistry = Mapping[str, Callable[..., DataFrame]]

JOBS: JobRegistry = {
    name: getattr(module, name)
    for module in (plans, streams)
    for name in module.__all__
}
# All jobs, plus read-only commands for inspecting a results directory.
COMMANDS: JobRegistry = {**JOBS, "list_runs": list_runs, "read_run": read_run}


def build_parser(
    jobs: JobRegistry = COMMANDS, program: str = "doublebill"
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry = COMMANDS,
    program: str = "doublebill",
) -> None:
    """Run a job, optionally save its result, and print the first rows."""
    parser = build_parser(jobs, program)
    job_args = vars(parser.parse_args(argv))
    job_name, output_path, num_rows = (
        job_args.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("doublebill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"{program} {job_name}").getOrCreate()
    try:
        result_df = jobs[job_name](spark, **job_args)
    except ValueError as error:
        parser.exit(2, f"{program} {job_name}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument.

    Parameters without a default are positional. Sequences accept multiple values, and ``none`` parses as ``None``.
    """
    origin = typing.get_origin(parameter.annotation)
    arg_type = (
        typing.get_args(parameter.annotation)[0] if origin else parameter.annotation
    )

    def value_or_none(text: str) -> object:
        return None if text == "none" else arg_type(text)

    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                value_or_none if origin in (types.UnionType, typing.Union) else arg_type
            ),
            nargs="+" if origin is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
