"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import sys
import typing
from collections.abc import Iterable, Sequence
from datetime import date
from enum import Enum

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardtally.jobs import Job, get_all_jobs
from wardtally.session import build_session


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, show_rows, result_dir = (
        options.pop(key) for key in ("job", "master", "show", "save")
    )
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(master) if owns_session else SparkSession.active()
    try:
        result_df = job(spark, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
            result_df = spark.read.parquet(result_dir)
        if show_rows:
            result_df.show(show_rows, truncate=40)
        return 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"wardtally: {error}", file=sys.stderr)
        return 1
    finally:
        if owns_session:
            spark.stop()


def build_parser(jobs: Iterable[Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser from the signatures and docstrings of ``jobs`` (default: all jobs)."""
    parser = argparse.ArgumentParser(
        "wardtally", description="Diagnosis reports on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in sorted(jobs or get_all_jobs().values(), key=lambda job: job.__name__):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--data", dest="data_dir", default=".", help="folder of the input"
    )
    if "out_dir" in parameters:
        parser.add_argument(
            "--out", dest="out_dir", required=True, help="folder to publish in"
        )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **_get_argument_kwargs(parameter)
            )
    parser.add_argument(
        "--save", metavar="DIR", help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "help": f"default: {' '.join(default)}"}
    if default is None:
        return {}
    choices = list(annotation) if issubclass(annotation, Enum) else None
    converter = date.fromisoformat if annotation is date else annotation
    return {"type": converter, "choices": choices, "help": f"default: {default}"}
