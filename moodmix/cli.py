"""Command-line interface: ``moodmix <job> --input <folder> [--output <folder>] [options]``."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodmix.jobs import JOBS
from moodmix.session import build_session
from moodmix.sources.store import Store, Table


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# Parser and argparse metavar for each option type.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (_seconds, "SECONDS"),
    Mapping: (json.loads, "JSON"),
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "moodmix"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="folder to keep the job's tables in")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run_job(
    spark: SparkSession,
    job: Callable,
    input_dir: str,
    output_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run a job and return its result.

    If ``output_dir`` is set and the job does not write its own tables, the result is published
    under the job's name.
    """
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    result = job(spark, input_dir, **options)
    return (
        Store(spark, output_dir).publish(Table(job.__name__), result)
        if output_dir
        else result
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "moodmix",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodmix").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"{program} {name}", settings
    )
    run_job(spark, jobs[name], input_dir, output_dir, **options).show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    parse, metavar = _OPTION_TYPES[option_type]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=parse,
        default=parameter.default,
        metavar=metavar,
        help="default: %(default)s",
    )
