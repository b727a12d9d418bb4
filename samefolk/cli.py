"""Run any job from the command line. Options come from its keyword-only parameters and help from its docstring."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from samefolk.plans import (
    candidates,
    customers,
    feed,
    linking,
    loading,
    matches,
    profiling,
    reports,
    review,
    synthetic,
    training,
    validation,
)
from samefolk.session import build_session
from samefolk.settings import LinkSettings, Thresholds
from samefolk.sources.outputs import OutputFolder
from samefolk.streaming import feed as feed_streams
from samefolk.streaming import review as review_streams
from samefolk.streaming import value as value_streams
from samefolk.streaming.runner import Pace

_JOB_MODULES = (
    loading,
    profiling,
    candidates,
    training,
    linking,
    matches,
    validation,
    review,
    customers,
    reports,
    feed,
    synthetic,
    feed_streams,
    review_streams,
    value_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Parse the arguments, run the selected job, and print the first rows of its result."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("samefolk").setLevel(logging.INFO)
    try:
        result = run_job(build_session(options.master), options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{options.job}: {error}") from error
    if options.show:
        result.show(options.show, truncate=60)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="samefolk", description="Link, merge and value customers on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.set_defaults(function=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--output-dir", help=f"results are written to OUTPUT_DIR/{name}"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        for parameter in _get_keyword_parameters(job):
            _add_options(command, parameter)
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job. If it has no outputs of its own and ``--output-dir`` is set, write ``result.parquet``."""
    job = options.function
    kwargs = {
        parameter.name: _get_option_value(parameter, options)
        for parameter in _get_keyword_parameters(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, options.data_dir, options.output_dir, **kwargs)
    result = job(spark, options.data_dir, **kwargs)
    if not options.output_dir:
        return result
    with OutputFolder(spark, options.output_dir, options.job).publish() as output:
        output.table("result", result)
    return output.stored("result")


def _get_keyword_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_options(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    default = parameter.default
    help_text = (
        "default: the data folder"
        if parameter.name.endswith("_dir")
        else "default: %(default)s"
    )
    if annotation is Thresholds:
        command.add_argument(
            "--auto-merge-threshold",
            type=float,
            default=default.auto_merge,
            help=help_text,
        )
        command.add_argument(
            "--review-threshold", type=float, default=default.review, help=help_text
        )
    elif annotation is Pace:
        command.add_argument(
            "--interval",
            help="such as '1 minute', to keep running (default: stop when caught up)",
        )
        command.add_argument(
            "--files-per-batch", type=int, help="default: all files that are waiting"
        )
    elif annotation is LinkSettings:
        command.add_argument(
            flag,
            type=Path,
            metavar="JSON_FILE",
            help="changes to the job's linkage settings",
        )
    elif annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif get_origin(annotation) is Sequence:
        command.add_argument(
            flag,
            nargs="+",
            type=get_args(annotation)[0],
            default=default,
            help=help_text,
        )
    else:
        command.add_argument(
            flag,
            type=next(iter(get_args(annotation)), annotation),
            default=default,
            help=help_text,
        )


def _get_option_value(parameter: inspect.Parameter, options: argparse.Namespace) -> Any:
    if parameter.annotation is Thresholds:
        return Thresholds(options.auto_merge_threshold, options.review_threshold)
    if parameter.annotation is Pace:
        return Pace(options.interval, options.files_per_batch)
    value = getattr(options, parameter.name)
    if parameter.annotation is LinkSettings:
        return parameter.default.updated(
            json.loads(value.read_text("utf-8")) if value else {}
        )
    return value
