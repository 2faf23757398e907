"""Command-line interface: ``crowdtone JOB --data FOLDER [options]`` runs any job in the catalog."""

from __future__ import annotations

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdtone.catalog import JOBS, JobRegistry
from crowdtone.session import build_session
from crowdtone.sources.inputs import STORED_INPUTS, Locations
from crowdtone.streaming.job import TriggerConfig


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    # All jobs are safe to interrupt, so let Ctrl-C terminate the process. PySpark's handler prints a stack trace.
    signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        run(spark, args)
    finally:
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args`` and save or print its result."""
    job, data = args.function, args.data
    if _accepts_locations(job):
        data = Locations(data, args.word_lists, dict(args.input), args.post_format)
    options = {
        name: (
            TriggerConfig(args.interval, args.max_files_per_trigger)
            if name == "pace"
            else getattr(args, name)
        )
        for name in _get_job_options(job)
    }
    result = job(spark, data, **options)
    if args.save:
        result.write.save(args.save, args.save_format, header=True)
    else:
        result.show(args.rows, truncate=80)


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        "crowdtone", description="Sentiment analytics on archives and streams of posts."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_input_arguments(subparser, job)
        _add_common_arguments(subparser)
        for option, default in _get_job_options(job).items():
            _add_job_argument(subparser, option, default)
    return parser


def _accepts_locations(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job takes ``Locations``, as jobs on posts do, rather than a directory path."""
    return inspect.signature(job).parameters["data"].annotation != "str"


def _add_input_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    input_group = parser.add_argument_group("inputs")
    input_group.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    if not _accepts_locations(job):
        return
    input_group.add_argument(
        "--word-lists",
        metavar="FOLDER",
        help="the folder of word lists, if it is another one",
    )
    input_group.add_argument(
        "--input",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=PATH",
        help=f"move one input table, or reuse a stored one ({', '.join(STORED_INPUTS)})",
    )
    input_group.add_argument(
        "--post-format", default="parquet", choices=["parquet", "json", "orc"]
    )


def _add_common_arguments(parser: argparse.ArgumentParser) -> None:
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )
    result_group.add_argument(
        "--save-format", default="parquet", choices=["parquet", "json", "csv"]
    )
    result_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    session_group = parser.add_argument_group("session")
    session_group.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    session_group.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "output":
        parser.add_argument(
            flag,
            required=True,
            metavar="FOLDER",
            help="the folder for the tables that the job keeps",
        )
    elif name == "pace":
        parser.add_argument(
            "--interval",
            help="such as '10 seconds': run until stopped, not until the input is done",
        )
        parser.add_argument(
            "--max-files-per-trigger",
            type=int,
            metavar="N",
            help="the most files per micro-batch",
        )
    elif default is None:
        parser.add_argument(flag, metavar="FOLDER")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help="default: %(default)s"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Map each job parameter after ``(spark, data)`` to its default value."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value
