"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Mapping, Sequence

from tablewarden.job_index import Job, discover_jobs
from tablewarden.scratch import discarding_steps
from tablewarden.session import build_session

_PARSERS = {int: int, float: float, dt.date: dt.date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tablewarden", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), job
        )

    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    output = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    spark = build_session()
    with discarding_steps(spark):
        result = job(spark, **args)
        if output is None:
            result.show(truncate=60)
        else:
            result.write.parquet(output)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments, plus an option for each of the job's keyword parameters."""
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print its first rows)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "root":
            parser.add_argument(
                option, help="warehouse folder to continue in (default: a new one)"
            )
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif default is not parameter.empty:
            arg_type = _PARSERS.get(type(default), str)
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )
