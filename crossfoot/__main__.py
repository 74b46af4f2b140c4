"""Run a built-in job: ``python -m crossfoot JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from crossfoot.jobs.registry import discover_jobs
from crossfoot.plans.periods import Period
from crossfoot.session import build_session
from crossfoot.storage import write_table


def _parse_period(text: str) -> Period:
    start, _, end = text.partition("..")
    try:
        return Period(date.fromisoformat(start), date.fromisoformat(end))
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"expected START..END. {error}") from error


def _parse_tolerance(text: str) -> Decimal:
    if not re.fullmatch(r"\d*\.?\d+", text):
        raise argparse.ArgumentTypeError(
            f"expected a number such as 0.01, not {text!r}"
        )
    return Decimal(text)


# Each job exposes only the options that match a parameter in its signature.
OPTIONS = {
    "period": {
        "type": _parse_period,
        "help": "the days to check, as 2026-06-01..2026-06-30",
    },
    "tolerance": {
        "type": _parse_tolerance,
        "help": "the largest absolute difference that passes",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the time of an earlier run to resume",
    },
    "rerun": {
        "nargs": "+",
        "metavar": "MONTH",
        "help": "finished months to compare again",
    },
    "sql": {"help": "the statement to run"},
    "feed": {"help": "the feed to read"},
    "fields": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "the dotted field paths to read",
    },
    "max_columns": {"type": int, "help": "the most field paths to turn into columns"},
    "batch_requests": {
        "type": int,
        "help": "the most requests that a crash may repeat",
    },
    "bytes_per_batch": {
        "type": int,
        "help": "the size of the files that a stream reads at once",
    },
    "concurrency": {"type": int, "help": "the most API calls in flight at once"},
    "count": {"type": int, "help": "the number of rows per metric"},
    "seed": {"type": int, "help": "the seed of random choices"},
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("crossfoot", description="Run a ready-made job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for this job's results"
        )
        for option in sorted(OPTIONS.keys() & inspect.signature(job).parameters.keys()):
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and write its result to ``<output>/results/<job>``."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir = (options.pop(key) for key in ("job", "data", "output"))
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("crossfoot")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    path = f"{output_dir}/results/{name}"
    write_table(job(spark, data_dir, **options), path)
    logger.info("Wrote %s", path)


if __name__ == "__main__":
    main()
