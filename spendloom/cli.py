"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import json
import logging
import time
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from spendloom.jobs import Job, get_all_jobs
from spendloom.primitives.scratch import clean_up_scratch
from spendloom.session import build_session

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "json", "csv")


def day(text: str) -> date:
    """Parse an ISO date, or `today` as the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or `now` into a UTC datetime. Naive timestamps are assumed to be UTC."""
    value = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": day},
    datetime: {"type": moment},
    Sequence: {"nargs": "*"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}

_CLOCK_DEFAULTS = {"as_of": "today", "now": "now"}

_SHARED_OPTION_HELP = {
    "account_id": "only this account, in any spelling",
    "as_of": "the day that counts as today",
    "campaign_id": "only this campaign",
    "client_key": "only this client",
    "now": "the moment that counts as now",
    "preset": "LAST_7_DAYS, LAST_30_DAYS, LAST_90_DAYS, LAST_180_DAYS, THIS_MONTH or LAST_MONTH",
    "since": "start at this day instead of covering all of history",
    "warehouse_dir": "the folder of the warehouse; without it nothing that the job writes is kept",
}


def _get_base_type(annotation: object) -> type:
    """Return an annotation's base type, e.g. `date` for `date | None` and `Sequence` for `Sequence[str]`."""
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        annotation = typing.get_args(annotation)[0]
    return typing.get_origin(annotation) or annotation


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    subparser.add_argument(
        "--output",
        help="a new folder for the result; otherwise its first rows are shown",
    )
    subparser.add_argument("--output-format", choices=OUTPUT_FORMATS, default="parquet")
    for name, param in inspect.signature(job).parameters.items():
        if param.kind is param.KEYWORD_ONLY:
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                default=_CLOCK_DEFAULTS.get(name, param.default),
                help=_SHARED_OPTION_HELP.get(name, "") + " (default: %(default)s)",
                **_ARGPARSE_KWARGS_BY_TYPE[_get_base_type(param.annotation)],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="spendloom", description="Marketing warehouse and reporting jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(get_all_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def _run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output: str | None,
    output_format: str,
    **options,
) -> None:
    start_time = time.monotonic()
    try:
        result_df = job(spark, data_dir, **options)
        if output:
            result_df.write.save(output, format=output_format, header=True)
        else:
            result_df.show(truncate=40)
    finally:
        clean_up_scratch(spark)
    log.info("%s finished in %.1f seconds", job.__name__, time.monotonic() - start_time)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Exit with status 2 on invalid arguments or missing tables."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    try:
        _run_job(spark or build_session(), **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"spendloom: {error}\n")
