"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ratewright.jobs import JOBS
from ratewright.session import build_session
from ratewright.sources.tables import Tables

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = build_session(f"ratewright {job_name}")
    tables = Tables(
        spark, folder=options.pop("source_dir"), database=options.pop("database")
    )
    result = JOBS[job_name](spark, tables, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewright", description="Courier billing on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.splitlines()[0], description=doc
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source-dir", help="folder that holds <table>.parquet"
        )
        source_group.add_argument(
            "--database", help="catalog database that holds the tables"
        )
        subparser.add_argument(
            "--result-dir", help="new folder for the result, else it is shown"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                option, required=True, help="folder for the job's tables"
            )
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )
