"""Run a CLI command and display its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dayloom.cli.commands import COMMANDS
from dayloom.cli.options import add_options, parse_job_arguments
from dayloom.errors import JobError
from dayloom.jobs.transfers import TransferReport
from dayloom.session import build_session
from dayloom.sinks.tables import Table

_MAX_DISPLAY_ROWS = 40

log = logging.getLogger("dayloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job reports a failure."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = COMMANDS[options["command"]]
    spark = build_session(f"dayloom {options['command']}")
    try:
        result = job(**parse_job_arguments(spark, job, options))
        if "output" in options:
            result.write.parquet(options["output"])
        else:
            _handle_result(result)
    except (JobError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dayloom")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        add_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            output_help = f"write all rows as Parquet instead of showing the first {_MAX_DISPLAY_ROWS}"
            subparser.add_argument("--output", metavar="NEW_FOLDER", help=output_help)
    return parser


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, Table):
        print(f"wrote table {result.name}")
    elif isinstance(result, list | tuple):
        for item in result:
            _handle_result(item)
        errors = [
            item.error
            for item in result
            if isinstance(item, TransferReport) and item.error
        ]
        if errors:
            raise JobError("; ".join(errors))
    elif result is not None:
        print(result)
