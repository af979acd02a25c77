"""Build and write the report table that records a job's outcome for each file."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dayloom.plans.notices import INGEST
from dayloom.schemas import STRING, required
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import file_outcomes

FILE_REPORT_SCHEMA = required(file_path=STRING, outcome=STRING)

log = logging.getLogger(__name__)


def get_file_outcomes(arrivals: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each parsed file's outcome, plus skipped arrivals with their route as the outcome."""
    skipped = arrivals.filter(col("route") != INGEST).selectExpr(
        "file_path", "route AS outcome"
    )
    return file_outcomes(parsed).unionByName(skipped)


def write_file_report(outcomes: DataFrame, table: str) -> None:
    """Overwrite the report table with this run's outcomes."""
    Table(outcomes.sparkSession, table, FILE_REPORT_SCHEMA).replace(
        outcomes.hint("rebalance")
    )
    log.info("table %s tells which files were loaded, skipped or broken", table)
