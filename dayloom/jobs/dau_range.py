"""Compute DAU in strict mode over a date range, using a ledger table to resume interrupted runs."""

import logging
import re
from collections.abc import Sequence
from datetime import date, timedelta
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayloom.functions.dates import parse_run_date
from dayloom.jobs.dau import RETRY_DELAY_SECONDS, collect_checked_counts, dau_table
from dayloom.operators.groups import get_latest_per_key
from dayloom.schemas import (
    BIGINT,
    DATE,
    DAU_SCHEMA,
    INT,
    STRING,
    concat_schemas,
    optional,
    required,
)
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import LOG_SUFFIX, list_logged_days, read_days
from dayloom.sources.tables import create_literal_df

MAX_ATTEMPTS = 2
DONE = "done"

LEDGER_SCHEMA = concat_schemas(
    required(dt=DATE, status=STRING, attempts=INT),
    optional(paid_users=BIGINT, free_to_play_users=BIGINT),
)

_CORRUPT_LOG_ERROR = re.compile(rf"\[FAILED_READ_FILE.*{re.escape(LOG_SUFFIX)}")

log = logging.getLogger(__name__)


def count_range(
    spark: SparkSession,
    root: str,
    first_date: str,
    last_date: str,
    users: DataFrame,
    table: str = "dau",
    ledger_table: str = "dau_ledger",
    retry_delay: float = RETRY_DELAY_SECONDS,
    stop_after: str | None = None,
) -> DataFrame:
    """Compute DAU for the pending dates in a range and return the range's latest ledger entries.

    A date's status is "done", "no_files", "bad_lines" or "unreadable"; only "done" dates get a
    row in `table`. A failed date is retried once in total, after `retry_delay` seconds, without
    blocking other dates. `stop_after` ends the run early, leaving later dates for the next run.
    Errors unrelated to the log, such as an invalid user table, propagate and don't count as an
    attempt.

    Each attempt processes all pending dates in one Spark pass. Their partitions are overwritten
    before the ledger is updated, so an interruption between the two writes causes reprocessing
    but never duplicate rows.
    """
    first = parse_run_date(first_date)
    last = parse_run_date(last_date)
    end = min(last, parse_run_date(stop_after or last))
    dau = dau_table(spark, table).create_if_absent()
    ledger = Table(spark, ledger_table, LEDGER_SCHEMA).create_if_absent()

    def get_latest_entries() -> DataFrame:
        in_range = ledger.read().filter(col("dt").between(str(first), str(last)))
        return get_latest_per_key(in_range, ["dt"], ["attempts"])

    entries = {row.dt: row.asDict() for row in get_latest_entries().collect()}
    dates = [first + timedelta(offset) for offset in range((end - first).days + 1)]
    delay = 0.0
    while pending_dates := [day for day in dates if not _is_terminal(entries.get(day))]:
        sleep(delay)
        results = _process_dates(spark, root, pending_dates, users)
        for result in results:
            result["attempts"] = entries.get(result["dt"], {}).get("attempts", 0) + 1
            entries[result["dt"]] = result
        if succeeded := [result for result in results if result["status"] == DONE]:
            dau.replace_small_partitions(
                create_literal_df(spark, succeeded, DAU_SCHEMA)
            )
        ledger.append(create_literal_df(spark, results, LEDGER_SCHEMA))
        log.info("%d of %d run dates are done", len(succeeded), len(results))
        delay = retry_delay
    return get_latest_entries()


def _is_terminal(entry: dict | None) -> bool:
    return entry is not None and (
        entry["status"] == DONE or entry["attempts"] >= MAX_ATTEMPTS
    )


def _process_dates(
    spark: SparkSession, root: str, dates: Sequence[date], users: DataFrame
) -> list[dict]:
    logged_days = set(list_logged_days(spark, root, dates[0], dates[-1]))
    missing = [
        {"dt": day, "status": "no_files"} for day in dates if day not in logged_days
    ]
    return missing + _count(
        spark, root, [day for day in dates if day in logged_days], users
    )


def _count(
    spark: SparkSession, root: str, days: Sequence[date], users: DataFrame
) -> list[dict]:
    """Compute DAU for `days` in one pass, bisecting to isolate any day with a corrupt log file."""
    if not days:
        return []
    try:
        rows = collect_checked_counts(read_days(spark, root, days), days, users)
    except (PySparkException, Py4JJavaError) as error:
        if not _CORRUPT_LOG_ERROR.search(str(error)):
            raise
        if len(days) == 1:
            log.error("the log of %s could not be read: %s", days[0], error)
            return [{"dt": days[0], "status": "unreadable"}]
        middle = len(days) // 2
        return _count(spark, root, days[:middle], users) + _count(
            spark, root, days[middle:], users
        )
    return [
        (
            {"dt": row.dt, "status": "bad_lines"}
            if row.bad_lines
            else {**row.asDict(), "status": DONE}
        )
        for row in rows
    ]
