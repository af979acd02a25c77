"""Jobs that populate the daily active user (DAU) tables from the raw event log.

The archived log is first restored as gzip files under a storage root, where the jobs read it.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayloom.errors import MalformedLines, NoInputFiles
from dayloom.functions.dates import format_folder_name, parse_run_date
from dayloom.jobs import dau
from dayloom.jobs.dau_range import count_range
from dayloom.jobs.dau_restatement import publish_on_time, restate_late_days
from dayloom.schemas import DAU_BY_USER_TYPE_SCHEMA
from dayloom.sinks.event_log import restore_event_log
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import (
    filter_archived_log_lines,
    read_archive,
    stream_archive,
)
from dayloom.sources.tables import read_table, table_path
from dayloom.streaming.events import keep_dau_current
from dayloom.streaming.runtime import StreamOptions
from dayloom.workspace import Workspace

log = logging.getLogger(__name__)


def dau_daily_job(
    spark: SparkSession, data_dir: str, run_date: str = "20240316"
) -> DataFrame:
    """Count one day's paid and free users and return the resulting DAU table."""
    root, users, workspace = _prepare_run(spark, data_dir, run_date)
    table = dau.dau_table(spark, workspace.table("dau")).create_if_absent()
    with _log_and_skip_failed_day():
        dau.count_day(spark, root, run_date, users, table.name)
    return table.read()


def dau_staged_job(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-15"
) -> DataFrame:
    """Compute one day's DAU via a staging table; a malformed line leaves the DAU table empty."""
    root, users, workspace = _prepare_run(spark, data_dir, run_date)
    table = dau.dau_table(spark, workspace.table("dau")).create_if_absent()
    with _log_and_skip_failed_day():
        dau.count_day_staged(spark, root, run_date, users, table.name, retry_delay=0)
    return table.read()


def dau_null_as_free_job(
    spark: SparkSession, data_dir: str, run_date: str = "20240315"
) -> DataFrame:
    """Compute one day's DAU in strict mode with one paid flag per user, treating null as free."""
    root, users, workspace = _prepare_run(spark, data_dir, run_date)
    table = dau.dau_table(spark, workspace.table("dau"))
    with _log_and_skip_failed_day():
        dau.count_day_per_user(spark, root, run_date, users, table.name)
    return table.create_if_absent().read()


def dau_by_user_type_job(
    spark: SparkSession, data_dir: str, run_date: str = "2024-03-16"
) -> DataFrame:
    """Overwrite the output table with one day's DAU by user type and return it."""
    root, users, workspace = _prepare_run(spark, data_dir, run_date)
    table = Table(spark, workspace.table("dau_by_user_type"), DAU_BY_USER_TYPE_SCHEMA)
    with _log_and_skip_failed_day():
        dau.count_day_by_user_type(spark, root, run_date, users, table.name)
    return table.create_if_absent().read()


def dau_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every logged day twice to show idempotency: the table keeps one row per day."""
    root, users, workspace = _prepare_run(spark, data_dir)
    table = dau.dau_table(spark, workspace.table("dau"))
    for _ in range(2):
        dau.backfill(spark, root, users, table.name)
    return table.read()


def dau_schedule_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run March 2024 in strict mode, stopping after the 10th and resuming; return the ledger."""
    root, users, workspace = _prepare_run(spark, data_dir)
    range_args = (
        root,
        "2024-03-01",
        "2024-03-31",
        users,
        workspace.table("dau"),
        workspace.table("dau_ledger"),
    )
    count_range(spark, *range_args, retry_delay=0, stop_after="2024-03-10")
    return count_range(spark, *range_args, retry_delay=0)


def dau_late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-time counts, restate days with late-arriving files, and return the changes."""
    table = Workspace(spark).table("dau")
    lines = filter_archived_log_lines(
        read_archive(spark, table_path(data_dir, "event_lines"))
    )
    users = read_table(spark, data_dir, "app_users")
    publish_on_time(lines, users, table)
    return restate_late_days(lines, users, table)


def stream_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the DAU table from the event log stream and return its final state."""
    workspace = Workspace(spark)
    table = dau.dau_table(spark, workspace.table("dau"))
    lines = filter_archived_log_lines(
        stream_archive(spark, table_path(data_dir, "event_lines"))
    )
    users = read_table(spark, data_dir, "app_users")
    options = StreamOptions(workspace.path("checkpoint"))
    keep_dau_current(lines, options, users, table.name).awaitTermination()
    return table.read()


def _prepare_run(
    spark: SparkSession, data_dir: str, run_date: str | None = None
) -> tuple[str, DataFrame, Workspace]:
    """Restore the log (only `run_date` if given); return the storage root, users and workspace."""
    workspace = Workspace(spark)
    archive = read_table(spark, data_dir, "event_lines")
    if run_date:
        archive = archive.filter(
            col("folder") == format_folder_name(parse_run_date(run_date))
        )
    restore_event_log(archive, workspace.path("storage"))
    return (
        workspace.path("storage"),
        read_table(spark, data_dir, "app_users"),
        workspace,
    )


@contextmanager
def _log_and_skip_failed_day() -> Iterator[None]:
    try:
        yield
    except (NoInputFiles, MalformedLines) as exc:
        log.error("the day was not counted: %s", exc)
