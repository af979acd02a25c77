"""Queries that load, export and validate the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from dayloom.jobs.event_log import load_event_log
from dayloom.operators.columns import select_first_columns
from dayloom.operators.row_index import with_row_index
from dayloom.plans import log_checks
from dayloom.plans.users import get_distinct_event_users
from dayloom.schemas import USER_ID
from dayloom.sinks.event_log import write_event_log
from dayloom.sources.event_log import (
    filter_archived_log_lines,
    parse_user_ids,
    read_archive,
    read_exported_events,
)
from dayloom.sources.tables import read_table, table_path
from dayloom.streaming.events import (
    ingest_events,
    define_events_table,
    define_quarantine_table,
)
from dayloom.streaming.replay import replay_with_restart
from dayloom.workspace import Workspace


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full log into a typed table partitioned by day, quarantining malformed lines."""
    workspace = Workspace(spark)
    lines = _read_log_lines(spark, data_dir)
    return load_event_log(
        lines, workspace.table("events"), workspace.table("malformed_lines")
    ).read()


def event_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export warehouse events to daily folders of gzipped JSON Lines and read them back."""
    root = Workspace(spark).path("storage")
    write_event_log(read_table(spark, data_dir, "work_events"), root)
    return read_exported_events(spark, root)


def run_date_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map log folders to run dates and paths, reporting data that no daily run will read."""
    return log_checks.describe_folders(read_table(spark, data_dir, "event_lines"))


def event_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and lines that would make a strict load fail."""
    return log_checks.validate_files(
        read_archive(spark, table_path(data_dir, "event_lines"))
    )


def event_log_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's JSON keys, flagging those missing from the declared schema."""
    return log_checks.profile_json_keys(_read_log_lines(spark, data_dir))


def event_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery delays to help choose the allowed lateness for counts by event date."""
    return log_checks.summarize_delivery_delays(
        read_table(spark, data_dir, "work_events")
    )


def event_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are missing from the warehouse or have unusually high or low event counts."""
    return log_checks.day_completeness(read_table(spark, data_dir, "work_events"))


def distinct_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct user IDs from the log, the first step of any user count."""
    return get_distinct_event_users(parse_user_ids(_read_log_lines(spark, data_dir)))


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive's first three columns and add a contiguous row index ordered by them."""
    line_keys = select_first_columns(read_table(spark, data_dir, "event_lines"), 3)
    return with_row_index(line_keys, line_keys.columns)


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log stream across a restart and count loaded and quarantined rows per file."""
    workspace = Workspace(spark)
    events = define_events_table(spark, workspace.table("events"))
    quarantine = define_quarantine_table(spark, workspace.table("malformed_lines"))
    replay_with_restart(
        _read_log_lines(spark, data_dir),
        expr("arrived_at < TIMESTAMP_NTZ '2024-03-16 00:00:00'"),
        partial(
            ingest_events, events_table=events.name, quarantine_table=quarantine.name
        ),
    )
    ingested = events.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return ingested.groupBy("dt", "file_name").agg(
        count_if(col("line").isNull()).alias("events"),
        count("line").alias("quarantined"),
        count_distinct(USER_ID).alias("user_ids"),
    )


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_archived_log_lines(
        read_archive(spark, table_path(data_dir, "event_lines"))
    )
