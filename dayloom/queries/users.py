"""Reports and jobs for the warehouse's event and user tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour, lit, pmod, xxhash64

from dayloom.jobs.compaction import compact_days, event_table
from dayloom.jobs.warehouse import (
    append_delivery,
    replace_clean_users,
    store_daily_sketches,
    store_sessions,
)
from dayloom.plans import active_users, estimates, sheet, users
from dayloom.plans.paid_model import predict_paid_flags
from dayloom.schemas import DATE, STRING, TIMESTAMP, USER_ID, required
from dayloom.sources.tables import read_table, stream_parquet, table_path
from dayloom.streaming.events import (
    count_by_event_day,
    define_event_day_table,
    list_active_users,
)
from dayloom.streaming.replay import replay_with_restart
from dayloom.streaming.runtime import StreamOptions
from dayloom.workspace import Workspace

COMPLETE_EVENT_SCHEMA = required(
    dt=DATE, user_pseudo_id=STRING, event_timestamp=TIMESTAMP, event_name=STRING
)


def daily_active_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's active users with their paid flag: the rows behind the daily counts."""
    return active_users.active_user_list(*_read_events_and_users(spark, data_dir))


def dau_by_user_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and user type, in long format."""
    return active_users.count_daily_users_by_type(
        *_read_events_and_users(spark, data_dir)
    )


def dau_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-row and per-user counting rules for each day."""
    return active_users.reconcile_rules(*_read_events_and_users(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active paid and free users over rolling 1-, 7- and 30-day windows for each day."""
    return active_users.rolling_counts(*_read_events_and_users(spark, data_dir))


def user_retention_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's paid and free users into cohorts by first-seen date."""
    return active_users.retention_by_type(*_read_events_and_users(spark, data_dir))


def paid_free_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid and free users' events per day and overall, using a custom aggregator."""
    events, app_users = _read_events_and_users(spark, data_dir)
    return active_users.combine_flagged_events(
        events, app_users, active_users.PAID_FREE_COUNTER
    )


def users_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that have at least one event."""
    events, app_users = _read_events_and_users(spark, data_dir)
    return users.users_with_events(app_users, events)


def unknown_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that appear in events but are missing from the user table."""
    return users.unknown_event_users(*_read_events_and_users(spark, data_dir))


def unknown_user_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown user IDs that match a known ID, ignoring case and surrounding spaces."""
    return users.near_matches(*_read_events_and_users(spark, data_dir))


def user_event_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup events and user rows by user ID, keeping IDs that appear on only one side."""
    return users.cogroup_events_and_users(*_read_events_and_users(spark, data_dir))


def user_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a user table deduplicated by ID, with a non-null paid flag."""
    app_users = read_table(spark, data_dir, "app_users")
    return replace_clean_users(app_users, Workspace(spark).table("clean_users")).read()


def required_columns_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches by column name, the second with its columns reversed; return the table."""
    table_name = Workspace(spark).table("complete_events")
    events = read_table(spark, data_dir, "work_events")
    in_first_batch = expr("dt < DATE '2024-02-01'")
    columns = COMPLETE_EVENT_SCHEMA.names
    append_delivery(
        events.filter(in_first_batch).select(columns), table_name, COMPLETE_EVENT_SCHEMA
    )
    return append_delivery(
        events.filter(~in_first_batch).select(columns[::-1]),
        table_name,
        COMPLETE_EVENT_SCHEMA,
    ).read()


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users, overall and by paid flag."""
    return estimates.estimate_daily_counts(*_read_events_and_users(spark, data_dir))


def active_user_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and merge them into weekly, monthly and overall estimates."""
    events = read_table(spark, data_dir, "work_events")
    sketch_table = store_daily_sketches(
        events, Workspace(spark).table("daily_sketches")
    )
    return estimates.estimate_periods(sketch_table.read())


def sheet_adhoc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a connected spreadsheet's pivot tables, so the sheet receives only aggregates."""
    return sheet.build_engagement_workbook(*_read_events_and_users(spark, data_dir))


def paid_flag_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active user; labelled IDs ending in 0 to 3 are held out for model evaluation."""
    is_holdout = col(USER_ID).rlike(r"[0-3]\z")
    return predict_paid_flags(*_read_events_and_users(spark, data_dir), is_holdout)


def stream_active_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user once per day, restarting the stream between morning and afternoon events."""
    table_name = Workspace(spark).table("active_users")
    events = read_table(spark, data_dir, "work_events").select(
        "dt", USER_ID, "event_timestamp"
    )
    is_morning = hour("event_timestamp") < 12
    replay_with_restart(
        events, is_morning, partial(list_active_users, table=table_name)
    )
    return spark.table(table_name)


def stream_dau_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by type and event date (Tokyo time) in a streaming query; return the table."""
    workspace = Workspace(spark)
    table = define_event_day_table(spark, workspace.table("users_by_event_day"))
    events = stream_parquet(spark, table_path(data_dir, "work_events"))
    app_users = read_table(spark, data_dir, "app_users")
    options = StreamOptions(workspace.path("checkpoint"))
    count_by_event_day(events, options, app_users, table.name).awaitTermination()
    return table.read()


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on gaps over 30 minutes; return the session table."""
    events, app_users = _read_events_and_users(spark, data_dir)
    return store_sessions(
        events, app_users, Workspace(spark).table("sessions"), 30
    ).read()


def event_table_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the events in three batches, compact each daily partition, and return the table."""
    table = event_table(spark, Workspace(spark).table("events")).create_if_absent()
    events = read_table(spark, data_dir, "work_events")
    for batch_id in range(3):
        table.append(
            events.filter(pmod(xxhash64("event_timestamp"), lit(3)) == batch_id)
        )
    compact_days(spark, table.name)
    return table.read()


def _read_events_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "work_events"), read_table(
        spark, data_dir, "app_users"
    )
