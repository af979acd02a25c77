"""Streaming jobs that ingest events into the warehouse and maintain active user counts.

`lines` is a stream of log lines, e.g. from `dayloom.sources.event_log.stream_log`. `events` is a
stream of typed events with a `dt` column. Rows are never dropped for arriving out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from dayloom.functions.dates import to_tokyo_date
from dayloom.jobs.dau import dau_table
from dayloom.jobs.event_log import route_log_lines
from dayloom.plans.active_users import (
    unpivot_by_user_type,
    count_user_days,
    compute_user_weights,
)
from dayloom.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    EVENT_SCHEMA,
    STRING,
    USER_ID,
    concat_schemas,
    required,
)
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import parse_user_ids
from dayloom.streaming.runtime import (
    BATCH_SCHEMA,
    StreamOptions,
    write_batch_idempotently,
    deduplicate_stream,
    start_append_stream,
    start_foreach_batch,
)
from dayloom.workspace import materialize

_SOURCE_FILE_SCHEMA = required(dt=DATE, file_name=STRING)
USERS_BY_EVENT_DAY_SCHEMA = required(event_day=DATE, is_paid_user=BOOLEAN, users=BIGINT)


def define_events_table(spark: SparkSession, name: str) -> Table:
    """Define the table where `ingest_events` writes parsed events."""
    return Table(
        spark,
        name,
        concat_schemas(_SOURCE_FILE_SCHEMA, EVENT_SCHEMA, BATCH_SCHEMA),
        ("dt", "batch"),
    )


def define_quarantine_table(spark: SparkSession, name: str) -> Table:
    """Define the table where `ingest_events` writes malformed lines."""
    return Table(
        spark,
        name,
        concat_schemas(_SOURCE_FILE_SCHEMA, required(line=STRING), BATCH_SCHEMA),
        ("batch",),
    )


def define_event_day_table(spark: SparkSession, name: str) -> Table:
    """Define the table that `count_by_event_day` maintains."""
    return Table(spark, name, USERS_BY_EVENT_DAY_SCHEMA, ("event_day",))


def ingest_events(
    lines: DataFrame, options: StreamOptions, events_table: str, quarantine_table: str
) -> StreamingQuery:
    """Ingest each line exactly once, parsing JSON objects as events and quarantining the rest."""
    events = define_events_table(lines.sparkSession, events_table).create_if_absent()
    quarantine = define_quarantine_table(
        lines.sparkSession, quarantine_table
    ).create_if_absent()

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        route_log_lines(
            batch_df,
            lambda parsed: write_batch_idempotently(events, parsed, batch_name),
            lambda malformed: write_batch_idempotently(
                quarantine, malformed, batch_name
            ),
        )

    return start_foreach_batch(
        lines.select(*_SOURCE_FILE_SCHEMA.names, "line"), write_batch, options
    )


def list_active_users(
    events: DataFrame, options: StreamOptions, table: str
) -> StreamingQuery:
    """Append each distinct pair of date and non-null user ID to a table when it is first seen."""
    return start_append_stream(
        deduplicate_stream(events.select("dt", USER_ID).dropna()), table, options
    )


def keep_dau_current(
    lines: DataFrame, options: StreamOptions, users: DataFrame, table: str = "dau"
) -> StreamingQuery:
    """Overwrite a day's DAU row whenever incoming lines contain new users for that day."""
    dau = dau_table(lines.sparkSession, table).create_if_absent()

    def write_batch(daily_counts: DataFrame, _: str) -> None:
        dau.replace_small_partitions(daily_counts)

    return start_foreach_batch(
        _compute_running_counts(parse_user_ids(lines), users),
        write_batch,
        options,
        "update",
    )


def count_by_event_day(
    events: DataFrame,
    options: StreamOptions,
    users: DataFrame,
    table: str,
    max_delay_days: int = 3,
) -> StreamingQuery:
    """Maintain user counts by user type and event date in Tokyo time.

    An event is counted if it was received 0 to `max_delay_days` days after that date. This is a
    per-row filter because a single device clock set far ahead would advance a watermark too far.
    """
    output = define_event_day_table(events.sparkSession, table).create_if_absent()
    event_day = to_tokyo_date(col("event_timestamp"))
    on_time_events = events.filter(datediff("dt", event_day).between(0, max_delay_days))

    def write_batch(daily_counts: DataFrame, _: str) -> None:
        output.replace_small_partitions(
            unpivot_by_user_type(daily_counts).withColumnRenamed("dt", "event_day")
        )

    counts = _compute_running_counts(on_time_events.withColumn("dt", event_day), users)
    return start_foreach_batch(counts, write_batch, options, "update")


def _compute_running_counts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate daily totals in streaming state, so that batch writes are idempotent.

    User weights are computed once, from a snapshot of the user table when the stream starts.
    """
    user_days = deduplicate_stream(events.select("dt", USER_ID))
    return count_user_days(user_days, materialize(compute_user_weights(users)))
