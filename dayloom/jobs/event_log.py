"""Load the JSON event log into the warehouse."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from dayloom.functions.dates import is_in_dates
from dayloom.schemas import BIGINT, DATE, EVENT_SCHEMA, STRING, concat_schemas, required
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import parse_events, parse_user_ids, read_log

_LOG_POSITION_SCHEMA = required(dt=DATE, file_name=STRING, line_no=BIGINT)
LOADED_EVENT_SCHEMA = concat_schemas(_LOG_POSITION_SCHEMA, EVENT_SCHEMA)
MALFORMED_LINE_SCHEMA = concat_schemas(_LOG_POSITION_SCHEMA, required(line=STRING))


def load_logged_days(
    spark: SparkSession,
    root: str,
    events_table: str,
    quarantine_table: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> Table:
    """Load logs for a date range (all days by default) into a typed table partitioned by day."""
    lines = read_log(spark, root, first_date, last_date)
    return load_event_log(lines, events_table, quarantine_table, regroup=False)


def load_event_log(
    lines: DataFrame, events_table: str, quarantine_table: str, regroup: bool = True
) -> Table:
    """Load numbered log lines into a typed table partitioned by day and return the table.

    Malformed lines are quarantined with their file name, line number and text. Each loaded day is
    overwritten in both tables, even if it no longer has any rows for one of them.
    """
    spark = lines.sparkSession
    events = Table(spark, events_table, LOADED_EVENT_SCHEMA, ("dt",)).create_if_absent()
    quarantine = Table(
        spark, quarantine_table, MALFORMED_LINE_SCHEMA, ("dt",)
    ).create_if_absent()
    event_days, malformed_days = route_log_lines(
        lines.select(MALFORMED_LINE_SCHEMA.names),
        events.replace_partitions,
        quarantine.replace_partitions,
        regroup,
    )
    events.empty_days(malformed_days - event_days)
    quarantine.empty_days(event_days - malformed_days)
    return events


def route_log_lines(
    lines: DataFrame,
    write_events: Callable[[DataFrame], None],
    write_malformed: Callable[[DataFrame], None],
    regroup: bool = True,
) -> tuple[set[date], set[date]]:
    """Route typed events and malformed lines to separate writers and return each writer's days.

    Days with malformed lines are detected while writing the events, and only those are reread, so
    the input is never cached. `regroup` rebalances events by day, splitting large partitions, to
    reduce the number of output files. It isn't needed for lines read directly from day folders.
    """
    observation = Observation()
    parsed = parse_events(lines).drop("line")
    observed = (parsed.hint("rebalance", "dt") if regroup else parsed).observe(
        observation,
        expr("collect_set(if(is_bad, NULL, dt))").cast("array<string>").alias("events"),
        expr("collect_set(if(is_bad, dt, NULL))").cast("array<string>").alias("bad"),
    )
    write_events(observed.filter("NOT is_bad").drop("is_bad"))
    event_days, malformed_days = (
        set(map(date.fromisoformat, observation.get[k])) for k in ("events", "bad")
    )
    if malformed_days:
        reparsed = parse_user_ids(lines.filter(is_in_dates("dt", malformed_days)))
        write_malformed(
            reparsed.filter("is_bad").select(lines.columns).hint("rebalance", "dt")
        )
    return event_days, malformed_days
