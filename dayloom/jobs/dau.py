"""Compute daily active users (DAU), paid and free, from the event log and write them to a table.

Run dates are YYYYMMDD or YYYY-MM-DD. Single-day jobs raise `InvalidRunDate` or `NoInputFiles`
before writing anything. Lenient jobs skip lines that aren't JSON objects; strict jobs raise
`MalformedLines` and write nothing.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from time import sleep

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from dayloom.errors import MalformedLines
from dayloom.functions.dates import date_literal, format_folder_name, parse_run_date
from dayloom.plans.active_users import (
    CountingRule,
    count_daily_users_with_errors,
    count_daily_users,
    count_daily_users_by_type,
)
from dayloom.schemas import (
    DATE,
    DAU_SCHEMA,
    DAU_BY_USER_TYPE_SCHEMA,
    EVENT_SCHEMA,
    required,
)
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import (
    list_logged_days,
    parse_events,
    parse_user_ids,
    read_day,
    read_days,
)
from dayloom.sources.tables import create_literal_df

RETRY_DELAY_SECONDS = 300.0

log = logging.getLogger(__name__)


def dau_table(spark: SparkSession, name: str, table_format: str = "parquet") -> Table:
    """Return the DAU table definition, partitioned by day so one day can be overwritten."""
    return Table(spark, name, DAU_SCHEMA, ("dt",), table_format)


def count_day(
    spark: SparkSession,
    root: str,
    run_date: str,
    users: DataFrame,
    table: str = "dau",
    table_format: str = "parquet",
) -> None:
    """Append one day's DAU, counted per user row in lenient mode. Reruns append another row.

    `table_format` only applies when creating the table; every job keeps an existing table's format.
    """
    day = parse_run_date(run_date)
    counts = count_daily_users(
        _extract_user_ids(read_day(spark, root, day), [day]), users
    )
    dau_table(spark, table, table_format).create_if_absent().append(counts)


def count_day_per_user(
    spark: SparkSession, root: str, run_date: str, users: DataFrame, table: str = "dau"
) -> None:
    """Append one day's distinct user counts in strict mode, treating an unknown flag as free."""
    day = parse_run_date(run_date)
    (counts,) = collect_checked_counts(
        read_day(spark, root, day), [day], users, CountingRule.PER_USER
    )
    _raise_on_malformed_lines(day, counts.bad_lines, counts.bad_file)
    dau_table(spark, table).create_if_absent().append(
        create_literal_df(spark, [counts.asDict()], DAU_SCHEMA)
    )


def count_day_by_user_type(
    spark: SparkSession,
    root: str,
    run_date: str,
    users: DataFrame,
    table: str = "dau_by_user_type",
) -> None:
    """Compute one day's DAU by user type in lenient mode and overwrite the table."""
    lines = read_day(spark, root, parse_run_date(run_date))
    counts = count_daily_users_by_type(parse_user_ids(lines), users)
    Table(spark, table, DAU_BY_USER_TYPE_SCHEMA).replace(counts)


def count_day_staged(
    spark: SparkSession,
    root: str,
    run_date: str,
    users: DataFrame,
    table: str = "dau",
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Compute one day's DAU in strict mode via a staging table, which is dropped afterwards.

    A failed stage is retried once after `retry_delay` seconds. If the retry fails, the remaining
    stages don't run.
    """
    job = StagedDailyCount(spark, root, run_date, users, table)
    for stage in (job.load, job.insert, job.drop_staging):
        _retry_once(stage, retry_delay)


class StagedDailyCount:
    """A strict single-day DAU job with three stages: `load`, `insert` and `drop_staging`.

    A scheduler may run them as separate tasks. Each stage is idempotent: `load` overwrites any
    data staged by an interrupted run, and `insert` overwrites the day's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_date: str,
        users: DataFrame,
        table: str = "dau",
    ):
        self.spark = spark
        self.root = root
        self.users = users
        self.day = parse_run_date(run_date)
        self.dau = dau_table(spark, table)
        self.staging = Table(
            spark, f"{table}_staging_{format_folder_name(self.day)}", EVENT_SCHEMA
        )

    def load(self) -> None:
        """Stage the day's events. If any line is malformed, drop the staging table and raise."""
        observation = Observation()
        events = parse_events(read_day(self.spark, self.root, self.day)).observe(
            observation,
            expr("count_if(is_bad)").alias("bad_lines"),
            expr("min(if(is_bad, file_name, NULL))").alias("bad_file"),
        )
        self.staging.create_if_absent().replace_rows(events.select(EVENT_SCHEMA.names))
        if observation.get["bad_lines"]:
            self.drop_staging()
        _raise_on_malformed_lines(self.day, **observation.get)

    def insert(self) -> None:
        """Compute DAU from the staged events and overwrite the day's partition."""
        staged = self.staging.read().withColumn("dt", date_literal(self.day))
        counts = count_daily_users(
            _add_day_placeholders(staged, [self.day]), self.users
        )
        self.dau.create_if_absent().replace_partitions(counts)

    def drop_staging(self) -> None:
        """Drop the staging table created by `load`."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.staging.name}")


def backfill(
    spark: SparkSession,
    root: str,
    users: DataFrame,
    table: str = "dau",
    first_date: str | None = None,
    last_date: str | None = None,
) -> list[date]:
    """Backfill DAU for all logged days in a range in one lenient pass and return those days.

    Only their partitions are overwritten, so the job is idempotent.
    """
    days = list_logged_days(spark, root, first_date, last_date)
    dau = dau_table(spark, table).create_if_absent()
    if days:
        events = _extract_user_ids(read_days(spark, root, days), days)
        dau.replace_small_partitions(count_daily_users(events, users))
    return days


def collect_checked_counts(
    lines: DataFrame,
    days: Sequence[date],
    users: DataFrame,
    rule: CountingRule = CountingRule.PER_ROW,
) -> list[Row]:
    """Collect one `count_daily_users_with_errors` row per day for strict jobs to validate."""
    return count_daily_users_with_errors(
        _extract_user_ids(lines, days), users, rule
    ).collect()


def _extract_user_ids(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    return _add_day_placeholders(parse_user_ids(lines), days)


def _add_day_placeholders(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add a row with a null user ID per day, so days with only empty files get zero counts."""
    placeholders = create_literal_df(
        events.sparkSession, ({"dt": day} for day in days), required(dt=DATE)
    )
    return events.unionByName(placeholders, allowMissingColumns=True)


def _raise_on_malformed_lines(day: date, bad_lines: int, bad_file: str | None) -> None:
    if bad_lines:
        raise MalformedLines(
            f"{bad_lines} lines of {day} are no JSON objects, some in {bad_file}"
        )


def _retry_once(stage: Callable[[], None], delay: float) -> None:
    try:
        stage()
    except Exception as error:
        log.warning(
            "stage %s failed, trying again in %s s: %s", stage.__name__, delay, error
        )
        sleep(delay)
        stage()
