"""Jobs that read from and write to warehouse tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when
from pyspark.sql.types import ArrayType, StructType

from dayloom.errors import JobError
from dayloom.functions.names import identifier
from dayloom.plans.estimates import daily_sketches
from dayloom.plans.sessions import sessionize_events
from dayloom.plans.users import clean_users
from dayloom.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    STRING,
    concat_schemas,
    required,
)
from dayloom.sinks.tables import Table

CLEAN_USER_SCHEMA = required(
    user_pseudo_id=STRING, is_paid_user=BOOLEAN, source_rows=BIGINT, conflicting=BOOLEAN
)
DAILY_SKETCH_SCHEMA = required(dt=DATE, sketch=BINARY)


def append_delivery(delivery: DataFrame, table: str, schema: StructType) -> Table:
    """Append a delivery by column name, creating the table if needed, and return the table.

    Raises `SchemaMismatch` if columns are missing, extra or of the wrong type. Rows with nulls in
    required columns are written to `<table>_quarantine`, where `null_columns` lists those columns.
    """
    spark = delivery.sparkSession
    target = Table(spark, table, schema)
    target.check(delivery)
    quarantine_schema = concat_schemas(
        schema.toNullable(), required(null_columns=ArrayType(STRING))
    )
    quarantine = Table(spark, f"{table}_quarantine", quarantine_schema)

    # Two filtered scans, pruned by Parquet null counts, are cheaper than caching the delivery.
    required_columns = [field.name for field in schema if not field.nullable]
    is_incomplete = expr(
        " OR ".join(
            ["false", *(f"{identifier(name)} IS NULL" for name in required_columns)]
        )
    )
    null_names = array(
        *(when(col(identifier(name)).isNull(), name) for name in required_columns)
    )
    null_columns = array_compact(null_names).cast("array<string>")
    quarantine.create_if_absent().append(
        delivery.filter(is_incomplete).withColumn("null_columns", null_columns)
    )
    target.create_if_absent().append(delivery.filter(~is_incomplete))
    return target


def replace_clean_users(users: DataFrame, table: str) -> Table:
    """Overwrite a table with one row per user id and a non-null paid flag, and return it."""
    target = Table(users.sparkSession, table, CLEAN_USER_SCHEMA)
    target.replace(clean_users(users))
    return target


def store_daily_sketches(events: DataFrame, table: str) -> Table:
    """Write a bounded-size user sketch per day in `events`, overwriting only those partitions."""
    target = Table(
        events.sparkSession, table, DAILY_SKETCH_SCHEMA, ("dt",)
    ).create_if_absent()
    target.replace_small_partitions(daily_sketches(events))
    return target


def store_sessions(
    events: DataFrame, users: DataFrame, table: str, gap_minutes: float = 30
) -> Table:
    """Overwrite a table with each user's play sessions, split on inactivity over `gap_minutes`."""
    if gap_minutes < 0:
        raise JobError("the gap cannot be negative")
    sessions = sessionize_events(events, users, timedelta(minutes=gap_minutes))
    target = Table(events.sparkSession, table, sessions.schema)
    target.replace(sessions)
    return target
