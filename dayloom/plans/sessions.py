"""Sessionization of user events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, pmod

from dayloom.functions.dates import to_micros
from dayloom.plans.users import paid_flags
from dayloom.schemas import USER_ID


def sessionize_events(events: DataFrame, users: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per user session with its paid flag, start and end times, and event count.

    A session ends after inactivity longer than `gap`. Events with a null user ID or timestamp are
    dropped, and the flag is null for IDs missing from `users`. To limit skew in the window, events
    are pre-aggregated into gap-sized time buckets, which cannot contain a session boundary.
    """
    gap_micros = gap // timedelta(microseconds=1)
    event_time = col("event_timestamp")
    bucket = to_micros(event_time) - pmod(to_micros(event_time), lit(gap_micros + 1))
    buckets = (
        events.dropna(subset=[USER_ID, "event_timestamp"])
        .groupBy(USER_ID, bucket)
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            count("*").alias("events"),
        )
    )
    user_window = Window.partitionBy(USER_ID).orderBy("first")
    idle_micros = to_micros(col("first")) - to_micros(lag("last").over(user_window))
    session_no = count_if(col("pause") > gap_micros).over(user_window) + 1
    sessions = (
        buckets.withColumn("pause", idle_micros)
        .withColumn("session_no", session_no)
        .groupBy(USER_ID, "session_no")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("events").alias("events"),
        )
    )
    enriched = sessions.join(paid_flags(users), USER_ID, "left")
    return enriched.select(
        USER_ID, "session_no", "is_paid_user", "started_at", "ended_at", "events"
    )
