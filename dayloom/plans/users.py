"""User table deduplication and reconciliation with events.

User IDs are matched exactly. The user table may contain duplicate IDs with conflicting or null
flags, and either table may be skewed by ID, so both are aggregated before joining.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, translate, trim, when

from dayloom.operators.groups import cogroup, count_duplicates, repeat_rows
from dayloom.schemas import USER_ID


def count_user_rows(users: DataFrame) -> DataFrame:
    """Count total `user_rows`, `paid_rows` and `free_rows` per user ID, including the null ID."""
    return users.groupBy(USER_ID).agg(
        expr("count(*) AS user_rows"),
        expr("count_if(is_paid_user) AS paid_rows"),
        expr("count_if(NOT is_paid_user) AS free_rows"),
    )


def all_rows_paid() -> Column:
    """Return whether all of a user's rows are flagged as paid, based on `count_user_rows`."""
    return expr("paid_rows = user_rows")


def clean_users(users: DataFrame) -> DataFrame:
    """Deduplicate users by ID, marking a user as paid only if all their rows are flagged as paid.

    `conflicting` is true if the flag differs across the ID's `source_rows`, treating null as a
    distinct value.
    """
    flags_consistent = expr(
        "user_rows IN (paid_rows, free_rows) OR paid_rows + free_rows = 0"
    )
    return count_user_rows(users.filter(col(USER_ID).isNotNull())).select(
        USER_ID,
        all_rows_paid().alias("is_paid_user"),
        col("user_rows").alias("source_rows"),
        (~flags_consistent).alias("conflicting"),
    )


def paid_flags(users: DataFrame) -> DataFrame:
    """Return each user ID with its paid flag as resolved by `clean_users`."""
    return clean_users(users).select(USER_ID, "is_paid_user")


def get_distinct_event_users(events: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs in the events."""
    return events.select(USER_ID).dropna().distinct()


def count_events_per_user_day(events: DataFrame) -> DataFrame:
    """Count `events` per day and user ID, including null keys."""
    return events.groupBy("dt", USER_ID).agg(count("*").alias("events"))


def users_with_events(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return user rows whose ID has at least one event, preserving duplicates."""
    active_users = count_duplicates(users, "copies").join(
        get_distinct_event_users(events), USER_ID, "left_semi"
    )
    return repeat_rows(active_users, "copies").select(users.columns)


def unknown_event_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize activity for IDs missing from the user table, which daily counts exclude."""
    user_days = count_events_per_user_day(events.filter(col(USER_ID).isNotNull()))
    activity = user_days.groupBy(USER_ID).agg(
        F.sum("events").alias("events"),
        count("*").alias("active_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return activity.join(users.select(USER_ID).distinct(), USER_ID, "left_anti")


def near_matches(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the `unknown_event_users` that match a known ID after trimming and normalizing case.

    These are known users excluded from the counts by a client bug. `candidates` is the number of
    matching IDs in the user table, and `listed_id` holds the match if it is unique.
    """
    normalized_id = translate(trim(USER_ID), ascii_lowercase, ascii_uppercase).alias(
        "spelling"
    )
    candidate_count = count("*")
    known_users = (
        users.select(USER_ID)
        .distinct()
        .groupBy(normalized_id)
        .agg(
            candidate_count.alias("candidates"),
            when(candidate_count == 1, F.min(USER_ID)).alias("listed_id"),
        )
    )
    unknown_users = unknown_event_users(events, users).select("*", normalized_id)
    return unknown_users.join(known_users, "spelling").drop("spelling")


def cogroup_events_and_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Cogroup events and user rows by ID, covering every ID in either table, including null.

    A side with no rows has a zero count and an empty array. Flags are ordered null, false, true.
    """
    cogrouped = cogroup(
        USER_ID, day=count_events_per_user_day(events), listed=count_user_rows(users)
    ).agg(
        expr("coalesce(sum(day.events), 0) AS events"),
        expr("coalesce(sum(listed.user_rows), 0) AS user_rows"),
        expr("coalesce(sum(listed.paid_rows), 0) AS paid_rows"),
        expr("coalesce(sum(listed.free_rows), 0) AS free_rows"),
        expr("sort_array(collect_list(day.dt)) AS active_days"),
    )
    flags = concat(
        expr("array_repeat(boolean(NULL), int(user_rows - paid_rows - free_rows))"),
        expr("array_repeat(false, int(free_rows))"),
        expr("array_repeat(true, int(paid_rows))"),
    )
    return cogrouped.select(
        USER_ID, "events", "user_rows", "active_days", flags.alias("paid_flags")
    )
