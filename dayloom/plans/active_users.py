"""Exact counts of active paid and free users.

`events` is any DataFrame with `dt` and a user id. Every plan first reduces it to one row per
day and id, using partial aggregation before the shuffle. After that, even the most active id
has at most one row per calendar day.
"""

from collections.abc import Sequence
from enum import Enum

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    when,
)

from dayloom.operators.combine import Combiner, combine
from dayloom.operators.groups import count_duplicates, repeat_rows
from dayloom.plans.users import (
    all_rows_paid,
    count_events_per_user_day,
    paid_flags,
    count_user_rows,
)
from dayloom.schemas import BIGINT, USER_ID, optional


class CountingRule(Enum):
    """How to count an active id. Ids missing from the user table are never counted.

    PER_ROW: each of the id's user rows counts under its own flag; null flags are ignored.
    PER_USER: the id counts once, as paid if all its rows are flagged paid and otherwise as free.
    """

    PER_ROW = "per-row"
    PER_USER = "per-user"


def get_distinct_user_days(events: DataFrame) -> DataFrame:
    """Return distinct (day, id) pairs, keeping null ids so that their days still appear."""
    return events.select("dt", USER_ID).distinct()


def compute_user_weights(
    users: DataFrame, rule: CountingRule = CountingRule.PER_ROW
) -> DataFrame:
    """Return each id's contribution to `paid_users` and `free_to_play_users` when active."""
    if rule is CountingRule.PER_ROW:
        paid = col("paid_rows")
        free = col("free_rows")
    else:
        paid = all_rows_paid().cast("bigint")
        free = (~all_rows_paid()).cast("bigint")
    return count_user_rows(users).select(
        USER_ID, paid.alias("paid_users"), free.alias("free_to_play_users")
    )


def sum_user_weights() -> list[Column]:
    """Return aggregates that sum the `compute_user_weights` columns, or 0 if no user matched."""
    return [
        expr("coalesce(sum(paid_users), 0) AS paid_users"),
        expr("coalesce(sum(free_to_play_users), 0) AS free_to_play_users"),
    ]


def count_user_days(user_days: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the weights from `compute_user_weights` per day; `user_days` must be deduplicated."""
    return (
        user_days.join(weights, USER_ID, "left").groupBy("dt").agg(*sum_user_weights())
    )


def count_daily_users(
    events: DataFrame, users: DataFrame, rule: CountingRule = CountingRule.PER_ROW
) -> DataFrame:
    """Return dt, paid_users and free_to_play_users for every day that has an event."""
    return count_user_days(
        get_distinct_user_days(events), compute_user_weights(users, rule)
    )


def count_daily_users_with_errors(
    parsed_lines: DataFrame, users: DataFrame, rule: CountingRule = CountingRule.PER_ROW
) -> DataFrame:
    """Compute `count_daily_users` plus daily `bad_lines` and an example `bad_file` in one pass."""
    grouped = parsed_lines.groupBy(
        "dt", USER_ID, expr("if(is_bad, file_name, NULL) AS bad_file")
    )
    weighted = grouped.count().join(compute_user_weights(users, rule), USER_ID, "left")
    per_file = weighted.groupBy("dt", "bad_file").agg(
        *sum_user_weights(), expr("sum(count) lines")
    )
    return per_file.groupBy("dt").agg(
        *sum_user_weights(),
        expr("sum(if(bad_file IS NULL, 0, lines)) AS bad_lines"),
        expr("min(bad_file) AS bad_file"),
    )


def unpivot_by_user_type(counts: DataFrame) -> DataFrame:
    """Unpivot daily counts into dt, is_paid_user and users, omitting zero counts."""
    stack_expr = (
        "stack(2, true, paid_users, false, free_to_play_users) AS (is_paid_user, users)"
    )
    return counts.selectExpr("dt", stack_expr).filter("users > 0")


def count_daily_users_by_type(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the daily counts in long format, with dt as a YYYY-MM-DD string."""
    return unpivot_by_user_type(count_daily_users(events, users)).withColumn(
        "dt", col("dt").cast("string")
    )


def active_user_list(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user rows of each day's active ids, which make up the per-row counts."""
    user_counts = count_duplicates(users.select(USER_ID, "is_paid_user"), "copies")
    active = repeat_rows(
        get_distinct_user_days(events).join(user_counts, USER_ID), "copies"
    )
    return active.select("dt", USER_ID, "is_paid_user")


def reconcile_rules(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compare both counting rules per day, and count the ids that can cause discrepancies."""
    active = get_distinct_user_days(events).join(
        count_user_rows(users), USER_ID, "left"
    )
    return active.groupBy("dt").agg(
        count(USER_ID).alias("active_ids"),
        (count(USER_ID) - count("user_rows")).alias("unknown_ids"),
        expr("coalesce(sum(paid_rows), 0) AS row_paid"),
        expr("coalesce(sum(free_rows), 0) AS row_free"),
        count_if(all_rows_paid()).alias("user_paid"),
        count_if(~all_rows_paid()).alias("user_free"),
        expr("count_if(user_rows > 1) AS repeated_ids"),
        expr("count_if(paid_rows + free_rows < user_rows) AS null_flag_ids"),
    )


def rolling_counts(
    events: DataFrame, users: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count active users over the trailing `window_days` ending on each day with events.

    A visit counts until it leaves the window or the user's next visit supersedes it. Visits are
    therefore aggregated by day and gap to the next visit, and only those few aggregates are
    exploded over the following days. This avoids duplicating each user for every day of a window.
    """
    next_visit = lead("dt").over(Window.partitionBy(USER_ID).orderBy("dt"))
    gap = least(datediff(next_visit, "dt"), lit(max(windows)))
    visits = (
        get_distinct_user_days(events)
        .withColumn("gap", gap)
        .join(compute_user_weights(users), USER_ID, "left")
    )
    exploded = (
        visits.groupBy("dt", "gap")
        .agg(*sum_user_weights())
        .withColumn("window_days", explode(lit(sorted(set(windows)))))
        .withColumn(
            "days_on", expr("explode(sequence(0, least(gap, window_days) - 1))")
        )
    )
    totals = exploded.groupBy(date_add("dt", "days_on").alias("dt"), "window_days").agg(
        *sum_user_weights(), expr("min(days_on) = 0 AS has_events")
    )
    return totals.filter("has_events").drop("has_events")


def retention_by_type(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count daily active users by cohort, defined by user type and first-seen date.

    Every member is active on a cohort's first day, so its size is its maximum daily count.
    """
    first_dt = F.min("dt").over(Window.partitionBy(USER_ID))
    visits = (
        get_distinct_user_days(events)
        .join(paid_flags(users), USER_ID)
        .withColumn("first_dt", first_dt)
    )
    cohort_keys = ["first_dt", "is_paid_user"]
    cohort_counts = visits.groupBy(*cohort_keys, "dt").agg(
        count("*").alias("active_users")
    )
    return cohort_counts.select(
        *cohort_keys,
        "dt",
        datediff("dt", "first_dt").alias("days_since"),
        "active_users",
        F.max("active_users")
        .over(Window.partitionBy(*cohort_keys))
        .alias("cohort_users"),
    )


def _add_flagged_events(pair: tuple[int, int], rows: pa.Table) -> tuple[int, int]:
    paid = pc.sum(rows["events"].filter(rows["is_paid_user"]), min_count=0).as_py()
    return pair[0] + paid, pair[1] + pc.sum(rows["events"], min_count=0).as_py() - paid


PAID_FREE_COUNTER = Combiner(
    start=lambda: (0, 0),
    add=_add_flagged_events,
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=tuple,
    result=optional(paid_events=BIGINT, free_events=BIGINT),
)


def combine_flagged_events(
    events: DataFrame, users: DataFrame, combiner: Combiner
) -> DataFrame:
    """Run a combiner over the events of ids found in `users`; `scope` is the day or "all".

    The combiner receives one row per day and user, with `is_paid_user` and an `events` count.
    """
    flagged = (
        count_events_per_user_day(events).join(paid_flags(users), USER_ID).drop(USER_ID)
    )
    scope = when(col("is_total"), "all").otherwise(col("dt").cast("string"))
    return combine(flagged, combiner, ["dt"]).select(
        scope.alias("scope"), *combiner.result.names
    )
