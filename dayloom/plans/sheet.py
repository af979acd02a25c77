"""Pivot tables for a spreadsheet connected to the warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, trunc

from dayloom.operators.pivot import Pivot, materialize_summary, compute_pivot_cells
from dayloom.operators.reuse import cached
from dayloom.plans.users import paid_flags
from dayloom.schemas import USER_ID

_ENGAGEMENT_METRICS = {
    "events": "sum(events)",
    "users": f"count(DISTINCT {USER_ID})",
    "events_per_user": f"sum(events) / count(DISTINCT {USER_ID})",
}

ENGAGEMENT_PIVOTS = {
    "week by user type": Pivot("week", "user_type", _ENGAGEMENT_METRICS),
    "event by user type": Pivot("event_name", "user_type", _ENGAGEMENT_METRICS),
    "paid users' week by platform": Pivot(
        "week", "platform", _ENGAGEMENT_METRICS, "user_type = 'paid'"
    ),
}


def aggregate_user_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count `events` by user ID, week, platform, event name and `user_type` as pivot input.

    The type is "paid" or "free" according to `paid_flags`, or "unlisted" for IDs missing from
    `users`. Events with a null user ID are dropped because they cannot be attributed to a user.
    """
    week = trunc("dt", "week").alias("week")
    counts = (
        events.filter(col(USER_ID).isNotNull())
        .groupBy(USER_ID, week, col("device.platform").alias("platform"), "event_name")
        .agg(count("*").alias("events"))
    )
    user_type_sql = "CASE is_paid_user WHEN true THEN 'paid' WHEN false THEN 'free' ELSE 'unlisted' END"
    enriched = counts.join(paid_flags(users), USER_ID, "left").withColumn(
        "user_type", expr(user_type_sql)
    )
    return enriched.drop("is_paid_user")


def build_engagement_workbook(
    events: DataFrame, users: DataFrame, pivots: Mapping[str, Pivot] = ENGAGEMENT_PIVOTS
) -> DataFrame:
    """Compute each pivot's cells from `aggregate_user_activity`, scanning the events once.

    The `sheet` column holds the pivot name. Raises `SummaryTooLarge` if the result is too large
    for a sheet.
    """
    with cached(aggregate_user_activity(events, users)) as activity:
        sheets = [
            compute_pivot_cells(activity, pivot).select(lit(name).alias("sheet"), "*")
            for name, pivot in pivots.items()
        ]
        return materialize_summary(reduce(lambda a, b: a.unionByName(b, True), sheets))
