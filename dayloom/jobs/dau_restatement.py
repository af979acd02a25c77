"""Publish DAU as of the nightly deadline and restate it for late-arriving data.

`lines` holds log lines read from files or from an archive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, when

from dayloom.functions.dates import is_in_dates
from dayloom.jobs.dau import dau_table
from dayloom.plans.active_users import (
    count_daily_users,
    sum_user_weights,
    compute_user_weights,
)
from dayloom.schemas import DAU_SCHEMA, USER_ID
from dayloom.sources.event_log import parse_user_ids
from dayloom.workspace import materialize

# The nightly run starts at 02:00 Tokyo time, which is 17:00 UTC on the day being processed.
DEADLINE_HOUR_UTC = 17


def is_late() -> Column:
    """Return whether a log line arrived strictly after its day's nightly run started."""
    return expr(
        f"arrived_at > CAST(dt AS TIMESTAMP_NTZ) + INTERVAL {DEADLINE_HOUR_UTC} HOURS"
    )


def publish_on_time(lines: DataFrame, users: DataFrame, table: str = "dau") -> None:
    """Publish each day's DAU from on-time lines. Days with only late lines get zero counts."""
    masked_lines = lines.withColumn("line", when(~is_late(), col("line")))
    dau = dau_table(lines.sparkSession, table).create_if_absent()
    dau.replace_small_partitions(count_daily_users(parse_user_ids(masked_lines), users))


def restate_late_days(
    lines: DataFrame, users: DataFrame, table: str = "dau"
) -> DataFrame:
    """Recompute DAU for days with late lines, without reprocessing or overwriting other days.

    Returns each day's `late_lines`, the counts excluding them (`first_...`), the counts including
    them, and whether the two differ (`restated`). Reruns produce the same table and result.
    """
    dau = dau_table(lines.sparkSession, table).create_if_absent()
    late_counts = (
        lines.filter(is_late()).groupBy("dt").agg(count("*").alias("late_lines"))
    )
    late_counts = materialize(late_counts)
    has_late_lines = is_in_dates("dt", [row.dt for row in late_counts.collect()])

    by_day_and_user = parse_user_ids(lines.filter(has_late_lines)).groupBy(
        "dt", USER_ID
    )
    active_users = by_day_and_user.agg(bool_or(~is_late()).alias("on_time"))
    weighted = active_users.join(compute_user_weights(users), USER_ID, "left")
    recomputed = materialize(
        weighted.groupBy("dt").agg(
            expr("coalesce(sum(if(on_time, paid_users, 0)), 0) AS first_paid_users"),
            expr(
                "coalesce(sum(if(on_time, free_to_play_users, 0)), 0) AS first_free_users"
            ),
            *sum_user_weights(),
        )
    )
    dau.replace_small_partitions(recomputed.select(DAU_SCHEMA.names))

    unchanged = dau.read().filter(~has_late_lines).select("*", *DAU_SCHEMA.names[1:])
    is_restated = expr(
        "first_paid_users != paid_users OR first_free_users != free_to_play_users"
    )
    daily_counts = late_counts.join(recomputed.union(unchanged), "dt", "right").fillna(
        0
    )
    return daily_counts.withColumn("restated", is_restated)
