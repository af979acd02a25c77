"""Tests for approximate counts against exact counts, and the paid-flag model on held-out users."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col
from dayloom.plans.paid_model import predict_paid_flags
from dayloom.queries.forum import csv_column_profile
from dayloom.queries.users import (
    active_user_summary_merge,
    dau_approx,
    paid_flag_prediction,
)
from dayloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, run_duckdb_query


def about(true_count):
    return pytest.approx(true_count, rel=0.05, abs=3) if true_count else 0


@pytest.fixture(scope="module")
def crowd(spark):
    """Create 300,000 users (20% paid) active on two days, enough to make sketches approximate."""
    ids = spark.range(300_000).selectExpr("string(id) AS user_pseudo_id", "id")
    days = "explode(array(DATE '2024-01-31', DATE '2024-02-01')) AS dt"
    return ids.selectExpr("user_pseudo_id", days), ids.withColumn(
        "is_paid_user", ids.id < 60_000
    )


def test_daily_estimates_are_within_tolerance(spark, data_dir):
    _, exact = run_duckdb_query(
        data_dir,
        """SELECT dt, count(*), count(DISTINCT user_pseudo_id),
            count(DISTINCT user_pseudo_id) FILTER (paid),
            count(DISTINCT user_pseudo_id) FILTER (NOT paid)
        FROM work_events LEFT JOIN (
            SELECT user_pseudo_id, bool_and(is_paid_user IS TRUE) paid FROM app_users GROUP BY 1
        ) USING (user_pseudo_id)
        GROUP BY dt ORDER BY dt""",
    )
    actual = [tuple(row) for row in sorted(dau_approx(spark, data_dir).collect())]
    assert actual == [
        (dt, event_count, *map(about, counts)) for dt, event_count, *counts in exact
    ]


def test_period_estimates_are_within_tolerance(spark, data_dir):
    counts_sql = "count(DISTINCT dt), count(DISTINCT user_pseudo_id) FROM work_events"
    _, exact = run_duckdb_query(
        data_dir,
        f"""SELECT 'week', date_trunc('week', dt)::DATE, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'month', date_trunc('month', dt)::DATE, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'all', min(dt), {counts_sql} HAVING count(*) > 0""",
    )
    actual = [
        tuple(row)
        for row in sorted(active_user_summary_merge(spark, data_dir).collect())
    ]
    assert actual == [
        (*period, about(user_count)) for *period, user_count in sorted(exact)
    ]


def test_column_profile(spark, data_dir):
    columns = defaultdict(list)
    for text in brute_force.contents(data_dir, "comment_files").values():
        _, header, rows = brute_force.parse(text)
        for name in set(header or ()):
            column_index = header.index(name)
            columns[name] += [
                brute_force.pad_row(row, len(header))[column_index] for row in rows
            ]

    profile = csv_column_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(columns)
    for row in profile:
        values = [value for value in columns[row.column_name] if value]
        lengths = [len(value) for value in values]
        assert (row.records, row.filled_values) == (
            len(columns[row.column_name]),
            len(values),
        )
        assert row.max_length == max(lengths, default=None)
        assert row.distinct_values == about(len(set(values)))
        assert row.median_length in (lengths or [None])
        assert sum(length <= row.median_length for length in lengths) >= 0.49 * len(
            lengths
        )
        assert sum(length >= row.median_length for length in lengths) >= 0.49 * len(
            lengths
        )


def test_every_active_user_gets_label_and_score(spark, data_dir):
    _, expected = run_duckdb_query(
        data_dir,
        """SELECT user_pseudo_id,
            if(count(DISTINCT is_paid_user) = 1, max(is_paid_user), NULL) flag,
            flag IS NOT NULL AND right(user_pseudo_id, 1) IN ('0', '1', '2', '3')
        FROM work_events LEFT JOIN app_users USING (user_pseudo_id)
        WHERE user_pseudo_id IS NOT NULL GROUP BY 1""",
    )
    scored = paid_flag_prediction(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row.paid_score <= 1 for row in scored)


def test_model_ranks_held_out_users_without_label_leakage(spark, sample_dir):
    events, users = (
        read_table(spark, sample_dir, name) for name in ("work_events", "app_users")
    )
    is_held_out = col("user_pseudo_id").rlike("[0-3]$")
    scored = sorted(predict_paid_flags(events, users, is_held_out).collect())

    paid = [row.paid_score for row in scored if row.held_out and row.label]
    free = [row.paid_score for row in scored if row.held_out and not row.label]
    roc_auc = (
        sum((p > f) + (p == f) / 2 for p in paid for f in free) / len(paid) / len(free)
    )
    assert roc_auc >= 0.70

    flipped_labels = users.withColumn(
        "is_paid_user", col("is_paid_user") != is_held_out
    )
    rescored = sorted(predict_paid_flags(events, flipped_labels, is_held_out).collect())
    assert [row.paid_score for row in rescored] == pytest.approx(
        [row.paid_score for row in scored]
    )


def test_model_learns_from_rare_event_name(spark):
    users = spark.range(600).selectExpr(
        "string(id) user_pseudo_id", "id % 7 < 3 AS is_paid_user"
    )
    name_expr = "explode(sequence(1, if(is_paid_user, 60, 59))) AS name"
    events = users.selectExpr(
        "user_pseudo_id", name_expr, "struct('ios' AS platform) AS device"
    )
    padding = events.join(users, "user_pseudo_id").filter(
        "name = 1 AND NOT is_paid_user"
    )
    events = events.union(padding.drop("is_paid_user")).selectExpr(
        "*", "string(name) event_name"
    )
    scored = predict_paid_flags(events, users, col("user_pseudo_id").rlike("[0-3]$"))
    assert all(
        (row.paid_score > 0.5) == row.label
        for row in scored.filter("held_out").collect()
    )
