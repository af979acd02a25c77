"""Tests for the sessionization, compaction and customer history jobs, using synthetic data."""

import os
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import hour, minute

from dayloom.jobs.compaction import compact_days, event_table
from dayloom.jobs.customer_history import merge_into_history, read_history
from dayloom.jobs.warehouse import store_sessions
from dayloom.sinks.tables import Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    executed_plans,
    fail_on_nth_call,
    put_files,
)
from tests.odd_tables import make_march_timestamp

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def test_session_ends_only_when_inactivity_exceeds_gap(spark, work):
    timestamps = [
        make_march_timestamp(1, 23, 45),
        make_march_timestamp(1, 23, 45),
        make_march_timestamp(2, 0, 15),
        make_march_timestamp(2, 0, 45, 0, 1),
        None,
    ]
    rows = [
        *(("a", ts) for ts in timestamps),
        ("", make_march_timestamp(1)),
        (None, make_march_timestamp(1)),
    ]
    events_df = spark.createDataFrame(
        rows, "user_pseudo_id string, event_timestamp timestamp_ntz"
    )
    users_df = spark.createDataFrame(
        [("a", True), ("a", None)], ["user_pseudo_id", "is_paid_user"]
    )
    expected = [
        ("a", 1, False, timestamps[0], timestamps[2], 3),
        ("a", 2, False, timestamps[3], timestamps[3], 1),
    ]
    sessions_df = store_sessions(events_df, users_df, work.table("sessions")).read()
    assert_same_rows(
        sessions_df,
        [*expected, ("", 1, None, make_march_timestamp(1), make_march_timestamp(1), 1)],
    )
    assert (
        store_sessions(events_df, users_df, work.table("sessions"), gap_minutes=0)
        .read()
        .count()
        == 4
    )


@pytest.fixture
def events(spark, work):
    """Create an event table with two days of 3,000 events, each loaded twice as four files."""
    table = event_table(spark, work.table("events")).create_if_absent()
    events_df = spark.range(0, 6000, 1, 4).selectExpr(
        "date_add('2024-03-01', int(id % 2)) AS dt", "md5(string(id)) AS user_pseudo_id"
    )
    for _ in range(2):
        table.append(
            table.read().limit(0).unionByName(events_df, allowMissingColumns=True)
        )
    return table


def test_compaction_sizes_files_and_skips_out_of_range_and_compacted_partitions(
    spark, events
):
    def get_partition_files(day):
        return {path for path in events.read().inputFiles() if f"dt={day}" in path}

    out_of_range_files = get_partition_files(FIRST)
    report_df = compact_days(
        spark, events.name, file_bytes=40_000, first_date="20240302"
    )
    assert_same_rows(report_df, [(SECOND, 6000, 8, 3000, 3)])
    assert get_partition_files(FIRST) == out_of_range_files

    compacted_files = get_partition_files(SECOND)
    report_df = compact_days(spark, events.name, file_bytes=40_000)
    assert_same_rows(report_df, [(FIRST, 6000, 8, 3000, 3), (SECOND, 3000, 3, 3000, 3)])
    assert get_partition_files(SECOND) == compacted_files


def test_compaction_recovers_partition_lost_in_interrupted_run(spark, events):
    expected = events.read().distinct().collect()
    with fail_on_nth_call(Table, "replace_partitions"), pytest.raises(SimulatedCrash):
        compact_days(spark, events.name)
    events.empty_days([FIRST])
    compact_days(spark, events.name, first_date="20240302")
    assert_same_rows(events.read(), expected)


def test_compaction_counts_written_rows_without_extra_scans(spark, events):
    with executed_plans(spark) as plans:
        report_df = compact_days(spark, events.name)
    assert_same_rows(report_df, [(day, 6000, 8, 3000, 1) for day in (FIRST, SECOND)])

    plan_text = "".join(plans)
    # One scan collects pre-compaction stats; the source and staging tables are then read once each.
    assert plan_text.count(f"FileScan parquet spark_catalog.{events.name}[") == 2
    assert (
        plan_text.count(f"FileScan parquet spark_catalog.{events.name}_compacting[")
        == 1
    )
    assert "PushedAggregation: [COUNT(*)]" in plan_text


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_compaction_counts_null_rows_and_skips_empty_partitions(
    spark, work, file_format
):
    table = replace(event_table(spark, work.table("events")), file_format=file_format)
    assert compact_days(spark, table.create_if_absent().name).collect() == []

    edge_cases = [
        (None, None, None),
        ("", None, None),
        (None, (None, None), None),
        (None, None, []),
    ]
    rows = [
        (day, user_id, None, None, *nested_values)
        for day in (FIRST, SECOND)
        for user_id, *nested_values in edge_cases
    ]
    for _ in range(2):
        table.append(spark.createDataFrame(rows, table.schema).coalesce(1))
    table.empty_days([SECOND])
    assert_same_rows(compact_days(spark, table.name), [(FIRST, 8, 2, 4, 1)])
    assert_same_rows(table.read(), rows[:4])


def test_compaction_reports_partition_with_custom_location(spark, work, tmp_path):
    spark.sql(f"CREATE DATABASE {work.name} LOCATION '{tmp_path}/all tables'")
    table = event_table(spark, f"{work.name}.events").create_if_absent()
    spark.sql(
        f"ALTER TABLE {table.name} ADD PARTITION (dt = '{FIRST}') LOCATION '{tmp_path}/old'"
    )
    rows = [(day, "a", None, None, None, None) for day in (FIRST, SECOND)] * 2
    table.append(spark.createDataFrame(rows, table.schema).coalesce(1))

    # Several files are planned per partition, but its single deduplicated row produces only one.
    report_df = compact_days(spark, table.name, file_bytes=500)
    assert_same_rows(report_df, [(day, 2, 1, 1, 1) for day in (FIRST, SECOND)])
    assert_same_rows(table.read(), rows[:2])


def test_late_arriving_files_split_and_merge_customer_versions(spark, tmp_path, work):
    table_name = work.table("history")

    def ingest_batch(folder, *files):
        for file_name, mtime_minutes, records in files:
            put_files(
                tmp_path / folder,
                {file_name: f"顧客 Id,名前\n{records}".encode("shift_jis")},
            )
            os.utime(tmp_path / folder / file_name, (0, 60 * mtime_minutes))
        merge_into_history(spark, str(tmp_path / folder), table_name)
        history_df = read_history(spark, table_name)
        minute_cols = (
            hour(col_name) * 60 + minute(col_name)
            for col_name in ("valid_from", "valid_to")
        )
        return history_df.select("customer_id", "version_no", "name", *minute_cols)

    unchanged_row = ("2", 1, None, 10, None)
    actual_df = ingest_batch(
        "1", ("a", 10, "1,x\n1,A\n2,\n,B"), ("b", 200, "1,A"), ("cut", 20, '1,"')
    )
    assert_same_rows(actual_df, [("1", 1, "A", 10, None), unchanged_row])
    expected_after_split = [
        ("1", 1, "A", 10, 30),
        ("1", 2, "B", 30, 200),
        ("1", 3, "A", 200, None),
        unchanged_row,
    ]
    assert_same_rows(ingest_batch("2", ("c", 30, "1,B")), expected_after_split)

    files_before = set(spark.table(table_name).inputFiles())
    assert_same_rows(ingest_batch("1"), expected_after_split)
    assert set(spark.table(table_name).inputFiles()) == files_before
    assert_same_rows(
        ingest_batch("3", ("d", 30, "1,A")), [("1", 1, "A", 10, None), unchanged_row]
    )


def customer_files(folder, files: dict[str, tuple[int, str]]) -> str:
    """Write CSV files of customer IDs and names, with mtimes given in minutes since the epoch."""
    folder.mkdir(exist_ok=True)
    for file_name, (mtime_minutes, records) in files.items():
        put_files(folder, {file_name: f"顧客 Id,名前\n{records}".encode("shift_jis")})
        os.utime(folder / file_name, (0, 60 * mtime_minutes))
    return str(folder)


def test_history_merge_shuffles_batch_once(spark, tmp_path, work):
    table_name = work.table("history")
    merge_into_history(
        spark, customer_files(tmp_path / "1", {"a": (90, "1,A\n2,A")}), table_name
    )
    with executed_plans(spark) as plans:
        merge_into_history(
            spark, customer_files(tmp_path / "2", {"b": (10, "1,B\n3,B")}), table_name
        )
    versioning_plan_text = "".join(
        plan for plan in plans if "Window" in plan or "max_by" in plan
    )
    assert versioning_plan_text.count("Exchange") == 1
    assert read_history(spark, table_name).count() == 4


@pytest.mark.parametrize("repeats", [1, 5000], ids=["usual", "hot"])
def test_history_handles_duplicate_null_and_empty_records(
    spark, tmp_path, work, repeats
):
    table_name = work.table("history")

    def ingest_batch(folder, **files):
        merge_into_history(spark, customer_files(tmp_path / folder, files), table_name)
        minute_cols = (
            hour(col_name) * 60 + minute(col_name)
            for col_name in ("valid_from", "valid_to")
        )
        return read_history(spark, table_name).select(
            "customer_id", "version_no", "name", *minute_cols
        )

    assert ingest_batch("none").collect() == []
    assert ingest_batch("no ids", a=(5, ""), b=(6, ",A\n,")).collect() == []

    duplicate_records = "1,x\n" * repeats
    files = {
        "a": (10, "1,x\n2,"),
        "b": (10, f"{duplicate_records}1,"),
        "c": (20, "1,\n2,"),
        "d": (130, "1,A"),
    }
    unchanged_row = ("2", 1, None, 10, None)
    with executed_plans(spark) as plans:
        actual_df = ingest_batch("1", **files)
    assert_same_rows(
        actual_df, [("1", 1, None, 10, 130), ("1", 2, "A", 130, None), unchanged_row]
    )
    if repeats > 1:
        assert re.search(r"hashpartitioning\(customer_id#\d+, _hour", "".join(plans))

    expected_after_late_batch = [
        ("1", 1, None, 10, 70),
        ("1", 2, "A", 70, 140),
        ("1", 3, None, 140, None),
        unchanged_row,
    ]
    assert_same_rows(
        ingest_batch("2", e=(70, f"{duplicate_records}1,A"), f=(140, "1,")),
        expected_after_late_batch,
    )

    files_before = set(spark.table(table_name).inputFiles())
    assert_same_rows(
        ingest_batch("1", d=(130, "1,rewritten at the same time")),
        expected_after_late_batch,
    )
    assert set(spark.table(table_name).inputFiles()) == files_before
