"""Tests for the DAU jobs on real gzip files: reruns, failures, retries and restarts."""

import gzip
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from dayloom.errors import InvalidRunDate, MalformedLines, NoInputFiles
from dayloom.jobs import dau, dau_range
from dayloom.jobs.dau_restatement import publish_on_time, restate_late_days
from dayloom.jobs.event_log import load_logged_days
from dayloom.sinks.event_log import restore_event_log, write_event_log
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import (
    filter_archived_log_lines,
    parse_user_ids,
    read_days,
    read_exported_events,
    read_log,
    stream_log,
)
from dayloom.sources.tables import read_table
from dayloom.streaming.events import keep_dau_current
from dayloom.streaming.runtime import StreamOptions
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    fail_on_nth_call,
    gzip_lines,
    put_files,
)
from tests.odd_tables import BOM, event_line

CLEAN, DIRTY, QUIET, ABSENT = (date(2024, 3, day) for day in (1, 2, 3, 4))


@pytest.fixture
def root(tmp_path):
    """Create a synthetic four-day log: valid data, a truncated line, an empty file, no log file."""
    files = {
        "20240301/a.json.gz": gzip_lines(*map(event_line, ["a", "a", "b", "z", None])),
        "20240301/b.json.gz.tmp": gzip_lines(event_line("c"), "{cut"),
        "20240301/deeper/c.json.gz": gzip_lines(event_line("c")),
        "20240302/cut.json.gz": gzip_lines(event_line("c"), '{"user_pseudo_id": "a"\r'),
        "20240303/empty.json.gz": gzip_lines(),
        "20240304/a.json": event_line("c"),
    }
    put_files(tmp_path / "data" / "events", files)
    return str(tmp_path)


@pytest.fixture(scope="module")
def users(spark):
    rows = [("a", True), ("a", False), ("b", None), ("c", True), (None, True)]
    return spark.createDataFrame(rows, "user_pseudo_id string, is_paid_user boolean")


@pytest.fixture
def table(spark, work):
    return dau.dau_table(spark, work.table("dau"))


def test_daily_count_jobs_append_one_row_per_run(spark, root, users, table):
    dau.count_day_per_user(spark, root, "20240301", users, table.name)
    for run_date in ("20240301", "2024-03-01", "20240302", "20240303"):
        dau.count_day(spark, root, run_date, users, table.name)
    expected = [
        (CLEAN, 0, 2),
        (CLEAN, 1, 1),
        (CLEAN, 1, 1),
        (DIRTY, 1, 0),
        (QUIET, 0, 0),
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize(
    "job", [dau.count_day, dau.count_day_per_user, dau.count_day_by_user_type]
)
@pytest.mark.parametrize(
    ("run_date", "failure"),
    [
        ("20240230", InvalidRunDate),
        ("20240304", NoInputFiles),
        ("20240305", NoInputFiles),
    ],
)
def test_invalid_date_or_no_input_writes_nothing(
    spark, root, users, table, job, run_date, failure
):
    with pytest.raises(failure):
        job(spark, root, run_date, users, table.name)
    assert not table.exists()


def test_per_user_count_fails_on_malformed_line(spark, root, users, table):
    with pytest.raises(MalformedLines, match="cut.json.gz"):
        dau.count_day_per_user(spark, root, "20240302", users, table.name)
    assert not table.exists()


def test_count_by_user_type_overwrites_table(spark, root, users, work):
    for run_date in ("20240301", "20240302"):
        dau.count_day_by_user_type(spark, root, run_date, users, work.table("by_type"))
    assert_same_rows(spark.table(work.table("by_type")), [("2024-03-02", True, 1)])


def test_staged_count_recovers_from_interrupted_run(spark, root, users, table):
    interrupted_job = dau.StagedDailyCount(spark, root, "20240301", users, table.name)
    interrupted_job.load()
    interrupted_job.insert()
    spark.sql(
        f"INSERT INTO {interrupted_job.staging.name} (user_pseudo_id) VALUES ('c')"
    )

    for run_date in ("20240301", "20240303"):
        dau.count_day_staged(spark, root, run_date, users, table.name)
    assert_same_rows(table.read(), [(CLEAN, 1, 1), (QUIET, 0, 0)])
    assert not interrupted_job.staging.exists()


def test_staged_count_retries_failed_stage_once(
    spark, root, users, table, work, monkeypatch
):
    delays = []
    monkeypatch.setattr(dau, "sleep", delays.append)
    with pytest.raises(MalformedLines, match="cut.json.gz"):
        dau.count_day_staged(spark, root, "20240302", users, table.name)
    assert delays == [300]
    assert spark.catalog.listTables(work.name) == []

    with fail_on_nth_call(Table, "replace_partitions"):
        dau.count_day_staged(spark, root, "20240301", users, table.name, retry_delay=7)
    assert delays == [300, 7]
    assert_same_rows(table.read(), [(CLEAN, 1, 1)])


def test_backfill_overwrites_only_partitions_in_range(spark, root, users, table):
    stale_rows = [(day, 9, 9) for day in (CLEAN, DIRTY, DIRTY, ABSENT)]
    table.create_if_absent().append(spark.createDataFrame(stale_rows, table.schema))
    assert dau.backfill(spark, root, users, table.name, "20240302", "20240309") == [
        DIRTY,
        QUIET,
    ]
    assert_same_rows(
        table.read(), [(CLEAN, 9, 9), (DIRTY, 1, 0), (QUIET, 0, 0), (ABSENT, 9, 9)]
    )


def test_range_resumes_and_isolates_failed_days(
    spark, tmp_path, root, users, table, work
):
    def run(**options):
        job_args = (users, table.name, work.table("ledger"), 0)
        return dau_range.count_range(
            spark, root, "20240301", "20240305", *job_args, **options
        )

    put_files(tmp_path, {"data/events/20240305/damaged.json.gz": b"made up: not gzip"})
    with fail_on_nth_call(Table, "append"), pytest.raises(SimulatedCrash):
        run(stop_after="20240302")
    with fail_on_nth_call(Table, "append", number=2), pytest.raises(SimulatedCrash):
        run(stop_after="20240302")
    expected_ledger = [
        (CLEAN, "done", 1, 1, 1),
        (DIRTY, "bad_lines", 2, None, None),
        (QUIET, "done", 1, 0, 0),
        (ABSENT, "no_files", 2, None, None),
        (date(2024, 3, 5), "unreadable", 2, None, None),
    ]
    assert_same_rows(run(), expected_ledger)

    put_files(
        tmp_path, {"data/events/20240304/late.json.gz": gzip_lines(event_line("c"))}
    )
    assert_same_rows(run(), expected_ledger)
    assert spark.table(work.table("ledger")).count() == 8
    assert_same_rows(table.read(), [(CLEAN, 1, 1), (QUIET, 0, 0)])


def test_range_retry_reads_files_arriving_during_delay(
    spark, tmp_path, root, users, table, work, monkeypatch
):
    def fake_sleep(seconds):
        if seconds == 60:
            put_files(
                tmp_path,
                {"data/events/20240304/late.json.gz": gzip_lines(event_line("c"))},
            )

    monkeypatch.setattr(dau_range, "sleep", fake_sleep)
    job_args = (users, table.name, work.table("ledger"), 60)
    ledger = dau_range.count_range(spark, root, "20240304", "20240304", *job_args)
    assert_same_rows(ledger, [(ABSENT, "done", 2, 1, 0)])


def test_invalid_user_schema_fails_range_without_finalizing_days(
    spark, root, users, table, work
):
    def run(users_df):
        job_args = (users_df, table.name, work.table("ledger"), 0)
        return dau_range.count_range(spark, root, "20240301", "20240301", *job_args)

    with pytest.raises(AnalysisException):
        run(users.toDF("user_pseudo_id", "misnamed"))
    assert_same_rows(run(users), [(CLEAN, "done", 1, 1, 1)])


def test_backfill_preserves_existing_table_format(spark, root, users, table):
    dau.count_day(spark, root, "20240301", users, table.name, table_format="orc")
    dau.backfill(spark, root, users, table.name, first_date="20240303")
    assert_same_rows(table.read(), [(CLEAN, 1, 1), (QUIET, 0, 0)])
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_reads_log_files_with_underscore_or_dot_prefix(spark, tmp_path):
    # Synthetic input: a byte-order mark, both line endings, a blank line and an invalid UTF-8 byte.
    content = gzip.compress(f"{BOM}a\r\n\nb\rc\n".encode()) + gzip.compress(b"\xffd")
    lines = [f"{BOM}a", "", "b\rc", "\ufffdd"]
    files = [(CLEAN, "a.json.gz"), (CLEAN, "_a%20 b.json.gz"), (DIRTY, ".a.json.gz")]
    put_files(
        tmp_path / "data/events",
        {f"{day:%Y%m%d}/{name}": content for day, name in files},
    )
    for path in tmp_path.rglob("*.gz"):
        os.utime(path, (86_400, 86_400))
    expected = [
        (*file, datetime(1970, 1, 2), line, line_no)
        for file in files
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_log(spark, str(tmp_path)), expected)
    assert_same_rows(read_days(spark, str(tmp_path), [DIRTY]), expected[-len(lines) :])


def test_corrupt_underscore_prefixed_file_fails_only_its_day(
    spark, tmp_path, users, table, work
):
    valid_gzip = gzip_lines(event_line("c"))
    # Synthetic input: the second file is truncated.
    files = {"20240301/_a.json.gz": valid_gzip, "20240302/_a.json.gz": valid_gzip[:-9]}
    put_files(tmp_path / "data/events", files)
    days = ("20240301", "20240302")
    table_names = (table.name, work.table("ledger"))
    ledger = dau_range.count_range(
        spark, str(tmp_path), *days, users, *table_names, retry_delay=0
    )
    assert_same_rows(
        ledger.select("dt", "status"), [(CLEAN, "done"), (DIRTY, "unreadable")]
    )
    assert_same_rows(table.read(), [(CLEAN, 1, 0)])


def test_files_archive_and_stream_flag_same_malformed_lines(
    spark, tmp_path, users, table, work
):
    # Synthetic input: malformed lines resembling a single JSON object, and valid lines with
    # very deep nesting or very long numbers.
    lines = [
        (BOM + event_line("a"), True),
        ('{"user_pseudo_id":"a","_end_of_line":true} junk }', True),
        ('{"user_pseudo_id":"a","_end_of_line":true}{"x":1}', True),
        ('{"x":' + "[" * 1100 + "]" * 1100 + ',"user_pseudo_id":"c"}', False),
        (BOM + event_line("a"), True),
        ('{"x":' + "1" * 5000 + "}", False),
    ]
    rows = [("a%: é.json.gz", line_no, *line) for line_no, line in enumerate(lines, 1)]
    labeled_df = spark.createDataFrame(rows, ["file_name", "line_no", "line", "is_bad"])
    archive_df = labeled_df.drop("is_bad").selectExpr("*", "'20240301' AS folder")
    restore_event_log(archive_df, str(tmp_path), max_lines=4)
    for log_df in (archive_df, read_log(spark, str(tmp_path))):
        assert_same_rows(parse_user_ids(log_df).select(labeled_df.columns), rows)

    dau.backfill(spark, str(tmp_path), users, table.name)
    streaming_table = dau.dau_table(spark, work.table("live"))
    stream_df = stream_log(spark, str(tmp_path))
    options = StreamOptions(work.path("progress"))
    keep_dau_current(stream_df, options, users, streaming_table.name).awaitTermination()
    for output_table in (table, streaming_table):
        assert_same_rows(output_table.read(), [(CLEAN, 1, 0)])


def test_restatement_rewrites_only_late_partitions_and_is_idempotent(
    spark, odd_dir, table
):
    lines = filter_archived_log_lines(read_table(spark, odd_dir, "event_lines"))
    users = read_table(spark, odd_dir, "app_users")
    publish_on_time(lines, users, table.name)
    published_files = set(table.read().inputFiles())

    report = restate_late_days(lines, users, table.name).collect()
    assert sum(row.restated for row in report) == 2
    restated_rows = table.read().collect()
    unchanged = {
        path.split("/")[-2] for path in published_files & set(table.read().inputFiles())
    }
    assert unchanged == {"dt=2024-03-03", "dt=2024-03-16"}

    assert_same_rows(restate_late_days(lines, users, table.name), report)
    assert_same_rows(table.read(), restated_rows)


def test_restatement_does_not_read_files_for_on_time_days(
    spark, tmp_path, users, table
):
    def write_log_file(name, content, arrival_day):
        put_files(tmp_path, {f"data/events/{name}": content})
        arrival_time = datetime(2024, 3, arrival_day, tzinfo=UTC).timestamp()
        os.utime(tmp_path / "data" / "events" / name, (0, arrival_time))

    write_log_file("20240301/a.json.gz", gzip_lines(event_line("a")), 1)
    write_log_file("20240302/a.json.gz", gzip_lines(event_line("a")), 2)
    publish_on_time(read_log(spark, str(tmp_path)), users, table.name)

    write_log_file("20240301/a.json.gz", b"made up: not gzip", 1)
    write_log_file("20240302/late.json.gz", gzip_lines(event_line("c")), 5)
    report = restate_late_days(read_log(spark, str(tmp_path)), users, table.name)
    assert_same_rows(
        report, [(CLEAN, 0, 1, 1, 1, 1, False), (DIRTY, 1, 1, 1, 2, 1, True)]
    )


def test_reloading_day_overwrites_its_events_and_quarantined_lines(
    spark, tmp_path, root, work
):
    def load_and_count(*dates):
        events = load_logged_days(
            spark, root, work.table("events"), work.table("bad"), *dates
        )
        return events.read().groupBy("dt").count()

    assert_same_rows(load_and_count(), [(CLEAN, 5), (DIRTY, 1)])
    truncated_line = (DIRTY, "cut.json.gz", 2, '{"user_pseudo_id": "a"')
    quarantine_query = f"SELECT dt, file_name, line_no, line FROM {work.table('bad')}"
    assert_same_rows(spark.sql(quarantine_query), [truncated_line])

    put_files(tmp_path, {"data/events/20240302/cut.json.gz": gzip_lines("{}", "{}")})
    assert_same_rows(load_and_count("20240302"), [(CLEAN, 5), (DIRTY, 2)])
    assert_same_rows(spark.sql(quarantine_query), [])


def test_large_gzip_file_preserves_line_numbers_when_repartitioned(spark, tmp_path):
    sizes = {"large.json.gz": 25_000, "small.json.gz": 3, "tiny.json.gz": 2}
    files = {
        name: gzip_lines(*map(str, range(1, size + 1))) for name, size in sizes.items()
    }
    put_files(tmp_path / "data" / "events" / "20240301", files)
    lines = read_days(spark, str(tmp_path), [CLEAN], large_file_bytes=1000).filter(
        "line != '1'"
    )
    expected = [
        (name, n, str(n)) for name, size in sizes.items() for n in range(2, size + 1)
    ]
    assert_same_rows(lines.select("file_name", "line_no", "line"), expected)


def test_export_overwrites_only_days_present_in_input(spark, tmp_path, odd_dir):
    events = read_table(spark, odd_dir, "work_events")
    first_day_subset = events.filter("dt = '2024-01-01' AND user_pseudo_id = 'mixed'")
    write_event_log(events, str(tmp_path))
    write_event_log(first_day_subset, str(tmp_path))

    expected = events.filter("dt != '2024-01-01'").union(first_day_subset)
    assert_same_rows(read_exported_events(spark, str(tmp_path)), expected)
    (file,) = tmp_path.glob("data/events/20240101/*.json.gz")
    assert gzip.decompress(file.read_bytes()).startswith(b'{"user_pseudo_id":"mixed"')


def test_restore_preserves_line_order_and_splits_at_max_lines(spark, tmp_path):
    archive_df = spark.range(5, 0, -1).selectExpr(
        "'20240301' AS folder",
        "'a.json.gz' AS file_name",
        "id AS line_no",
        "string(id) AS line",
    )
    restore_event_log(archive_df, str(tmp_path), max_lines=3)
    folder = tmp_path / "data" / "events" / "20240301"
    parts = {
        path.name: gzip.decompress(path.read_bytes())
        for path in folder.glob("*.json.gz")
    }
    assert parts.pop("a.json.gz") == b"1\n2\n3\n"
    assert list(parts.values()) == [b"4\n5\n"]
