"""Tests for file-based streaming jobs: restarts, failed micro-batches and duplicate deliveries.

All file contents, including the malformed ones, are synthetic.
"""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from dayloom.jobs.dau import dau_table
from dayloom.queries.folders import read_written_records
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sinks.tables import Table
from dayloom.sources.event_log import stream_log
from dayloom.sources.tables import stream_parquet
from dayloom.streaming import customers, events, uploads
from dayloom.streaming.arrivals import arrival_log
from dayloom.streaming.runtime import StreamOptions
from tests.helpers import assert_same_rows, fail_on_nth_call, gzip_lines, put_files
from tests.odd_tables import (
    event_line,
    make_march_timestamp,
    make_notice_entry,
    write_table,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def options(work):
    return StreamOptions(work.path("checkpoint"))


@pytest.fixture(scope="module")
def users(spark):
    rows = [("a", True), ("b", False), ("b", False)]
    return spark.createDataFrame(rows, "user_pseudo_id string, is_paid_user boolean")


def run_stream_until_crash(start_stream, write):
    """Run a stream and inject a failure just before its `write`-th table write."""
    with fail_on_nth_call(Table, "replace_partitions", write), pytest.raises(
        StreamingQueryException
    ):
        start_stream().awaitTermination()


def make_upload_notice(notice_id, object_key):
    return (notice_id, make_march_timestamp(1), "b", object_key, "text/csv")


def test_events_are_ingested_exactly_once(spark, tmp_path, work, options):
    events_table = events.define_events_table(spark, work.table("events"))
    quarantine_table = events.define_quarantine_table(spark, work.table("bad"))

    def start_stream():
        lines_df = stream_log(spark, str(tmp_path), batch_bytes=1)
        return events.ingest_events(
            lines_df, options, events_table.name, quarantine_table.name
        )

    folder = tmp_path / "data" / "events"
    put_files(
        folder,
        {"20240302/1.json.gz": gzip_lines(event_line("a"), event_line("a"), "{cut")},
    )
    run_stream_until_crash(start_stream, write=2)
    late = gzip_lines(event_line("b"))
    put_files(
        folder,
        {"20240301/2.json.gz": late, "20240301/3.json": late, "x/4.json.gz": late},
    )
    start_stream().awaitTermination()
    start_stream().awaitTermination()

    expected = [
        (SECOND, "1.json.gz", "a"),
        (SECOND, "1.json.gz", "a"),
        (FIRST, "2.json.gz", "b"),
    ]
    assert_same_rows(
        events_table.read().select("dt", "file_name", "user_pseudo_id"), expected
    )
    assert_same_rows(
        quarantine_table.read().drop("batch"), [(SECOND, "1.json.gz", "{cut")]
    )


def test_dau_updates_incrementally_without_double_counting(
    spark, tmp_path, work, options, users
):
    table = dau_table(spark, work.table("dau"))

    def start_stream():
        return events.keep_dau_current(
            stream_log(spark, str(tmp_path)), options, users, table.name
        )

    folder = tmp_path / "data" / "events"
    put_files(folder, {"20240301/1.json.gz": gzip_lines(event_line("a"))})
    put_files(folder, {"20240302/1.json.gz": gzip_lines("junk")})
    start_stream().awaitTermination()
    assert_same_rows(table.read(), [(FIRST, 1, 0), (SECOND, 0, 0)])

    put_files(
        folder, {"20240301/late.json.gz": gzip_lines(event_line("a"), event_line("b"))}
    )
    run_stream_until_crash(start_stream, write=1)
    start_stream().awaitTermination()
    assert_same_rows(table.read(), [(FIRST, 1, 2), (SECOND, 0, 0)])


def test_far_future_timestamp_does_not_finalize_event_days(
    spark, tmp_path, work, options, users
):
    table = events.define_event_day_table(spark, work.table("by_event_day"))
    batches = [
        [
            (FIRST, "a", make_march_timestamp(1, 14, 59)),
            (FIRST, "b", make_march_timestamp(31)),
        ],
        [
            (date(2024, 3, 4), "b", make_march_timestamp(1)),
            (SECOND, "a", make_march_timestamp(1)),
        ],
    ]
    for batch_no, rows in enumerate(batches):
        event_rows = [(*row, "", None, []) for row in rows]
        write_table(tmp_path / f"{batch_no}.parquet", "work_events", event_rows)
        stream = stream_parquet(spark, str(tmp_path))
        events.count_by_event_day(stream, options, users, table.name).awaitTermination()
    assert_same_rows(table.read(), [(FIRST, True, 1), (FIRST, False, 2)])


def test_queued_notices_are_deduplicated_across_restarts(
    spark, tmp_path, work, options
):
    for batch_no, notice_ids in enumerate(([1, 1, 2], [2, 1, 3])):
        rows = [
            make_upload_notice(notice_id, "in/same.csv") for notice_id in notice_ids
        ]
        write_table(tmp_path / f"{batch_no}.parquet", "upload_notices", rows)
        stream = stream_parquet(spark, str(tmp_path))
        uploads.queue_notices(
            stream, options, "in", work.table("queue")
        ).awaitTermination()
    assert_same_rows(
        spark.table(work.table("queue")).select("notice_id"), [(1,), (2,), (3,)]
    )


def test_upload_is_ingested_once_despite_duplicate_notices(
    spark, tmp_path, work, options
):
    store = put_files(
        tmp_path / "store", {"b/in/1.csv": "city\nA\nA", "b/in/2.csv": 'city\n"B'}
    )
    table = uploads.get_appended_requests_table(spark, work.table("requests"))
    log = arrival_log(spark, work.table("log"))

    def start_stream():
        stream = stream_parquet(spark, str(tmp_path / "notices"))
        return uploads.append_to_table(
            stream, options, store, "in", table.name, log.name
        )

    def write_notices(batch_no, *object_keys):
        rows = [
            make_upload_notice(10 * batch_no + i, key)
            for i, key in enumerate(object_keys)
        ]
        write_table(
            tmp_path / "notices" / f"{batch_no}.parquet", "upload_notices", rows
        )

    write_notices(0, "elsewhere/1.csv")
    start_stream().awaitTermination()
    assert not table.exists()

    write_notices(1, "in/1.csv", "in/2.csv")
    run_stream_until_crash(start_stream, write=2)
    start_stream().awaitTermination()
    put_files(tmp_path / "store", {"b/in/3.csv": "city\nB"})
    write_notices(2, "in/1.csv", "in/2.csv", "in/3.csv")
    start_stream().awaitTermination()
    start_stream().awaitTermination()

    assert_same_rows(table.read().select("city"), [("A",), ("A",), ("B",)])
    outcomes = [
        ("b/in/1.csv", "loaded"),
        ("b/in/2.csv", "open_quote"),
        ("b/in/3.csv", "loaded"),
    ]
    assert_same_rows(
        log.read().drop("batch"), [*outcomes, ("b/elsewhere/1.csv", "wrong_folder")]
    )


@pytest.mark.parametrize(
    "job", ["append_to_table", "tag_to_csv", "extract_first_columns"]
)
def test_file_arriving_after_its_notice_is_loaded_once(
    spark, tmp_path, work, options, job
):
    store = put_files(tmp_path / "store", {"other": ""})
    log = arrival_log(spark, work.table("log"))
    target = work.table("requests") if job == "append_to_table" else work.path("out")

    def start_stream():
        notices_df = stream_parquet(spark, str(tmp_path / "notices"))
        if job == "extract_first_columns":
            return customers.extract_first_columns(
                notices_df, options, store, target, log.name
            )
        return getattr(uploads, job)(notices_df, options, store, "in", target, log.name)

    def write_notice(notice_id):
        table_name = "upload_notices"
        row = make_upload_notice(notice_id, "in/1.csv")
        if job == "extract_first_columns":
            table_name = "customer_notices"
            row = (
                notice_id,
                make_march_timestamp(1),
                [make_notice_entry("b", "in/1.csv")],
            )
        write_table(tmp_path / "notices" / f"{notice_id}.parquet", table_name, [row])

    write_notice(1)
    start_stream().awaitTermination()
    put_files(tmp_path / "store", {"b/in/1.csv": "city\nA"})
    write_notice(2)
    run_stream_until_crash(start_stream, write=1 + (job == "append_to_table"))
    write_notice(3)
    start_stream().awaitTermination()

    loaded_df = (
        spark.table(target)
        if job == "append_to_table"
        else read_written_records(spark, target)
    )
    assert_same_rows(loaded_df.select("file_path", "record_no"), [("b/in/1.csv", 1)])
    assert_same_rows(log.read().select("outcome"), [("missing",), ("loaded",)])


def test_valid_newer_reupload_replaces_existing_records(spark, tmp_path, work, options):
    def start_stream():
        stream = stream_parquet(spark, str(tmp_path / "notices"))
        store = str(tmp_path / "store")
        job_args = (store, "in", work.path("out"), work.table("log"))
        return uploads.replace_on_reupload(stream, options, *job_args)

    versions = [
        (1, 'n\n"', ""),
        (2, "n\na\nb", "ab"),
        (4, "n\nc", "c"),
        (3, "n\nd", "c"),
    ]
    versions.append((5, "n", ""))
    for notice_id, (day, content, expected) in enumerate(versions):
        put_files(tmp_path / "store", {"b/in/1.csv": content})
        os.utime(
            tmp_path / "store/b/in/1.csv", (0, make_march_timestamp(day).timestamp())
        )
        rows = [make_upload_notice(notice_id, "in/1.csv")]
        write_table(
            tmp_path / "notices" / f"{notice_id}.parquet", "upload_notices", rows
        )
        if day == 4:
            with fail_on_nth_call(CsvFolder, "write"), pytest.raises(
                StreamingQueryException
            ):
                start_stream().awaitTermination()
        start_stream().awaitTermination()
        written_df = read_written_records(spark, work.path("out"))
        assert_same_rows(written_df.selectExpr("fields[0]"), zip(expected))


def test_each_newer_upload_overwrites_the_snapshot(spark, tmp_path, work, options):
    store = put_files(
        tmp_path / "store", {f"b/in/{n}.csv": f"n\n{n}" for n in (1, 2, 3)}
    )
    job_args = (options, store, "in", str(tmp_path / "out"), work.table("history"))
    for notice_id, expected_id in ((2, 2), (1, 2), (3, 3)):
        rows = [make_upload_notice(notice_id, f"in/{notice_id}.csv")]
        write_table(
            tmp_path / "notices" / f"{notice_id}.parquet", "upload_notices", rows
        )
        stream = stream_parquet(spark, str(tmp_path / "notices"))
        uploads.keep_latest_upload(stream, *job_args).awaitTermination()
        assert (
            tmp_path / "out" / "latest.csv"
        ).read_text() == f"n,tag\n{expected_id},ingested\n"


def test_customer_snapshot_recovers_from_crash_before_history_write(
    spark, tmp_path, work, options
):
    store = put_files(
        tmp_path / "store", {"crm/1.csv": "名前,年齢\n表,3".encode("shift_jis")}
    )
    rows = [(1, make_march_timestamp(1), [make_notice_entry("crm", "1.csv")])]
    source = write_table(tmp_path / "notices.parquet", "customer_notices", rows)

    def run_stream():
        job_args = (options, store, str(tmp_path / "out"), work.table("history"), 1)
        customers.keep_latest_customers(
            stream_parquet(spark, source), *job_args
        ).awaitTermination()

    with fail_on_nth_call(Table, "append"), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert (tmp_path / "out/crm/latest.csv").read_text(
        "utf-8"
    ) == "row_index,名前\n0,表\n"
    history_row = (make_march_timestamp(1), 1, "crm/1.csv", "crm/latest.csv")
    assert_same_rows(spark.table(work.table("history")), [history_row])


def test_extract_first_columns_processes_every_notice_entry(
    spark, tmp_path, work, options
):
    content = "顧客 Id,名前,年齢\r\n007,表 ｿ,3\r\n8\r\n".encode("shift_jis")
    store = put_files(tmp_path / "store", {"crm/1.csv": content})
    entries = [make_notice_entry("crm", "gone.csv"), make_notice_entry("crm", "1.csv")]
    source = write_table(
        tmp_path / "notices.parquet",
        "customer_notices",
        [(1, make_march_timestamp(1), entries)],
    )

    def start_stream():
        job_args = (options, store, str(tmp_path / "out"), work.table("log"), 2)
        stream = stream_parquet(spark, source)
        return customers.extract_first_columns(stream, *job_args, every_entry=True)

    run_stream_until_crash(start_stream, write=1)
    start_stream().awaitTermination()
    written = [path.read_text("utf-8") for path in tmp_path.glob("out/crm/*/*")]
    assert written == ["row_index,顧客 Id,名前\n0,007,表 ｿ\n1,8,\n"]
    log_df = arrival_log(spark, work.table("log")).read().drop("batch")
    assert_same_rows(log_df, [("crm/1.csv", "loaded"), ("crm/gone.csv", "missing")])


def test_late_customer_file_does_not_overwrite_newer_records(
    spark, tmp_path, work, options
):
    def start_stream():
        tables = (work.table("customers"), work.table("log"))
        return customers.upsert_customers(spark, options, str(tmp_path), *tables)

    def write_customer_file(name, day, records):
        put_files(tmp_path, {name: f"顧客 Id,名前\n{records}".encode("shift_jis")})
        os.utime(tmp_path / name, (0, make_march_timestamp(day).timestamp()))

    write_customer_file("new.csv", 30, "1,新\n2,残")
    run_stream_until_crash(start_stream, write=2)
    start_stream().awaitTermination()
    write_customer_file("_old.csv", 1, "1,旧\n3,追")
    write_customer_file("cut.csv", 31, '1,"壊')
    put_files(tmp_path, {"empty.csv": ""})
    start_stream().awaitTermination()

    customers_df = customers.open_current_customers_table(
        spark, work.table("customers")
    ).read()
    assert_same_rows(
        customers_df.select("customer_id", "name"),
        [("1", "新"), ("2", "残"), ("3", "追")],
    )
    log_df = arrival_log(spark, work.table("log")).read().drop("batch")
    loaded = [("new.csv", "loaded"), ("_old.csv", "loaded")]
    assert_same_rows(
        log_df, [*loaded, ("cut.csv", "open_quote"), ("empty.csv", "no_header")]
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, work):
    def write_events(user):
        rows = [
            (FIRST, user_id, None, None, None, None) for user_id in ("a", user, None)
        ]
        write_table(tmp_path / "staged.parquet", "work_events", rows)
        (tmp_path / "staged.parquet").rename(tmp_path / "inbox" / f"{user}.parquet")

    (tmp_path / "inbox").mkdir()
    write_events("a")
    stream = stream_parquet(spark, str(tmp_path / "inbox"))
    options = StreamOptions(work.path("checkpoint"), every="100 milliseconds")
    query = events.list_active_users(stream, options, work.table("active"))
    try:
        query.processAllAvailable()
        write_events("b")
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(spark.table(work.table("active")), [(FIRST, "a"), (FIRST, "b")])
