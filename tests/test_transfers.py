"""Tests for bulk transfers of synthetic files on disk: reports, failures and restarts."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from dayloom.errors import JobError
from dayloom.jobs.table_transfers import (
    TableTransferReport,
    prepare_table,
    transfer_into_table,
)
from dayloom.jobs.transfers import (
    TransferReport,
    get_destination_table,
    run_incrementally,
    run_transfers,
)
from dayloom.plans.transfers import Transfer
from dayloom.sinks.tables import Table
from tests.helpers import SimulatedCrash, assert_same_rows, fail_on_nth_call, put_files
from tests.odd_tables import BOM, REQUEST_HEADER, make_request_line


@pytest.fixture
def root(tmp_path):
    files = {
        "daily/1.csv": f"{REQUEST_HEADER}\n{make_request_line('a')}\n\nshort\n{make_request_line('a')}",
        "report/1.csv": f"title\n\n{REQUEST_HEADER}\n{make_request_line('b')}\n",
        "unclaimed.csv": make_request_line("c"),
    }
    return put_files(tmp_path, files)


@pytest.fixture
def transfers(spark, work):
    for name in ("daily", "reports"):
        get_destination_table(spark, work.table(name)).create_if_absent()
    return [
        Transfer("daily", "daily/", work.table("daily"), 1),
        Transfer("report", "report/", work.table("reports"), 3),
    ]


def places(spark, table):
    return spark.table(table).select("file_path", "line_no")


def test_missing_destination_fails_only_its_transfer(spark, root, transfers, work):
    invalid_transfer = Transfer("lost", "daily/", work.table("absent"))
    reports = run_transfers(
        spark, root, [invalid_transfer, *transfers], work.table("rejects")
    )
    assert reports == [
        TransferReport("daily", skipped_lines=2, loaded_lines=2, rejected_lines=1),
        TransferReport("report", skipped_lines=3, loaded_lines=1),
        TransferReport(
            "lost", error=f"table {invalid_transfer.destination_table} does not exist"
        ),
    ]
    assert not spark.catalog.tableExists(invalid_transfer.destination_table)
    rejected = ("daily", "daily/1.csv", 4, "field_count", None, "short")
    assert_same_rows(spark.table(work.table("rejects")), [rejected])


def test_non_incremental_transfer_appends_duplicates_on_rerun(
    spark, root, transfers, work
):
    for _ in range(2):
        run_transfers(spark, root, transfers, work.table("rejects"))
    assert_same_rows(places(spark, work.table("reports")), [("report/1.csv", 4)] * 2)


@pytest.mark.parametrize("failing_write", range(1, 6))
def test_incremental_run_loads_exactly_once_after_crash_at_any_write(
    spark, tmp_path, root, transfers, work, failing_write
):
    def run_job():
        run_incrementally(
            spark, root, transfers, work.table("rejects"), work.table("runs")
        )

    with fail_on_nth_call(Table, "append", failing_write), pytest.raises(
        SimulatedCrash
    ):
        run_job()
    put_files(tmp_path, {"daily/2.csv": f"{REQUEST_HEADER}\n{make_request_line('a')}"})
    run_job()
    run_job()

    expected_daily = [("daily/1.csv", 2), ("daily/1.csv", 5), ("daily/2.csv", 2)]
    assert_same_rows(places(spark, work.table("daily")), expected_daily)
    assert_same_rows(places(spark, work.table("reports")), [("report/1.csv", 4)])
    assert_same_rows(places(spark, work.table("rejects")), [("daily/1.csv", 4)])
    noop_runs = [("daily", 2, 0, 0, 0, 0), ("report", 2, 0, 0, 0, 0)]
    load_runs = [("daily", 1, 2, 3, 3, 1), ("report", 1, 1, 3, 1, 0)]
    assert_same_rows(spark.table(work.table("runs")), load_runs + noop_runs)


def test_empty_and_underscore_prefixed_files_are_ingested(
    spark, tmp_path, transfers, work
):
    content = f"{BOM}{make_request_line('a')}\n{BOM}{make_request_line('b')}"
    files = dict.fromkeys(["x/a.csv", "x/_b.csv", "x/_dir/c.csv"], content) | {
        "x/empty.csv": ""
    }
    job_args = (
        [Transfer("x", "x/", work.table("daily"))],
        work.table("bad"),
        work.table("runs"),
    )
    run_incrementally(spark, put_files(tmp_path, files), *job_args)
    assert_same_rows(spark.table(work.table("runs")), [("x", 1, 4, 0, 6, 0)])
    keys_df = spark.table(work.table("daily")).select("unique_key")
    assert_same_rows(keys_df, zip(["a", BOM + "b"] * 3))


def test_transfer_into_table_maps_fields_by_position(spark, tmp_path, work):
    text = 'title\nn,day,outcome\n1,2024-03-01,"a\nb"\n999,,\n2\n,,\n3,,"cut'
    folder = put_files(tmp_path, {"a.csv": text, "latin.csv": b"\xe9"})
    name = work.table("t")
    with pytest.raises(JobError, match="does not exist"):
        transfer_into_table(spark, folder, name)

    schema = StructType.fromDDL("n tinyint, day date, outcome string")
    table = prepare_table(spark, name, schema, "orc")
    for _ in range(2):
        report = transfer_into_table(spark, folder, name, skip_rows=2)
        assert report == TableTransferReport(name, 2, 3, 1)
    loaded = [("a.csv", 1, 1, date(2024, 3, 1), "a\nb"), ("a.csv", 4, None, None, None)]
    assert_same_rows(table.read(), loaded * 2)
    assert all(path.endswith(".orc") for path in table.read().inputFiles())
    rejected = [
        (2, "bad_value", "n"),
        (3, "field_count", None),
        (5, "open_quote", None),
    ]
    assert_same_rows(
        spark.table(f"{name}_quarantine").drop("file_path", "record"), rejected * 2
    )
    assert_same_rows(spark.table(f"{name}_report"), [("latin.csv", "undecodable")])
