"""Tests that retries after mid-task failures, such as executor loss, do not affect results."""

import pytest
from pyspark import TaskContext

from dayloom.operators.combine import combine
from dayloom.operators.row_index import with_row_index
from dayloom.plans.active_users import PAID_FREE_COUNTER
from dayloom.schemas import BIGINT, required
from dayloom.session import session_settings
from dayloom.sinks.files import write_files, write_lines
from dayloom.sinks.keyed_table import KeyedTable
from tests.helpers import assert_same_rows

NUM_ROWS = 300


@pytest.fixture
def flaky(spark):
    """Yield a range DataFrame whose tasks each fail their first attempt after emitting all rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        yield spark.range(0, NUM_ROWS, 1, 3).mapInArrow(fail_once, "id bigint")


def test_files_are_written_once(flaky, tmp_path):
    write_files(
        flaky.selectExpr("id || '.txt' file_path", "string(id) content"), str(tmp_path)
    )
    written = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert written == {f"{n}.txt": str(n) for n in range(NUM_ROWS)}


def test_lines_are_written_and_counted_once(flaky, tmp_path):
    assert (
        write_lines(flaky.selectExpr("string(id)"), str(tmp_path / "out")) == NUM_ROWS
    )
    lines = "".join(path.read_text() for path in tmp_path.glob("out/part-*")).split()
    assert sorted(map(int, lines)) == list(range(NUM_ROWS))


def test_row_index_stays_contiguous(flaky):
    assert_same_rows(with_row_index(flaky, ["id"]), [(n, n) for n in range(NUM_ROWS)])


def test_combiner_counts_each_row_once(flaky):
    df = flaky.selectExpr("id < 100 AS is_paid_user", "1L AS events")
    assert_same_rows(combine(df, PAID_FREE_COUNTER), [(True, 100, NUM_ROWS - 100)])


def test_upsert_keeps_one_row_per_key(spark, flaky, work):
    table = KeyedTable(
        spark, work.table("t"), required(k=BIGINT, id=BIGINT), ["k"], ["id"]
    )
    table.upsert(flaky.selectExpr("id div 100 AS k", "id"))
    assert_same_rows(table.read(), [(0, 99), (1, 199), (2, 299)])
    table.upsert(flaky.selectExpr("id div 150 AS k", "id"))
    assert_same_rows(table.read(), [(0, 149), (1, 299), (2, 299)])
