"""Tests for catalog table write modes and the shared workspace."""

from datetime import date
from types import SimpleNamespace

import pytest

from dayloom.errors import JobError, SchemaMismatch, TableExists
from dayloom.jobs.warehouse import append_delivery
from dayloom.schemas import DATE, INT, STRING, concat_schemas, optional, required
from dayloom.session import session_settings
from dayloom.sinks.keyed_table import KeyedTable
from dayloom.sinks.tables import Table
from dayloom.workspace import materialize, get_shared_dir
from tests.helpers import SimulatedCrash, assert_same_rows, fail_on_nth_call

NOTE_SCHEMA = concat_schemas(required(dt=DATE, n=INT), optional(note=STRING))
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), "dt date, n int, note string")


@pytest.fixture
def table(spark, work):
    notes_table = Table(
        spark, work.table("notes"), NOTE_SCHEMA, ("dt",)
    ).create_if_absent()
    notes_table.append(notes(spark, (MONDAY, 1, None), (TUESDAY, 2, "b")))
    return notes_table


def test_append_resolves_columns_by_name_and_preserves_existing_rows(spark, table):
    table.append(notes(spark, (MONDAY, 1, None)).select("note", "n", "dt"))
    assert_same_rows(
        table.read(), [(MONDAY, 1, None), (MONDAY, 1, None), (TUESDAY, 2, "b")]
    )


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace_partitions(notes(spark, (TUESDAY, 3, "c")))
    table.replace_partitions(notes(spark))
    assert_same_rows(table.read(), [(MONDAY, 1, None), (TUESDAY, 3, "c")])


def test_replace_partitions_does_not_overwrite_unpartitioned_table(spark, work):
    unpartitioned = Table(spark, work.table("flat"), NOTE_SCHEMA)
    unpartitioned.create(notes(spark, (MONDAY, 1, None)))
    with pytest.raises(Exception, match="(?i)partition"):
        Table(spark, unpartitioned.name, NOTE_SCHEMA, ("dt",)).replace_partitions(
            notes(spark, (TUESDAY, 3, "c"))
        )
    assert_same_rows(unpartitioned.read(), [(MONDAY, 1, None)])


def test_replace_overwrites_rows_and_schema(spark, table):
    Table(spark, table.name, optional(word=STRING)).replace(
        spark.sql("SELECT 'new' AS word")
    )
    assert_same_rows(spark.table(table.name), [("new",)])


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("n = 2"))
    assert_same_rows(table.read(), [(TUESDAY, 2, "b")])


def test_table_from_previous_session_is_recovered(spark, work):
    appended, replaced = (
        Table(spark, work.table(name), NOTE_SCHEMA, ("dt",)) for name in ("a", "b")
    )
    for name in ("a", "b"):
        notes(spark, (MONDAY, 1, None)).write.parquet(
            work.path(f"warehouse/{name}"), None, "dt"
        )

    appended.create_if_absent().append(notes(spark, (TUESDAY, 2, "b")))
    assert_same_rows(appended.read(), [(MONDAY, 1, None), (TUESDAY, 2, "b")])
    for n in (2, 3):
        replaced.replace(notes(spark, (TUESDAY, n, "b")))
    assert_same_rows(replaced.read(), [(TUESDAY, 3, "b")])


def test_create_raises_if_table_exists(spark, table):
    with pytest.raises(TableExists):
        table.create(notes(spark, (MONDAY, 9, "x")))
    assert table.read().count() == 2


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace_partitions, Table.replace]
)
def test_null_in_required_column_aborts_write(spark, table, write):
    with pytest.raises(Exception, match="required column n is null"):
        write(table, notes(spark, (MONDAY, 5, "fine"), (MONDAY, None, "x")))
    assert_same_rows(table.read(), [(MONDAY, 1, None), (TUESDAY, 2, "b")])


@pytest.mark.parametrize(
    "columns", [["dt", "n"], ["dt", "bigint(n) n", "note"], ["*", "1 AS x"]]
)
def test_append_delivery_rejects_schema_mismatch(spark, work, columns):
    with pytest.raises(SchemaMismatch):
        append_delivery(
            notes(spark, (MONDAY, 1, "a")).selectExpr(columns),
            work.table("t"),
            NOTE_SCHEMA,
        )
    assert not spark.catalog.tableExists(work.table("t"))


def test_incomplete_rows_are_quarantined_with_their_null_columns(spark, work):
    delivery_df = notes(spark, (MONDAY, 1, None), (None, None, "a"), (MONDAY, None, ""))
    table = append_delivery(delivery_df, work.table("t"), NOTE_SCHEMA)
    assert_same_rows(table.read(), [(MONDAY, 1, None)])
    quarantined_rows = [(None, None, "a", ["dt", "n"]), (MONDAY, None, "", ["n"])]
    assert_same_rows(spark.table(work.table("t_quarantine")), quarantined_rows)


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_upsert_keeps_latest_row_without_rewriting_files(
    spark, work, max_broadcast_keys
):
    def open_table():
        return KeyedTable(
            spark, work.table("latest"), NOTE_SCHEMA.toNullable(), ["n"], ["dt"]
        )

    open_table().upsert(
        notes(spark, *((MONDAY, n, "old") for n in range(40)), (MONDAY, None, ""))
    )
    original_files = set(open_table().read().inputFiles())
    for update in (
        (TUESDAY, 7, None),
        (TUESDAY, 7, None),
        (MONDAY, 7, "late"),
        (None, 7, "?"),
    ):
        open_table().upsert(notes(spark, update))

    result_df = open_table().read(max_broadcast_keys)
    unchanged_rows = [(MONDAY, n, "old") for n in range(40) if n != 7]
    assert_same_rows(result_df, [(TUESDAY, 7, None), *unchanged_rows])
    assert original_files <= set(result_df.inputFiles())


@pytest.mark.parametrize("base_rows", [1, 100])
def test_compaction_merges_deltas_without_rewriting_large_base(spark, work, base_rows):
    table = KeyedTable(
        spark, work.table("latest"), NOTE_SCHEMA, ["n"], ["dt"], max_deltas=1
    )
    table.upsert(notes(spark, *((MONDAY, n, None) for n in range(base_rows))))
    for n in range(6):
        table.upsert(notes(spark, (TUESDAY, n, None)))
    expected = [
        (TUESDAY if n < 6 else MONDAY, n, None) for n in range(max(6, base_rows))
    ]
    assert_same_rows(table.read(), expected)
    stored = Table.find(spark, work.table("latest")).partitions()
    compacted = table.covered_segments()
    assert len(stored) - len(compacted) <= 2
    assert (min(stored).partition("=")[2] in compacted) == (base_rows == 1)


def test_crash_during_compaction_causes_no_data_loss(spark, work):
    table = KeyedTable(spark, work.table("latest"), NOTE_SCHEMA, ["n"], ["dt"])
    table.upsert(notes(spark, (MONDAY, 1, None), (MONDAY, 2, None)))
    table.upsert(notes(spark, (TUESDAY, 2, None)))
    with fail_on_nth_call(Table, "replace_partitions"), pytest.raises(SimulatedCrash):
        table.compact()
    table.upsert(notes(spark, (MONDAY, 3, None)))
    assert_same_rows(
        table.read(), [(MONDAY, 1, None), (TUESDAY, 2, None), (MONDAY, 3, None)]
    )


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "dayloom.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("dayloom.test", None) is None
