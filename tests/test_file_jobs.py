"""Tests for the text and CSV batch jobs on real directories. All file contents are synthetic."""

import csv
from datetime import datetime

import pytest

from dayloom.errors import SchemaMismatch, TableExists
from dayloom.functions.charsets import WINDOWS_31J
from dayloom.jobs import text
from dayloom.jobs.csv_tables import export_csv, export_pivot, load_csv_table
from dayloom.jobs.customers import replace_master, transcode
from dayloom.jobs.snapshots import INITIAL_CANDIDATE_LIMIT, publish_latest_upload
from dayloom.jobs.uploads import load_any_schema, load_into_new_table
from dayloom.operators.pivot import Pivot
from dayloom.plans.uploads import Tag
from dayloom.schemas import BIGINT, STRING, TIMESTAMP, optional
from dayloom.sinks.tables import Table
from dayloom.sources.tables import read_table
from tests.helpers import assert_same_rows, put_files

NOTICE_SCHEMA = optional(
    notice_id=BIGINT,
    notified_at=TIMESTAMP,
    bucket=STRING,
    name=STRING,
    content_type=STRING,
)


def read_output_lines(folder):
    content = b"".join(path.read_bytes() for path in folder.glob("part-*"))
    assert content.endswith(b"\n")
    return sorted(content.decode().split("\n")[:-1])


def notices(spark, *rows):
    notice_rows = [
        (day, datetime(2024, 3, day), "b", name, "text/csv") for day, name in rows
    ]
    return spark.createDataFrame(notice_rows, NOTICE_SCHEMA)


def test_text_jobs_on_single_file(spark, tmp_path):
    source = put_files(tmp_path, {"in.txt": "one\r\nbanana\n\nTWO A"}) + "/in.txt"

    assert text.append_suffix(spark, source, str(tmp_path / "1"), "!") == 4
    assert read_output_lines(tmp_path / "1") == ["!", "TWO A!", "banana!", "one!"]
    assert (
        text.replace_matching_lines(
            spark, source, str(tmp_path / "2"), "a", "found", "!"
        )
        == 4
    )
    assert read_output_lines(tmp_path / "2") == ["!", "TWO A!", "found!", "one!"]
    assert text.copy_lines(spark, source, str(tmp_path / "3")) == 4
    assert read_output_lines(tmp_path / "3") == ["", "TWO A", "banana", "one"]


def test_text_job_does_not_overwrite_existing_output(spark, tmp_path):
    put_files(tmp_path, {"in/a.txt": "x", "out/precious.txt": "kept"})
    with pytest.raises(Exception, match="already exists"):
        text.copy_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (tmp_path / "out" / "precious.txt").read_text() == "kept"


def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, tmp_path, odd_dir
):
    documents = read_table(spark, odd_dir, "documents")
    export_csv(documents.withColumn("doc_id", -documents.doc_id - 1), str(tmp_path))
    export_csv(documents.repartition(3), str(tmp_path))

    csv.field_size_limit(2**30)
    actual = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as f:
            actual += [
                (int(row["doc_id"]), row["text"])
                for row in csv.DictReader(f, strict=True)
            ]
    assert_same_rows(
        actual, [(row.doc_id, row.text or "") for row in documents.collect()]
    )


def test_pivot_export_writes_single_ordered_csv(spark, tmp_path):
    source = spark.range(6).selectExpr("id", "if(id < 2, 'a', 'b') AS kind")
    export_pivot(
        source, Pivot("kind", "'n'", {"total": "sum(id)"}, "id > 0"), str(tmp_path)
    )
    (csv_path,) = tmp_path.glob("*.csv")
    cells = [
        (row["row_label"], row["total"]) for row in csv.DictReader(csv_path.open())
    ]
    assert cells == [("a", "1")] * 2 + [("b", "14")] * 2 + [("", "15")] * 2


def test_csv_load_reports_malformed_files_and_overwrites_table(spark, tmp_path, work):
    load_csv_table(
        spark, put_files(tmp_path / "1", {"old.csv": "id\n1"}), work.table("posts")
    )
    folder = put_files(
        tmp_path / "2", {"good.csv": 'id,text\n2,"a\nb"', "cut.csv": 'id\n"3'}
    )
    put_files(tmp_path / "2", {"_empty.csv": ""})
    table = load_csv_table(spark, folder, work.table("posts"))
    assert_same_rows(table.read().select("id", "text"), [(2, "a\nb")])
    report = spark.table(work.table("posts_report"))
    outcomes = {
        "good.csv": "loaded",
        "cut.csv": "open_quote",
        "_empty.csv": "no_header",
    }
    assert_same_rows(report, outcomes.items())


def test_csv_load_infers_merged_schema_across_files(spark, tmp_path, work):
    folder = put_files(
        tmp_path, {"1.csv": "n,x.y,ok\n1,1,true", "2.csv": "n,x.y,fields\n2,.5,1e3"}
    )
    df = load_csv_table(spark, folder, work.table("inferred")).read()
    expected_types = [
        ("n", "bigint"),
        ("x.y", "string"),
        ("fields", "double"),
        ("ok", "boolean"),
    ]
    assert df.dtypes[2:] == expected_types
    assert_same_rows(
        df, [("1.csv", 1, 1, "1", None, True), ("2.csv", 1, 2, ".5", 1e3, None)]
    )

    put_files(tmp_path, {"3.csv": "N\n3"})
    with pytest.raises(SchemaMismatch, match="several cases"):
        load_csv_table(spark, folder, work.table("inferred"))
    with pytest.raises(SchemaMismatch, match="over 3"):
        load_csv_table(spark, folder, work.table("inferred"), max_columns=3)
    assert df.count() == 2


def test_customer_master_accepts_charset_and_column_mapping(spark, tmp_path, work):
    folder = put_files(tmp_path, {"c.csv": "年齢,名前\n30,髙①\n".encode("cp932")})
    table_name = work.table("customers")

    assert replace_master(spark, folder, table_name).read().count() == 0
    assert_same_rows(spark.table(f"{table_name}_report"), [("c.csv", "undecodable")])

    replace_master(
        spark, folder, table_name, WINDOWS_31J, {"名前": "full_name", "年齢": "age"}
    )
    assert spark.table(table_name).columns == [
        "file_path",
        "record_no",
        "full_name",
        "age",
    ]
    assert_same_rows(spark.table(table_name), [("c.csv", 1, "髙①", 30)])


def test_transcode_quarantines_undecodable_files_unchanged(spark, tmp_path, work):
    folder = put_files(
        tmp_path, {"good": "表\r\n".encode("shift_jis"), "cut": b"ab\x95"}
    )
    decoded, quarantine = transcode(
        spark, folder, work.table("texts"), work.table("bytes")
    )
    assert_same_rows(decoded.read(), [("good", 4, "shift_jis", "表\r\n")])
    assert_same_rows(quarantine.read(), [("cut", 3, b"ab\x95")])


def test_transcode_rejects_undefined_windows_31j_bytes(spark, tmp_path, work):
    files = {hex(byte): b"a%cb" % byte for byte in (0x80, 0xA0, 0xFD, 0xFE, 0xFF)}
    files["utf-16"] = "id,name".encode("utf-16")
    folder = put_files(tmp_path, {**files, "vendor": b"\x87\x40\x87\x80"})
    decoded, quarantine = transcode(
        spark, folder, work.table("texts"), work.table("bytes")
    )
    assert_same_rows(decoded.read(), [("vendor", 4, "windows-31j", "①〝")])
    assert_same_rows(quarantine.read().drop("size_bytes"), files.items())


def test_load_any_schema_creates_table_in_requested_format(spark, tmp_path, work):
    files = {
        "b/in/1": "N,n,File_Path,,é,TAG\n007,x,true,e,1.5,old",
        "b/in/2": "É,n\nNA,-1",
    }
    notices_df = notices(spark, (1, "in/1"), (2, "in/2"))
    job_args = (notices_df, put_files(tmp_path, files), "in", work.table("any"), "orc")
    df = load_any_schema(*job_args).read()
    assert df.columns == [
        "file_path",
        "record_no",
        "n",
        "É",
        "file_path_",
        "_",
        "é_",
        "tag",
    ]
    first_row = ("b/in/1", 1, 7, None, True, "e", 1.5, "ingested")
    assert_same_rows(
        df, [first_row, ("b/in/2", 1, -1, "NA", None, None, None, "ingested")]
    )
    assert Table.find(spark, work.table("any")).file_format == "orc"
    with pytest.raises(TableExists):
        load_any_schema(*job_args)


def test_upload_load_fails_on_existing_table_but_still_writes_csv(
    spark, tmp_path, work
):
    store = put_files(
        tmp_path / "store", {"b/in/1.csv": "city\nA", "b/in/2.csv": 'x,city\n"1,2"'}
    )
    job_args = (
        store,
        "in",
        str(tmp_path / "out"),
        work.table("requests"),
        Tag("origin", "desk"),
    )
    first_batch = notices(
        spark, (1, "in/1.csv"), (2, "in/gone.csv"), (3, "elsewhere/1.csv")
    )
    table = load_into_new_table(first_batch, *job_args)
    outcomes = [("b/in/1.csv", "loaded"), ("b/in/gone.csv", "missing")]
    report = spark.table(work.table("requests_report"))
    assert_same_rows(report, [*outcomes, ("b/elsewhere/1.csv", "wrong_folder")])

    with pytest.raises(TableExists):
        load_into_new_table(notices(spark, (4, "in/2.csv")), *job_args)
    assert_same_rows(table.read().select("city", "origin"), [("A", "desk")])
    assert (
        tmp_path / "out/b/in/1.csv/000000.csv"
    ).read_text() == "city,origin\nA,desk\n"
    assert (
        tmp_path / "out/b/in/2.csv/000000.csv"
    ).read_text() == 'x,city,origin\n"1,2",,desk\n'


def test_snapshot_updates_only_for_newer_valid_upload(spark, tmp_path, work):
    store = put_files(
        tmp_path / "store", {"b/in/1": "n\n1", "b/in/2": "m\n2", "b/in/cut": 'n\n"'}
    )
    output = tmp_path / "out"
    history_table = work.table("history")

    def publish(*rows):
        return publish_latest_upload(
            notices(spark, *rows), store, "in", str(output), history_table
        )

    assert publish((1, "in/cut")) is None
    assert publish((5, "in/1")) == "b/in/1"
    assert (
        publish((4, "in/2"), (6, "in/cut"), (7, "in/gone"), (8, "other/2")) == "b/in/1"
    )
    assert (output / "latest.csv").read_text() == "n,tag\n1,ingested\n"
    assert publish((9, "in/2")) == "b/in/2"
    assert [path.read_text() for path in output.iterdir()] == ["m,tag\n2,ingested\n"]


def test_snapshot_finds_valid_upload_beyond_initial_candidate_limit(
    spark, tmp_path, work
):
    files = {f"b/in/{n}": 'n\n"cut' for n in range(INITIAL_CANDIDATE_LIMIT + 5)}
    store = put_files(tmp_path / "store", {**files, "b/in/0": "n\n0", "b/in/1": "n\n1"})
    rows = [
        (n, datetime(2024, 3, 1), "b", f"in/{n}", "text/csv") for n in range(len(files))
    ]
    job_args = (store, "in", str(tmp_path / "out"), work.table("history"))
    assert (
        publish_latest_upload(spark.createDataFrame(rows, NOTICE_SCHEMA), *job_args)
        == "b/in/1"
    )


def test_snapshot_of_large_upload_is_single_ordered_file(
    spark, tmp_path, work, tiny_parts
):
    store = put_files(
        tmp_path, {"b/in/big": "n\n" + "".join(f'"{n}\n"\n' for n in range(40))}
    )
    job_args = (
        store,
        "in",
        str(tmp_path / "out"),
        work.table("history"),
        Tag("t", 'a,"b"'),
    )
    publish_latest_upload(notices(spark, (1, "in/big")), *job_args)
    expected = "n,t\n" + "".join(f'"{n}\n","a,""b"""\n' for n in range(40))
    assert [path.read_text() for path in (tmp_path / "out").iterdir()] == [expected]
