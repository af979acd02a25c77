"""Tests that reads match between folders and packed tables, and between split and whole files."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from dayloom.errors import JobError
from dayloom.functions.charsets import SHIFT_JIS, UTF_8
from dayloom.jobs.file_stores import pack_files, unpack_files
from dayloom.plans import csv_reports
from dayloom.plans.customers import indexed_first_columns
from dayloom.schemas import INT, optional
from dayloom.session import session_settings
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sinks.files import write_files
from dayloom.sources.csv_files import (
    fetch_csv_files,
    file_outcomes,
    read_csv_files,
    reassemble_records,
    parse_text_records,
)
from dayloom.sources.files import open_store
from dayloom.sources.listing import list_folder
from dayloom.sources.parts import cut_lines, cut_raw_records, cut_unnumbered
from dayloom.sources.sizing import MAX_WHOLE_BYTES_SETTING
from dayloom.sources.text import explode_file_lines, read_lines
from tests import brute_force
from tests.helpers import assert_same_rows, put_files
from tests.odd_tables import EDGE_CASE_FILE_NAMES, BOM


def generate_random_csv_files(charset):
    """Generate valid and malformed CSV files with randomly placed quotes and line breaks."""
    rng, files = random.Random(7), {}
    tokens = ["表", "ab", ",", "\n", "\n", "\r\n", "\r", '"', '""']
    tokens += [',"x\n\ny"', '\n"p\nq,""\n"', "z" * 25]
    for file_no in range(150):
        header = rng.choice(
            ["a,b,c,d,e\n", "\n" * 20 + '"a\n' + "a" * 12 + '\n",b,c,d\r\n', ""]
        )
        bom = BOM if charset == UTF_8 and file_no % 4 == 0 else ""
        text = bom + header + "".join(rng.choices(tokens, k=rng.randint(1, 25)))
        files[f"{file_no}.csv"] = text.encode(charset) + (
            b"\x95" if file_no % 25 == 0 else b""
        )
    return {**files, "blank.csv": b"\r\n" * 30, "small.csv": b"a\n1"}


def test_edge_case_object_names_round_trip_through_folder(spark, tmp_path):
    files = [
        (name, name.encode())
        for name in [*EDGE_CASE_FILE_NAMES, "plain/file 1.csv", "/rooted"]
    ]
    folder = tmp_path / "a b+c%20" / "store"
    write_files(
        spark.createDataFrame(files, "file_path string, content binary"), str(folder)
    )
    store = open_store(spark, str(folder))

    assert_same_rows(store.read().select("file_path", "content"), files)
    assert_same_rows(
        store.fetch(store.listing().select("file_path")).drop("modified_at"), files
    )
    assert (folder / "plain" / "file 1.csv").is_file()
    assert list(folder.parent.iterdir()) == [folder]


def test_duplicate_rows_produce_single_file(spark, tmp_path):
    duplicates_df = spark.range(0, 2, 1, 1).selectExpr(
        "'a.txt' AS file_path", "'once' AS content"
    )
    write_files(duplicates_df, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["once"]


def test_fetch_returns_null_for_missing_files_and_prevents_path_traversal(
    spark, tmp_path
):
    put_files(
        tmp_path,
        {"outside.csv": "no", "store/_odd name.csv": "yes", "store/d/empty": ""},
    )
    expected = [("_odd name.csv", b"yes"), ("d/empty", b"")]
    expected += [
        (name, None) for name in ("gone.csv", "d", "../outside.csv", "d/empty/x", "a\0")
    ]
    paths_df = spark.createDataFrame(expected, "file_path string, content binary").drop(
        "content"
    )
    fetched = open_store(spark, str(tmp_path / "store")).fetch(paths_df)
    assert_same_rows(fetched.drop("modified_at"), expected)


def test_pack_unpack_round_trip_preserves_bytes(spark, tmp_path):
    files = {"a/one.txt": b"\xff\r\n", "two.csv.gz": b"not really gzip"}
    packed_path = str(tmp_path / "files.parquet")
    folder = put_files(tmp_path / "in", files)
    with pytest.raises(JobError, match="two.csv.gz"):
        pack_files(spark, folder, packed_path, max_bytes=10)
    pack_files(spark, folder, packed_path)
    unpack_files(spark, packed_path, str(tmp_path / "out"))
    assert {name: (tmp_path / "out" / name).read_bytes() for name in files} == files


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_listing_skips_only_metadata_and_temporary_files(
    spark, tmp_path, entries_per_task
):
    files = {
        "a.csv": "1",
        "_b.csv": "22",
        ".c": "333",
        "_d/e/f.csv": "4",
        "g/empty.csv": "",
    }
    ignored_paths = [
        "_SUCCESS",
        "g/.part-0.crc",
        "_temporary/0/part-0",
        "." + "0f" * 16,
    ]
    folder = "file:" + put_files(tmp_path, files | dict.fromkeys(ignored_paths, "x"))
    listing = list_folder(spark, folder, entries_per_task).drop("modified_at")
    assert_same_rows(listing, [(name, len(text)) for name, text in files.items()])
    with pytest.raises(JobError, match="does not exist"):
        open_store(spark, f"{folder}/absent").read()


def test_packed_table_with_sizes_splits_large_files(spark, tmp_path, tiny_parts):
    files = {"big": "line\n" * 9, "small": "x"}
    packed_path = str(tmp_path / "files.parquet")
    pack_files(spark, put_files(tmp_path / "in", files), packed_path)
    parts = open_store(spark, packed_path).read(cut_lines)
    assert_same_rows(parts.groupBy("file_path").count(), [("big", 5), ("small", 1)])


def test_modification_time_is_utc(spark, tmp_path):
    folder = put_files(tmp_path, {"a.txt": "abc"})
    os.utime(tmp_path / "a.txt", (0, 1710037800))
    expected = [("a.txt", datetime(2024, 3, 10, 2, 30), 3)]
    assert_same_rows(open_store(spark, folder).listing(), expected)


def test_large_file_lines_match_reference(spark, tmp_path, tiny_parts):
    files = {
        name: text.decode(errors="ignore")
        for name, text in generate_random_csv_files(UTF_8).items()
    }
    folder = put_files(tmp_path, files)
    expected = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(brute_force.lines_of(text), 1)
    ]
    numbered_lines = explode_file_lines(open_store(spark, folder).read(cut_lines))
    assert_same_rows(numbered_lines.select("file_path", "line_no", "line"), expected)
    assert_same_rows(read_lines(spark, folder), [(line,) for _, _, line in expected])


def test_large_file_is_split_across_partitions(spark, tmp_path, tiny_parts):
    put_files(tmp_path, {"big.txt": "line\n" * 200})
    parts = open_store(spark, str(tmp_path / "big.txt")).read(cut_unnumbered)
    partition_sizes = (
        parts.groupBy(spark_partition_id()).agg(F.sum(length("content"))).collect()
    )
    assert sum(size for _, size in partition_sizes) == 1000
    assert len(partition_sizes) > 1 or spark.sparkContext.defaultParallelism == 1


@pytest.mark.parametrize("charset", [UTF_8, SHIFT_JIS])
def test_large_file_records_and_parse_errors_match_reference(
    spark, tmp_path, tiny_parts, charset
):
    files = generate_random_csv_files(charset)
    folder = put_files(tmp_path, files)
    expected_outcomes, expected_rows = [], []
    for name, content in files.items():
        error, header, rows = brute_force.parse(content, charset)
        expected_outcomes.append((name, error or "loaded"))
        for record_no, row in enumerate(rows, 1):
            expected_rows.append(
                (name, record_no, header, brute_force.pad_row(row, len(header)))
            )
    assert len({outcome for _, outcome in expected_outcomes}) == 5

    paths_df = spark.createDataFrame([(name,) for name in files], "file_path string")
    scanned_df = read_csv_files(spark, folder, charset)
    for parsed in (scanned_df, fetch_csv_files(paths_df, folder, charset)):
        assert_same_rows(file_outcomes(parsed), expected_outcomes)
        actual = parse_text_records(parsed).select(
            "file_path", "record_no", "header", "fields"
        )
        assert_same_rows(actual, expected_rows)


def test_large_file_raw_records_match_reference(spark, tmp_path, tiny_parts):
    files = {
        name: text.decode(errors="ignore")
        for name, text in generate_random_csv_files(UTF_8).items()
    }
    expected = [
        (name, record_no, record.first_line, record.raw, record.closed)
        for name, text in files.items()
        for record_no, record in enumerate(
            brute_force.split_records(text.removeprefix(BOM))
        )
    ]
    parts = open_store(spark, put_files(tmp_path, files)).read(cut_raw_records)
    assert_same_rows(reassemble_records(parts).drop("last_line"), expected)


def test_reports_aggregate_across_parts_of_large_file(spark, tmp_path, tiny_parts):
    folder = put_files(tmp_path, {"f.csv": "n,m\n" + "10,1.5\n" * 20 + "x\n"})
    parsed = read_csv_files(spark, folder)

    assert_same_rows(
        csv_reports.preview_records(parsed, 2).select("record_no"), [(1,), (2,)]
    )
    assert_same_rows(
        csv_reports.detect_header_drift(parsed, ["n"]).select("files", "records"),
        [(1, 21)],
    )
    expected_types = [("f.csv", 1, "n", "string", 21), ("f.csv", 2, "m", "double", 20)]
    assert_same_rows(csv_reports.infer_types(parsed), expected_types)
    validation_report = csv_reports.validate_files(parsed, optional(n=INT)["n"])
    assert_same_rows(validation_report, [("f.csv", "sound", 2, 21, 1, 1)])


def test_reruns_with_different_splits_write_each_record_once(
    spark, tmp_path, tiny_parts
):
    output = CsvFolder(spark, str(tmp_path / "out"))
    part_like_path = "f.csv/000001.csv"
    other = spark.createDataFrame(
        [(part_like_path, "n\nown")], "file_path string, content string"
    )
    write_files(other, str(tmp_path / "in"))

    for n_rows, max_whole_bytes, n_files in (
        (30, 9, 9),
        (12, 9, 3),
        (20, 999, 1),
        (0, 9, 1),
    ):
        text = "n\n" + "".join(f"{n}\n" for n in range(n_rows))
        with session_settings(spark, {MAX_WHOLE_BYTES_SETTING: str(max_whole_bytes)}):
            parsed = read_csv_files(spark, put_files(tmp_path / "in", {"f.csv": text}))
        output.write(indexed_first_columns(parsed, 3))

        expected = [("f.csv", n + 1, [str(n)] * 2) for n in range(n_rows)]
        actual = parse_text_records(output.read()).select(
            "file_path", "record_no", "fields"
        )
        assert_same_rows(actual, [*expected, (part_like_path, 1, ["0", "own"])])
        parts = [
            path.read_text().splitlines()
            for path in sorted(tmp_path.glob("out/f.csv/*"))
        ]
        assert [part[0] for part in parts if part] == ["row_index,n"] * n_files
        assert [line for part in parts for line in part[1:]] == [
            f"{n},{n}" for n in range(n_rows)
        ]
