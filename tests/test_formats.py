"""Tests for line, CSV, typed value and JSON Lines parsing against independent reference parsers.

All malformed input in this module is synthetic.
"""

import io
import itertools
import json
import random
from csv import reader as standard_reader
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, size

from dayloom.errors import InvalidRunDate, SchemaMismatch
from dayloom.functions import csv
from dayloom.functions.charsets import SHIFT_JIS, UTF_8, WINDOWS_31J, decode
from dayloom.functions.dates import parse_run_date
from dayloom.functions.text import split_lines
from dayloom.functions.values import parse_value
from dayloom.schemas import BIGINT, BINARY, BOOLEAN, DOUBLE, INT, TIMESTAMP
from dayloom.sources.csv_files import (
    parse_files,
    reassemble_records,
    parse_text_records,
)
from dayloom.sources.event_log import parse_events, parse_user_ids
from tests import brute_force
from tests.helpers import assert_same_rows, to_multiset

ALL_SHORT_TEXTS = [
    "".join(characters)
    for length in range(7)
    for characters in itertools.product('a,"\r\n', repeat=length)
]


def make_single_column_df(spark, name, values):
    return spark.createDataFrame(pa.table({name: values})).repartition(8)


@pytest.fixture(scope="module")
def short_files(spark):
    return make_single_column_df(spark, "content", ALL_SHORT_TEXTS).withColumn(
        "file_path", col("content")
    )


def test_short_text_lines_match_reference(short_files):
    lines = short_files.select("content", split_lines(col("content")))
    assert_same_rows(
        lines, [(text, brute_force.lines_of(text)) for text in ALL_SHORT_TEXTS]
    )


def test_short_text_parse_errors_and_headers_match_reference(short_files):
    expected = [(text, *brute_force.parse(text)[:2]) for text in ALL_SHORT_TEXTS]
    assert_same_rows(
        parse_files(short_files).select("file_path", "fault", "header"), expected
    )


def test_short_text_fields_match_reference(short_files):
    expected = []
    for text in ALL_SHORT_TEXTS:
        _, header, rows = brute_force.parse(text)
        for record_no, row in enumerate(rows, 1):
            expected.append((text, record_no, brute_force.pad_row(row, len(header))))
    records = parse_text_records(parse_files(short_files))
    assert_same_rows(records.select("file_path", "record_no", "fields"), expected)


def test_short_text_raw_records_match_reference(short_files):
    expected = [
        (text, record_no, record.first_line, record.raw, record.closed)
        for text in ALL_SHORT_TEXTS
        for record_no, record in enumerate(brute_force.split_records(text))
    ]
    assert_same_rows(reassemble_records(short_files).drop("last_line"), expected)


def test_formatted_records_round_trip(short_files):
    single = array("content")
    multi = array("content", lit(None), "content")
    formatted = short_files.select(
        "content", csv.format_record(single), csv.format_record(multi)
    )
    for text, *records in formatted.collect():
        actual = [
            record.fields
            for record in brute_force.split_records("\n".join(records) + "\n")
        ]
        assert actual == [[text], [text, "", text]]


@pytest.fixture(scope="module")
def records():
    """Map each raw record in the short texts to its fields, skipping those with unclosed quotes."""
    all_records = (
        record for text in ALL_SHORT_TEXTS for record in brute_force.split_records(text)
    )
    return {record.raw: record.fields for record in all_records if record.closed}


def test_short_record_field_counts_match_reference(spark, records):
    counts = make_single_column_df(spark, "raw", list(records)).select(
        "raw", csv.count_fields(col("raw"))
    )
    assert_same_rows(counts, [(raw, len(fields)) for raw, fields in records.items()])


@pytest.mark.parametrize("width", [1, 2, 3])
def test_resized_records_are_standard_csv(spark, records, width):
    resized_col = csv.resize_record(col("raw"), lit(width))
    for raw, resized in (
        make_single_column_df(spark, "raw", list(records))
        .select("raw", resized_col)
        .collect()
    ):
        actual = list(
            standard_reader(io.StringIO(f"{resized},end", newline=""), strict=True)
        )
        assert actual == [[*(records[raw] + [""] * width)[:width], "end"]]


def test_huge_fields_and_wide_records_do_not_overflow_stack(spark):
    field = 'say "hi",\n' * 200_000
    text = (
        ",".join("h" * 5_000)
        + '\n"'
        + field.replace('"', '""')
        + '"\n'
        + "x\n" * 100_000
    )
    parsed = parse_files(make_single_column_df(spark, "content", [text]))
    first_record = csv.split_fields(col("records")[0])
    assert to_multiset(
        parsed.select("fault", size("records"), first_record)
    ) == to_multiset([(None, 100_001, [field])])


def test_parse_value_requires_strict_format(spark):
    texts = ["0", "-0", "007", "0" * 40, "+1", " 1", "1 ", "1\n", "１", "1_0"]
    texts += ["--1", "-", "0x1", "1L"]
    texts += [
        str(n) for power in (31, 63) for n in (2**power - 1, 2**power, -(2**power) - 1)
    ]
    texts += [
        "1.5",
        "1.",
        ".5",
        "1e3",
        "1E-3",
        "1e+3",
        "1e",
        "1e999",
        "-1e999",
        "NaN",
        "inf",
        "1d",
    ]
    texts += [
        "true",
        "FALSE",
        "tRuE",
        "t",
        "yes",
        "falſe",
        "2024-02-29",
        "2024-2-29 00:00:00",
    ]
    texts += [
        f"{day} 02:30:00"
        for day in ("2024-02-29", "2023-02-29", "2024-03-10", "0000-01-01")
    ]
    texts += [
        f"2024-01-01{time}"
        for time in (" 24:00:00", " 23:59:60", "T00:00:00", " 00:00:00Z")
    ]
    dtypes = (INT, BIGINT, DOUBLE, BOOLEAN, TIMESTAMP)
    values = [parse_value(col("text"), dtype) for dtype in dtypes]
    expected = [
        (t, *(brute_force.value_of(t, d.simpleString()) for d in dtypes)) for t in texts
    ]
    assert_same_rows(
        make_single_column_df(spark, "text", texts).select("text", *values), expected
    )


def test_parse_value_rejects_unsupported_type(spark):
    with pytest.raises(SchemaMismatch, match="binary"):
        parse_value(col("text"), BINARY)


def test_decode_returns_null_instead_of_replacement_characters(spark):
    contents = [
        "表ｿ".encode("shift_jis"),
        "①髙".encode("cp932"),
        "表".encode("shift_jis")[:1],
        None,
    ]
    decoded = [
        decode(col("content"), charset) for charset in (UTF_8, SHIFT_JIS, WINDOWS_31J)
    ]
    expected = [
        (None, "表ｿ", "表ｿ"),
        (None, None, "①髙"),
        (None, None, None),
        (None, None, None),
    ]
    assert_same_rows(
        make_single_column_df(spark, "content", contents).select(decoded), expected
    )


def parse_line_strictly(line):
    """Parse a line as a strict JSON object and return ``(is_bad, user_pseudo_id)``."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return True, None
    if not isinstance(value, dict):
        return True, None
    user_id = value.get("user_pseudo_id")
    return False, str(user_id) if type(user_id) in (str, int) else None


@pytest.mark.parametrize("parse", [parse_user_ids, parse_events])
def test_fuzzed_json_lines_match_strict_parser(spark, parse):
    ids = [
        '"u1"',
        "12",
        "-0",
        "9" * 45,
        "1.0",
        "1e400",
        '"1.0"',
        "true",
        '"true"',
        '"{"',
        "[1]",
    ]
    ids += ['{"a":1,"a":2}', "NaN", "null", '"a","user_pseudo_id":"b"', '"\\u0041\\n"']
    other_fields = (
        '"device":{"platform":"x"},"event_params":[{"key":"k"}],"event_timestamp":5'
    )
    seed_lines = [f'{{"user_pseudo_id":{user_id},{other_fields}}}' for user_id in ids]
    seed_lines += [f'{{{other_fields},"user_pseudo_id":{user_id}}}' for user_id in ids]
    seed_lines += ["{}", " {\t} ", '{"a":{}} ']
    rng, lines = random.Random(1), list(seed_lines)
    for _ in range(25_000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(line))
            delete_count = rng.choice([0, 0, 1, 1, 9, 500])
            insertion = rng.choice(["", *"{}[],:\"'\\ \t0/", "{}", "]}"])
            line = line[:offset] + insertion + line[offset + delete_count :]
        lines.append(line)
    parsed = parse(make_single_column_df(spark, "line", lines)).select(
        "line", "is_bad", "user_pseudo_id"
    )
    assert_same_rows(parsed, [(line, *parse_line_strictly(line)) for line in lines])


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_fields = [
        '"event_timestamp":"12"',
        f'"event_timestamp":{2**63 - 1}',
        f'"event_timestamp":{2**64}',
        '"event_params":[1,{"key":"k"},[2]]',
        '"device":[{"event_name":"inner"}]',
    ]
    lines = [
        f'{{"user_pseudo_id":"u",{field},"event_name":"kept"}}'
        for field in invalid_fields
    ]
    events = parse_events(make_single_column_df(spark, "line", lines))
    actual = events.select("is_bad", "user_pseudo_id", "event_timestamp", "event_name")
    assert_same_rows(actual, [(False, "u", None, "kept")] * len(invalid_fields))


def test_event_time_is_utc_regardless_of_session_time_zone(spark):
    events = parse_events(
        make_single_column_df(spark, "line", ['{"event_timestamp":1710037800000001}'])
    )
    assert events.first().event_timestamp == datetime(2024, 3, 10, 2, 30, 0, 1)


def test_parse_run_date():
    assert (
        parse_run_date("20240229") == parse_run_date("2024-02-29") == date(2024, 2, 29)
    )
    for text in (
        "20230229",
        "2024313",
        "00000101",
        "2024-W01-1",
        "２０２４０３０５",
        "20240301\n",
        "",
    ):
        with pytest.raises(InvalidRunDate):
            parse_run_date(text)
