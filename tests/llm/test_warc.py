import gzip

import pytest

from dayloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import assert_same_rows, put_files
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "page_id bigint, url string, html string"


def record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nX: folded\r\n over\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_with_small_splits(spark, tmp_path, gzip_level):
    # Synthetic page whose HTML is a sequence of well-formed WARC records.
    embedded_warc = (record("response", b"forged") * 40).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        embedded_warc[:-4],
        generate_text(20_000, 0),
        "x" * 999,
        "x" * 999,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (101, None, "é" * 500),
        (103, "a b\r\nc: d", "é" * 500),
        *[(102, "", "é" * 500)] * 2,
    ]
    pages_df = table(spark, [*rows, (None, "no id", "")], SCHEMA)
    write_archives(pages_df, str(tmp_path), gzip_level=gzip_level)

    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path), split_bytes=700), "payload"
    )
    assert_same_rows(
        records_df.select("page_id", "payload", "refers_to"),
        [
            (n, (html or "").encode(), 103 if n in (101, 102) else None)
            for n, _, html in rows
        ],
    )
    assert_same_rows(
        records_df.filter("page_id IN (101, 103)").select("record_type", "url"),
        [("revisit", "about:blank"), ("response", "a%20b%0D%0Ac:%20d")],
    )


def test_reads_external_archives_with_nested_members_and_truncated_records(
    spark, tmp_path
):
    # Synthetic inputs: an archive stored uncompressed inside another, and a truncated archive.
    nested_archive = gzip.compress(record("response", b"inner")) * 20
    outer_members = [
        gzip.compress(record("resource", block), 0)
        for block in (nested_archive, b"after")
    ]
    files = {
        "a b.warc.gz": b"".join(outer_members),
        "cut.warc": record("metadata", b"whole") + record("metadata", b"x" * 900)[:-20],
        "other.txt": record("response", b"not an archive"),
    }
    records_df = read_archives(spark, put_files(tmp_path, files), split_bytes=256)
    assert_same_rows(
        records_df.select("record_type", "payload"),
        [
            ("resource", nested_archive),
            ("resource", b"after"),
            ("metadata", b"whole"),
            ("damaged", None),
        ],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(table(spark, [], SCHEMA), str(tmp_path))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect() == []
    )
