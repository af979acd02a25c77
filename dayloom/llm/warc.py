"""Write pages as WARC archives and read archives of any size in parallel.

Files are read in splits. Within a split, the start of a record is indistinguishable from the same
bytes inside a payload, so each task emits candidate offsets along with their successor offsets.
Only candidates reachable from the start of the file via successors are treated as records.
"""

import hashlib
import io
import itertools
import re
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dayloom.llm import warc_records
from dayloom.llm.arrays import slice_batches
from dayloom.llm.frames import compute_num_groups, named
from dayloom.sinks.files import write_file_atomically
from dayloom.sources.storage import open_folder, qualify_path
from dayloom.workspace import materialize

_ID_PREFIX = "urn:dayloom:page:"
_PAGE_ID = re.compile(rf"<{_ID_PREFIX}(-?[0-9]+)>")
_UNSAFE_IN_HEADER = re.compile(r"[\s\x00-\x1f\x7f]")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_TASK_BYTES = 128 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new folder, one archive per task, followed by `_manifest/`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest ID
    is written as a response and the rest as revisits of it. Only digests are shuffled to find
    duplicates.

    Null HTML becomes an empty payload, and a null or empty URL is written as `about:blank`.
    Whitespace and control characters in URLs are percent-encoded. Duplicate rows are all written,
    with the same record type. Rows with a null ID are dropped. Empty input produces no archives.
    """
    folder = qualify_path(pages.sparkSession, folder)
    df = pages.select(
        named(id_column).cast("bigint").alias("page_id"),
        named(url_column).alias("url"),
        coalesce(named(html_column), lit("")).cast("binary").alias("payload"),
    ).where(col("page_id").isNotNull())
    is_large = octet_length("payload") >= revisit_bytes
    df = df.withColumn("digest", when(is_large, unhex(sha2("payload", 256))))

    digests = materialize(df.select("page_id", "digest")).dropna()
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*")
    )
    responses = materialize(
        digest_groups.where(col("count(1)") > 1).select("digest", "refers_to")
    )
    revisits = digests.join(responses, "digest").where(
        col("page_id") != col("refers_to")
    )
    records = df.join(materialize(revisits.distinct()), ["page_id", "digest"], "left")
    write_partition = partial(
        _write_archive, folder=folder, gzip_level=gzip_level, date=date
    )
    records.drop("digest").mapInArrow(write_partition, "file string").write.parquet(
        f"{folder}/_manifest"
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 * 2**20
) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files in a folder.

    Returns file, offset, record_type, record_id, url, stated_digest and payload, plus page_id and
    refers_to, which are populated for archives written by `write_archives`. A record may span any
    number of splits. If the record chain breaks before the end of a file, a single row of type
    `damaged` is emitted at that offset.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select(col("path").alias("file"), col("length").alias("size"))
    max_file_bytes, total_bytes = (
        size or 0 for size in files.agg(F.max("size"), F.sum("size")).first()
    )
    num_partitions = compute_num_groups(files, total_bytes, _TASK_BYTES)
    split_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes)
    )
    splits = files.withColumn("offset", explode(split_offsets)).repartition(
        num_partitions, "file", "offset"
    )
    candidates = splits.mapInArrow(
        partial(_find_candidate_offsets, split_bytes=split_bytes),
        "file string, size bigint, offset bigint, successor bigint, exit bigint",
    )
    num_iterations = (max_file_bytes // split_bytes).bit_length()
    entry_offsets = _find_split_entry_offsets(
        files.withColumn("offset", lit(0)), materialize(candidates), num_iterations
    )
    return entry_offsets.repartition(num_partitions, "file", "offset").mapInArrow(
        partial(_records, split_bytes=split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, or with nulls if the response is missing.

    `columns` can be `payload` itself or smaller columns derived from it.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    join_keys = ["refers_to", "stated_digest"]
    responses = non_revisits.select(
        col("page_id").alias("refers_to"), "stated_digest", *columns
    )
    referenced = responses.join(
        revisits.select(join_keys).distinct(), join_keys
    ).dropDuplicates(join_keys)
    return non_revisits.unionByName(
        revisits.join(materialize(referenced), join_keys, "left")
    )


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, num_iterations: int
) -> DataFrame:
    """Return the first offset in each split that is reachable from the start of its file.

    A candidate's `exit` is the offset at which its record chain leaves its split. Uses pointer
    doubling: each iteration adds the targets of all reachable offsets, then doubles the distance
    every pointer covers.
    """
    join_keys = ["file", "size", "offset"]
    edges = candidates.where(col("exit") < col("size")).select(*join_keys, "exit")
    targets = edges.select("file", "size", col("exit").alias("offset"))
    edges = edges.join(file_starts.union(targets).distinct(), join_keys, "semi")
    reachable = file_starts
    for _ in range(num_iterations):
        edges = materialize(edges)
        new_offsets = edges.join(reachable, join_keys, "semi").select(
            "file", "size", "exit"
        )
        reachable = materialize(reachable.union(new_offsets))
        next_edges = edges.toDF("file", "size", "exit", "beyond")
        edges = edges.join(next_edges, ["file", "size", "exit"]).selectExpr(
            *join_keys, "beyond AS exit"
        )
    return reachable


def _write_archive(
    batches: _Batches, folder: str, gzip_level: int | None, date: str
) -> _Batches:
    pages = (
        page
        for batch in slice_batches(batches, "payload", 2**22)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06}.warc" + ".gz" * (
        gzip_level is not None
    )
    records = (
        _serialize_page(page, gzip_level, date)
        for page in itertools.chain([first_page], pages)
    )
    write_file_atomically(open_folder(folder), filename, records)
    yield pa.record_batch({"file": [filename]})


def _serialize_page(page: dict, gzip_level: int | None, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:"
        + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Refers-To"] = f"<{_ID_PREFIX}{page['refers_to']}>"
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    header = _HTTP_HEADER % len(payload) + warc_records.BLANK_LINE
    return warc_records.serialize_record(
        fields, header if is_revisit else header + payload, gzip_level
    )


def _open_splits(
    batches: _Batches, split_bytes: int
) -> Iterator[tuple[dict, io.BufferedReader]]:
    """Yield (split, open file) pairs, adding the `end` offset and `gzipped` flag to each split."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        folder, _, filename = row["file"].rpartition("/")
        end = min((row["offset"] // split_bytes + 1) * split_bytes, row["size"])
        with io.BufferedReader(
            open_folder(folder).open_input_file(filename), 2**20
        ) as file:
            yield row | {"end": end, "gzipped": filename.endswith(".gz")}, file


def _find_candidate_offsets(batches: _Batches, split_bytes: int) -> _Batches:
    for split, file in _open_splits(batches, split_bytes):
        start, file_size, gzipped = split["offset"], split["size"], split["gzipped"]
        magic = warc_records.GZIP_MAGIC if gzipped else warc_records.PLAIN_MAGIC
        file.seek(start)
        buffer = file.read(split["end"] - start + len(magic) - 1)
        offsets = [
            start + match.start() for match in re.finditer(re.escape(magic), buffer)
        ]
        exit_offsets, rows = {}, []
        successors = [
            (offset, record.successor)
            for offset in offsets
            if (record := warc_records.read_record_at(file, offset, file_size, gzipped))
        ]
        for offset, successor in reversed(successors):
            exit_offsets[offset] = (
                successor
                if successor >= split["end"]
                else exit_offsets.get(successor, file_size)
            )
            rows.append(
                (split["file"], file_size, offset, successor, exit_offsets[offset])
            )
        if rows:
            columns = list(map(pa.array, zip(*rows)))
            yield pa.record_batch(
                columns, ["file", "size", "offset", "successor", "exit"]
            )


def _records(batches: _Batches, split_bytes: int) -> _Batches:
    for split, file in _open_splits(batches, split_bytes):
        offset, rows = split["offset"], []
        while offset < split["end"]:
            record = warc_records.read_record_at(
                file, offset, split["size"], split["gzipped"]
            )
            values = (
                _extract_record_metadata(record)
                if record
                else {"record_type": "damaged"}
            )
            rows.append({"file": split["file"], "offset": offset, **values})
            offset = record.successor if record else split["end"]
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _extract_record_metadata(record: warc_records.Record) -> dict:
    def parse_page_id(field: str) -> int | None:
        match = _PAGE_ID.fullmatch(record.fields.get(field, ""))
        return match and int(match[1])

    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "page_id": parse_page_id("warc-record-id"),
        "refers_to": parse_page_id("warc-refers-to"),
        "url": record.fields.get("warc-target-uri"),
        "stated_digest": record.fields.get("warc-payload-digest"),
        "payload": warc_records.extract_payload(record),
    }
