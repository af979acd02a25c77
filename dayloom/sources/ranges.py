"""Read files and byte ranges by path on executors, without listing their directory."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from dayloom.functions.dates import from_micros
from dayloom.functions.paths import encode_path
from dayloom.operators.reuse import with_columns_computed_once
from dayloom.schemas import BINARY, concat_schemas, optional
from dayloom.sources.storage import open_folder

_BATCH_BYTES = 2**22


def locate_files(files: DataFrame, location: str) -> DataFrame:
    """Add stored_as, size_bytes and modified_at for each file_path; null for missing files."""

    @arrow_udf("stored_as string, size_bytes bigint, micros bigint")
    def stat_files(encoded_paths: pa.Array, paths: pa.Array) -> pa.Array:
        folder = open_folder(location)
        candidate_paths = zip(encoded_paths.to_pylist(), paths.to_pylist(), strict=True)
        result_type = pa.struct(
            {"stored_as": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
        )
        return pa.array(
            [_stat_first_file(folder, candidates) for candidates in candidate_paths],
            result_type,
        )

    path = col("file_path")
    return with_columns_computed_once(
        files, file=stat_files(encode_path(path), path)
    ).select(
        *files.columns,
        "file.stored_as",
        "file.size_bytes",
        from_micros(col("file.micros")).alias("modified_at"),
    )


def read_ranges(ranges: DataFrame, location: str, num_partitions: int) -> DataFrame:
    """Add `content` with the complete lines of `stored_as` that begin in [`start`, `end`).

    `start` moves to the offset of the first line. Ranges in which no line begins are dropped,
    unless they start at offset 0. Rows without a stored file get null content.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(location)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for index, row in enumerate(
                batch.select(["stored_as", "start", "end"]).to_pylist()
            ):
                start, content = (
                    _read_lines(folder, **row) if row["stored_as"] else (0, None)
                )
                if content or start == 0:
                    buffer.append((index, start, content))
                    buffered_bytes += len(content or b"")
                if buffer and (
                    buffered_bytes >= _BATCH_BYTES or index == len(batch) - 1
                ):
                    yield _with_contents(batch, *zip(*buffer))
                    buffer, buffered_bytes = [], 0

    schema = concat_schemas(ranges.schema.toNullable(), optional(content=BINARY))
    # Range rows are tiny but expensive to process, so AQE must not coalesce their partitions.
    # With so few rows, round-robin partitioning is also more even than hash partitioning.
    return ranges.repartition(num_partitions).mapInArrow(read_batches, schema)


def read_whole(files: DataFrame, location: str, num_partitions: int) -> DataFrame:
    """Read each file in full, replacing `stored_as` and `size_bytes` with `content`."""
    ranges = files.selectExpr("*", "0L AS start", "size_bytes AS end")
    return read_ranges(ranges, location, num_partitions).drop(
        "stored_as", "size_bytes", "start", "end"
    )


def _with_contents(
    batch: pa.RecordBatch, indexes: tuple, starts: tuple, contents: tuple
) -> pa.RecordBatch:
    field_index = batch.schema.get_field_index("start")
    updated_batch = batch.take(pa.array(indexes)).set_column(
        field_index, "start", pa.array(starts)
    )
    return updated_batch.append_column("content", pa.array(contents, pa.binary()))


def _stat_first_file(folder: FileSystem, paths: tuple[str, ...]) -> tuple:
    """Stat the first existing file, skipping paths that are invalid or could escape `folder`."""
    for path in dict.fromkeys(paths):
        segments = path.encode().split(b"/")
        if any(
            segment in (b"", b".", b"..") or len(segment) > 255 or b"\0" in segment
            for segment in segments
        ):
            continue
        info = folder.get_file_info(path)
        if info.is_file:
            return path, info.size, info.mtime_ns // 1000
    return None, None, None


def _read_lines(
    folder: FileSystem, stored_as: str, start: int, end: int
) -> tuple[int, bytes]:
    with io.BufferedReader(folder.open_input_file(stored_as), 2**16) as file:
        if start:
            file.seek(start - 1)
            start += len(file.readline(end - start + 1)) - 1
        content = file.read(max(end - start, 0))
        has_partial_line = content and not content.endswith(b"\n")
        return start, content + file.readline() if has_partial_line else content
