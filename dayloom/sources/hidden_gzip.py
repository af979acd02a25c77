"""Line reader for hidden gzip files (names starting with `_` or `.`), which Spark's readers skip."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dayloom.operators.groups import repartition_across_cores
from dayloom.sources.storage import open_folder

HIDDEN_FILE_GLOB = "[_.]*"

_LINES_SCHEMA = "path string, micros bigint, line string, line_no bigint"
_BATCH_BYTES = 4 * 2**20


def read_gzip_lines(files_df: DataFrame, location: str) -> DataFrame:
    """Return path, micros (modification time), line and line_no for each `path` in `files_df`.

    Paths are relative to `location`, which must be fully qualified (see `qualify_path`). Each task
    buffers a few megabytes at a time. A corrupt file fails the job with the same error class as
    Spark's built-in readers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_folder(location)
        for path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            mtime_micros = fs.get_file_info(path).mtime_ns // 1000
            with fs.open_input_stream(path, compression=None) as stream:
                try:
                    yield from _iter_line_batches(
                        gzip.GzipFile(fileobj=stream, mode="rb"), path, mtime_micros
                    )
                except (gzip.BadGzipFile, EOFError, zlib.error) as error:
                    raise OSError(f"[FAILED_READ_FILE] {location}/{path}") from error

    return repartition_across_cores(files_df).mapInArrow(read_partition, _LINES_SCHEMA)


def _iter_line_batches(
    file: gzip.GzipFile, path: str, mtime_micros: int
) -> Iterator[pa.RecordBatch]:
    first_line_no = 1
    while raw_lines := file.readlines(_BATCH_BYTES):
        lines = (
            raw_line.removesuffix(b"\n").removesuffix(b"\r") for raw_line in raw_lines
        )
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(raw_lines)),
                "micros": pa.repeat(mtime_micros, len(raw_lines)),
                "line": [line.decode(errors="replace") for line in lines],
                "line_no": pa.array(
                    range(first_line_no, first_line_no + len(raw_lines))
                ),
            }
        )
        first_line_no += len(raw_lines)
