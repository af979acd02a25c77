"""File writers for Spark-named shards and for individual files at paths given by the rows."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import SubTreeFileSystem
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count, lit, when

from dayloom.functions.csv import format_record
from dayloom.functions.paths import encode_path
from dayloom.sources import storage

# Standard CSV: a quote is escaped by doubling it, and nothing is trimmed.
STANDARD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_Batches = Iterator[pa.RecordBatch]


def write_lines(lines: DataFrame, folder: str, mode: str = "errorifexists") -> int:
    """Write a single text column as UTF-8 shards with LF line endings; return the line count."""
    observation = Observation()
    observed_lines = lines.observe(observation, count("*").alias("lines"))
    observed_lines.write.mode(mode).text(folder, lineSep="\n")
    return observation.get["lines"]


def write_csv_shards(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV shards with headers that round-trip through any standard CSV reader.

    Every value is quoted because Spark does not otherwise quote a lone carriage return.
    """
    df.write.options(**STANDARD_CSV_OPTIONS).csv(folder, mode=mode, quoteAll=True)


def write_whole_csv(parts: DataFrame, folder: str) -> None:
    """Concatenate each rewritten file's parts into one CSV file at its `output_path` in `folder`.

    `header` is an array of column names and `records` is an array of CSV records. Each file is
    written by a single task, which only streams the serialized parts in order, batch by batch.
    """

    def write_batches(fs: SubTreeFileSystem, batches: _Batches) -> None:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_parts in groupby(rows, itemgetter("path")):
            write_file_atomically(fs, path, map(itemgetter("content"), file_parts))

    content = (
        build_csv_content(with_header=col("part_no") == 0)
        .cast("binary")
        .alias("content")
    )
    df = parts.select(encode_path(col("output_path")).alias("path"), "part_no", content)
    _write_in_tasks(
        df.repartition("path").sortWithinPartitions("path", "part_no"),
        folder,
        write_batches,
    )


def build_csv_content(with_header: Column) -> Column:
    """Build the CSV text of a file or part from its `header` and `records` columns."""
    header = when(with_header, format_record(col("header")))
    return concat_ws("\n", header, "records", lit(""))


def write_files(files: DataFrame, folder: str) -> None:
    """Write the `content` of each row to its `file_path` under `folder`.

    Spark's writers choose their own file names, so tasks write these files directly. Writes are
    idempotent: a repeated row, as in a task retry, writes the same bytes to the same path.
    """

    def write_batches(fs: SubTreeFileSystem, batches: _Batches) -> None:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                write_file_atomically(fs, path.as_py(), [content.as_buffer()])

    path = encode_path(col("file_path")).alias("path")
    _write_in_tasks(
        files.select(path, col("content").cast("binary")), folder, write_batches
    )


def prepare_folder(df: DataFrame, folder: str) -> str:
    """Create the output folder for `df` and return its fully qualified path."""
    storage.make_folder(df.sparkSession, folder)
    return storage.qualify_path(df.sparkSession, folder)


def write_file_atomically(
    folder: SubTreeFileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    """Write one file atomically from a task, so readers never see a partial file.

    An object store publishes an upload only when it is complete. On a local file system or HDFS,
    the data is written to a hidden temporary file and then renamed.
    """
    parent, separator, _ = path.rpartition("/")
    is_hierarchical = folder.base_fs.type_name in ("local", "hdfs")
    write_path = f"{parent}{separator}.{uuid.uuid4().hex}" if is_hierarchical else path
    if is_hierarchical and parent:
        folder.create_dir(parent)
    with folder.open_output_stream(write_path, compression=None) as file:
        file.writelines(chunks)
    if is_hierarchical:
        folder.move(write_path, path)


def _write_in_tasks(
    df: DataFrame,
    folder: str,
    write_batches: Callable[[SubTreeFileSystem, _Batches], None],
) -> None:
    """Call `write_batches` in each task with the opened folder and the partition's batches."""
    location = prepare_folder(df, folder)

    def write_partition(batches: _Batches) -> _Batches:
        write_batches(storage.open_folder(location), batches)
        return iter(())

    df.mapInArrow(write_partition, "unused int").write.save(
        format="noop", mode="append"
    )
