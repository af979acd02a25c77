"""File stores that expose files as rows of (file_path, modified_at, content).

Files are stored individually in a directory or packed, one per row, in a Parquet table. Packing
scales to billions of small files, where listing is infeasible. Given a splitter from
`dayloom.sources.parts`, both stores split large files into parts for parallel parsing.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from dayloom.errors import NoInputFiles
from dayloom.functions.paths import decode_path, encode_path
from dayloom.operators.groups import repartition_across_cores
from dayloom.sinks.files import write_files
from dayloom.sources.listing import list_folder
from dayloom.sources.parts import Splitter, as_parts
from dayloom.sources.ranges import locate_files, read_ranges, read_whole
from dayloom.sources.sizing import (
    is_large,
    get_max_whole_bytes,
    estimate_size,
    get_part_bytes,
)
from dayloom.sources.storage import exists, is_file, qualify_path
from dayloom.sources.tables import get_row_group_sizes_if_few, stream_parquet
from dayloom.workspace import Workspace, materialize

_LISTING_COLUMNS = ("file_path", "modified_at", "size_bytes")


class FileStore(ABC):
    """A collection of files keyed by `file_path`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return file_path, modified_at and size_bytes for every file."""

    @abstractmethod
    def read(
        self, splitter: Splitter | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return file_path, modified_at and content; `where` filters on path and modification time."""

    @abstractmethod
    def fetch(
        self, requested_df: DataFrame, splitter: Splitter | None = None
    ) -> DataFrame:
        """Add modified_at and content for each file_path; both are null if the file is missing."""

    @abstractmethod
    def watch(self) -> DataFrame:
        """Return a stream that emits a micro-batch when files may have arrived; see `read_batch`."""

    @abstractmethod
    def read_batch(
        self, batch_df: DataFrame, processed_df: DataFrame, splitter: Splitter
    ) -> DataFrame:
        """Read a micro-batch's new files; `processed_df` holds each file_path from earlier batches."""


def open_store(spark: SparkSession, location: str) -> FileStore:
    """Open a packed table if `location` ends in ".parquet", otherwise a directory or single file."""
    is_packed = location.rstrip("/").endswith(".parquet")
    return (
        PackedFiles(spark, location) if is_packed else DirectoryFiles(spark, location)
    )


class PackedFiles(FileStore):
    """Files stored as Parquet rows with unique paths. Each call scans the contents only once.

    Large files are identified by the `size_bytes` column that `pack_files` writes. Without it,
    sizes are computed only if the table is small enough for one row to cause a straggler task.
    """

    def listing(self) -> DataFrame:
        return _with_size(self._files).select(*_LISTING_COLUMNS)

    def read(
        self, splitter: Splitter | None = None, where: Column | str = "true"
    ) -> DataFrame:
        return self._cut_large(
            self._using_all_cores(self._files.filter(where)), splitter
        )

    def fetch(
        self, requested_df: DataFrame, splitter: Splitter | None = None
    ) -> DataFrame:
        path_bounds = requested_df.agg(F.min("file_path"), F.max("file_path")).first()
        stored_df = self._files.filter(col("file_path").between(*map(lit, path_bounds)))
        # An outer join can't broadcast `requested_df`, however small, and would always shuffle the
        # contents. With separate anti and inner joins, only the paths need to be shuffled.
        missing_df = requested_df.join(
            stored_df.select("file_path"), "file_path", "left_anti"
        )
        matched_df = self._cut_large(
            self._using_all_cores(requested_df.join(stored_df, "file_path")), splitter
        )
        return (
            _union_as_parts(matched_df, missing_df)
            if splitter
            else matched_df.unionByName(missing_df, True)
        )

    def watch(self) -> DataFrame:
        return stream_parquet(self.spark, self.location, spread_by=["file_path"])

    def read_batch(
        self, batch_df: DataFrame, processed_df: DataFrame, splitter: Splitter
    ) -> DataFrame:
        return self._cut_large(batch_df, splitter)

    @cached_property
    def _files(self) -> DataFrame:
        return self.spark.read.parquet(self.location)

    @cached_property
    def _few_row_groups(self) -> list[int]:
        return get_row_group_sizes_if_few(self._files)

    def _using_all_cores(self, files_df: DataFrame) -> DataFrame:
        return (
            repartition_across_cores(files_df, "file_path")
            if self._few_row_groups
            else files_df
        )

    def _cut_large(self, files_df: DataFrame, splitter: Splitter | None) -> DataFrame:
        """Split large files by unpacking them to the shared folder and reading byte ranges."""
        may_be_skewed = max(self._few_row_groups, default=0) > get_max_whole_bytes(
            self.spark
        )
        if splitter and may_be_skewed and "size_bytes" not in files_df.columns:
            files_df = materialize(_with_size(files_df))
        if not (
            splitter
            and "size_bytes" in files_df.columns
            and (estimate := estimate_size(files_df)).any_large
        ):
            return files_df.drop("size_bytes")
        large_df = files_df.filter(is_large(self.spark))
        folder = Workspace(self.spark).root
        write_files(large_df, folder)
        unpacked_df = large_df.drop("content").withColumn(
            "stored_as", encode_path(col("file_path"))
        )
        small_df = files_df.filter(~is_large(self.spark)).drop("size_bytes")
        return _union_as_parts(
            small_df,
            _split_large_files(
                materialize(unpacked_df), folder, estimate.tasks, splitter
            ),
        )


class DirectoryFiles(FileStore):
    """All files under a directory, recursively, with file_path relative to that directory.

    Listing runs on the executors, paths are distributed across tasks, and each task opens the
    files it processes. `fetch` skips the listing, while `watch` repeats it on every trigger.
    """

    def listing(self) -> DataFrame:
        return self._listed.select(*_LISTING_COLUMNS)

    def read(
        self, splitter: Splitter | None = None, where: Column | str = "true"
    ) -> DataFrame:
        return self._open(self._listed.filter(where), splitter)

    def fetch(
        self, requested_df: DataFrame, splitter: Splitter | None = None
    ) -> DataFrame:
        return self._open(
            materialize(
                locate_files(
                    repartition_across_cores(requested_df, "file_path"), self._folder
                )
            ),
            splitter,
        )

    def watch(self) -> DataFrame:
        return self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def read_batch(
        self, batch_df: DataFrame, processed_df: DataFrame, splitter: Splitter
    ) -> DataFrame:
        listing_df = DirectoryFiles(batch_df.sparkSession, self.location)._listed
        return self._open(
            materialize(listing_df.join(processed_df, "file_path", "left_anti")),
            splitter,
        )

    @cached_property
    def _folder(self) -> str:
        is_single_file = is_file(self.spark, self.location)
        return self.location.rpartition("/")[0] if is_single_file else self.location

    @cached_property
    def _listed(self) -> DataFrame:
        if not exists(self.spark, self.location):
            raise NoInputFiles(f"{self.location} does not exist")
        if self._folder != self.location:
            file_name = decode_path(lit(self.location.rpartition("/")[2])).alias(
                "file_path"
            )
            return locate_files(
                self.spark.range(0, 1, 1, 1).select(file_name), self._folder
            )
        file_path = decode_path(col("stored_as")).alias("file_path")
        return list_folder(self.spark, self.location).select(file_path, "*")

    def _open(self, files_df: DataFrame, splitter: Splitter | None) -> DataFrame:
        estimate = estimate_size(files_df)
        is_large_file = is_large(self.spark).eqNullSafe(True)
        if splitter is None or not estimate.any_large:
            return read_whole(files_df, self._folder, estimate.tasks)
        small_df = read_whole(
            files_df.filter(~is_large_file), self._folder, estimate.tasks
        )
        return _union_as_parts(
            small_df,
            _split_large_files(
                files_df.filter(is_large_file), self._folder, estimate.tasks, splitter
            ),
        )


def _with_size(files_df: DataFrame) -> DataFrame:
    size_bytes = octet_length("content").cast("bigint")
    return (
        files_df
        if "size_bytes" in files_df.columns
        else files_df.withColumn("size_bytes", size_bytes)
    )


def _split_large_files(
    large_df: DataFrame, folder: str, num_tasks: int, splitter: Splitter
) -> DataFrame:
    """Split large files stored in `folder` into parts."""
    part_bytes = get_part_bytes(large_df.sparkSession)
    offsets_expr = f"explode(sequence(0L, size_bytes - 1, {part_bytes})) AS start"
    ranges_df = large_df.selectExpr("*", offsets_expr).withColumn(
        "end", col("start") + part_bytes
    )
    parts_df = splitter(ranges_df, lambda df: read_ranges(df, folder, num_tasks))
    return parts_df.drop("stored_as", "size_bytes", "start", "end")


def _union_as_parts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return as_parts(left_df).unionByName(as_parts(right_df), allowMissingColumns=True)
