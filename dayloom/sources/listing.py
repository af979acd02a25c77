"""Distributed recursive file listing."""

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from dayloom.functions.dates import from_micros
from dayloom.session import get_shuffle_partitions
from dayloom.sources.storage import open_folder
from dayloom.workspace import materialize_and_count

ENTRIES_PER_TASK = 50_000

# Metadata and temporary files that Spark and `write_file_atomically` create alongside their output.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_dayloom_manifest"
    r"|\.(?:.*\.crc|spark-staging-.*|[0-9a-f]{32})"
)
_ENTRY_SCHEMA = pa.schema(
    {"stored_as": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)
# One listing request takes about as long as receiving this many entries.
_FOLDER_COST = 100


def list_folder(
    spark: SparkSession, location: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list files, including empty ones, as stored_as, size_bytes and modified_at.

    Each task recurses until it has seen `entries_per_task` entries, then defers unvisited folders
    to the next pass. The result is materialized so that a job sees a consistent listing.
    """

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, listing_cost = open_folder(location), 0
        pending_folders = deque(
            name for batch in batches for name in batch["stored_as"].to_pylist()
        )
        while pending_folders:
            rows, entries = [], fs.get_file_info(
                FileSelector(pending_folders.popleft())
            )
            listing_cost += len(entries)
            for entry in (
                info
                for info in entries
                if not _METADATA_FILE_PATTERN.fullmatch(info.base_name)
            ):
                if entry.is_file:
                    rows.append((entry.path, entry.size, entry.mtime_ns // 1000))
                elif (
                    entry.type == FileType.Directory and listing_cost < entries_per_task
                ):
                    pending_folders.append(entry.path)
                    listing_cost += _FOLDER_COST
                elif entry.type == FileType.Directory:
                    rows.append((entry.path, None, None))
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_ENTRY_SCHEMA))
            )

    is_folder = col("size_bytes").isNull()
    listing_df = None
    folders_df = spark.range(0, 1, 1, 1).select(lit("").alias("stored_as"))
    while True:
        entries_df = folders_df.mapInArrow(
            walk_folders, from_arrow_schema(_ENTRY_SCHEMA)
        )
        discovered_df, num_pending = materialize_and_count(entries_df, is_folder)
        listing_df = (
            discovered_df if listing_df is None else listing_df.union(discovered_df)
        )
        if not num_pending:
            modified_at = from_micros(col("micros")).alias("modified_at")
            return listing_df.where(~is_folder).select(
                "stored_as", "size_bytes", modified_at
            )
        folders_df = discovered_df.where(is_folder).repartition(
            min(num_pending, get_shuffle_partitions(spark))
        )
