"""Copy files between a folder and a packed table."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, octet_length

from dayloom.errors import JobError
from dayloom.sinks.files import write_files
from dayloom.sources.files import DirectoryFiles, PackedFiles


def pack_files(
    spark: SparkSession, folder: str, packed_path: str, max_bytes: int | None = None
) -> None:
    """Copy a folder's files and their sizes into a new packed table, whose path ends in .parquet.

    Large files have to be unpacked again by every job. If `max_bytes` is set, any file exceeding
    it raises `JobError`.
    """
    files = DirectoryFiles(spark, folder)
    if max_bytes and (
        oversized := files.listing().filter(col("size_bytes") > max_bytes).first()
    ):
        raise JobError(
            f"{oversized.file_path} has over {max_bytes} bytes and should stay loose"
        )
    size = octet_length("content").cast("bigint")
    files.read().withColumn("size_bytes", size).write.parquet(packed_path)


def unpack_files(spark: SparkSession, packed_path: str, folder: str) -> None:
    """Extract the files in a packed table to a folder, preserving their paths and contents."""
    write_files(PackedFiles(spark, packed_path).read(), folder)
