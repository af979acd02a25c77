"""File system operations that Spark's readers and writers don't support.

Directory operations use the session's Hadoop file systems. Tasks that open individual files by
path use Arrow file systems, which support local and mounted disks, HDFS, S3, GCS and Azure.
"""

from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString().rstrip("/")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.isFile(path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    filesystem, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in filesystem.globStatus(path) or ()]


def count_entries(spark: SparkSession, location: str) -> int:
    """Count the entries in a directory, non-recursively."""
    filesystem, path = _get_fs_and_path(spark, location)
    return len(filesystem.listStatus(path))


def get_folder_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def has_entry_with_suffix(spark: SparkSession, location: str, suffix: str) -> bool:
    """Return whether a directory exists and has an entry with `suffix`; stop at the first match."""
    filesystem, path = _get_fs_and_path(spark, location)
    if not filesystem.isDirectory(path):
        return False
    entries = filesystem.listStatusIterator(path)
    while entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.mkdirs(path)


def open_folder(location: str) -> arrow_fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at a location from `qualify_path`, for use in tasks."""
    scheme, _, rest = location.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    filesystem, base_path = arrow_fs.FileSystem.from_uri(uri)
    return arrow_fs.SubTreeFileSystem(base_path, filesystem)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
