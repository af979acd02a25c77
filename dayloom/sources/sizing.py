"""Use file sizes to choose read parallelism and decide which files to split.

Whether and where a file is split depends only on its own bytes and two settings, never on other
files or on the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

PART_BYTES_SETTING = "spark.dayloom.files.partBytes"
MAX_WHOLE_BYTES_SETTING = "spark.dayloom.files.maxWholeBytes"

# Target bytes per task, and the estimated cost of opening a file, expressed in bytes.
_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 2**16


@dataclass(frozen=True)
class SizeEstimate:
    """The estimated task count for a set of files, and whether any of them needs splitting."""

    tasks: int
    any_large: bool


def get_part_bytes(spark: SparkSession) -> int:
    """Return the target part size, in bytes, for splitting large files."""
    return int(spark.conf.get(PART_BYTES_SETTING, str(4 * 2**20)))


def get_max_whole_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an unsplit file; parsing needs ten times that in memory."""
    return int(spark.conf.get(MAX_WHOLE_BYTES_SETTING, str(32 * 2**20)))


def is_large(spark: SparkSession) -> Column:
    """Return a predicate that is true when `size_bytes` exceeds the split threshold."""
    return col("size_bytes") > get_max_whole_bytes(spark)


def estimate_size(files: DataFrame) -> SizeEstimate:
    """Estimate the task count from `size_bytes` and check whether any file needs splitting."""
    spark = files.sparkSession
    stats = files.selectExpr("count(*)", "sum(size_bytes)", "max(size_bytes)").first()
    file_count, total_bytes, max_bytes = (value or 0 for value in stats)
    num_tasks = (total_bytes + file_count * _OPEN_COST_BYTES) // _TASK_BYTES
    cores = spark.sparkContext.defaultParallelism
    return SizeEstimate(
        max(num_tasks, cores), any_large=max_bytes > get_max_whole_bytes(spark)
    )
