"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from dayloom.functions.names import identifier
from dayloom.session import get_shuffle_partitions

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def named(name: str) -> Column:
    """Return the column with exactly this name, treating dots and backticks literally."""
    return col(identifier(name))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select doc_id, text and `extra_columns`. Null text becomes empty; null ids are dropped."""
    return docs.select(
        named(id_column).cast("bigint").alias("doc_id"),
        coalesce(named(text_column), lit("")).alias("text"),
        *extra_columns,
    ).filter(col("doc_id").isNotNull())


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of `column` over all rows, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def compute_num_groups(df: DataFrame, total_size: float, group_size: float) -> int:
    """Return the number of groups needed for `total_size`, at least one per shuffle partition."""
    return max(
        math.ceil(total_size / group_size), get_shuffle_partitions(df.sparkSession)
    )


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Deterministically assign each row to one of `num_buckets` buckets by hashing `keys`."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def exclusive_prefix_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum `column` over the preceding rows of each window partition, which must fit in one task."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))
