"""Group and repartition rows by potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from dayloom.functions.names import identifier
from dayloom.session import get_shuffle_partitions

_COPIES_PER_BLOCK = 1_000


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce it into one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key; nulls sort lowest.

    Partial aggregation deduplicates before the shuffle, so a hot key sends one row per task. The
    key columns pass through unchanged, so downstream steps on the same keys need no extra shuffle.
    """
    values = struct(*(identifier(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*map(identifier, df.columns))


def cogroup(key: str, **dfs: DataFrame) -> GroupedData:
    """Group several DataFrames by a shared key, including keys missing from some of them.

    Each input becomes a struct column to aggregate, named after its keyword and null in rows from
    the other inputs. Null is treated as a regular key. Unlike a full outer join, this
    pre-aggregates before its single shuffle and never multiplies rows.
    """
    unioned = None
    for tag, df in dfs.items():
        values = struct(*(identifier(name) for name in df.columns if name != key))
        tagged = df.select(key, values.alias(tag))
        unioned = (
            tagged
            if unioned is None
            else unioned.unionByName(tagged, allowMissingColumns=True)
        )
    return unioned.groupBy(key)


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `count_col`."""
    return df.groupBy(*map(identifier, df.columns)).agg(count("*").alias(count_col))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column; the inverse of `count_duplicates`.

    Copies are distributed in blocks, so no single task has to expand a high-count row. The
    partition count is explicit because the blocks are small in bytes and AQE would coalesce them.
    """
    total, start = col(count_col), col("_start")
    block_starts = sequence(lit(0), total - 1, lit(_COPIES_PER_BLOCK))
    blocks = df.filter(total > 0).withColumn("_start", explode(block_starts))
    block_size = least(total - start, lit(_COPIES_PER_BLOCK))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned = blocks.repartition(num_partitions, *map(identifier, blocks.columns))
    repeated = repartitioned.withColumn("_copy", explode(sequence(lit(1), block_size)))
    return repeated.drop(count_col, "_start", "_copy")
