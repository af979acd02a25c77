"""Avoid recomputing expensive columns and DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse the same
    text for every reference. Spark doesn't push filters on a generator's output below it.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for writes inside the block; partitions are recomputed on executor loss."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
