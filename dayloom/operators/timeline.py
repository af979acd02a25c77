"""Compute time-ordered row number, lag and lead columns for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    struct,
    to_date,
    when,
)


def with_sequence_columns(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    value: Column,
    by_hour: bool = True,
) -> DataFrame:
    """Add `place` (1-based row number), `previous` (lag of `value`) and `next_time` per key.

    Key and time must be non-null and unique together. Window partitions hold at most one hour of a
    key's rows, and values from other hours come from a summary with one row per key and hour.

    This takes two scans and several shuffles. Disable `by_hour` when each key is known to have few
    rows: the window then spans the whole key, and input partitioned by key isn't shuffled again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not by_hour:
        key_window = Window.partitionBy(keys).orderBy(time_col)
        return df.select(
            "*",
            F.row_number().over(key_window).cast("bigint").alias("place"),
            lag(value).over(key_window).alias("previous"),
            lead(time_col).over(key_window).alias("next_time"),
        )
    hour = struct(to_date(time_col), F.hour(time_col))
    df = df.withColumns({"_hour": hour, "_value": value})
    hour_keys = [*keys, "_hour"]
    hour_window = Window.partitionBy(hour_keys).orderBy(time_col)
    summary_window = Window.partitionBy(keys).orderBy("_hour")
    hourly_summary = df.groupBy(hour_keys).agg(
        count("*").alias("size"),
        F.min(time_col).alias("first"),
        max_by("_value", time_col).alias("last"),
    )
    boundaries = hourly_summary.select(
        *hour_keys,
        (F.sum("size").over(summary_window) - col("size")).alias("_rows_before"),
        lag("last").over(summary_window).alias("_value_before"),
        lead("first").over(summary_window).alias("_time_after"),
    )
    row_number = F.row_number().over(hour_window)
    previous = when(row_number == 1, col("_value_before")).otherwise(
        lag("_value").over(hour_window)
    )
    return df.join(boundaries, hour_keys).select(
        *df.columns[:-2],
        (col("_rows_before") + row_number).alias("place"),
        previous.alias("previous"),
        coalesce(lead(time_col).over(hour_window), "_time_after").alias("next_time"),
    )
