"""Assign consecutive row indices without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from dayloom.functions.names import identifier
from dayloom.workspace import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[str], name: str = "row_index"
) -> DataFrame:
    """Prepend a 0-based row index, in ascending order of `order_by`.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Range boundaries are sampled, so the numbered rows are materialized to
    ensure counts and indices use the same boundaries. `order_by` should be unique: ties are
    numbered arbitrarily and stay in one partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = numbered.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("low")
    )
    # One row per shuffle partition at any table size, so a global window and a broadcast are safe.
    rows_before = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = stats.select("_range", (rows_before - col("low")).alias("_shift"))
    index = (col("_serial") + col("_shift")).alias(name)
    return numbered.join(broadcast(offsets), "_range").select(
        index, *map(identifier, df.columns)
    )
