"""Column projection helpers shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from dayloom.functions.names import identifier


def select_first_columns(df: DataFrame, num_columns: int) -> DataFrame:
    """Select the first `num_columns` columns by position, or all if there are fewer."""
    return df.select(*map(identifier, df.columns[:num_columns]))


def explode_with_position(
    df: DataFrame,
    values: Column,
    position_column: str,
    value_column: str,
    after: Column | int = 0,
) -> DataFrame:
    """Explode `values` into `value_column`, with `position_column` starting at `after` + 1."""
    exploded = df.select("*", posexplode(values).alias(position_column, value_column))
    return exploded.withColumn(
        position_column, col(position_column).cast("bigint") + after + 1
    )
