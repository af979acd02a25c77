"""Apply a user-defined function that produces zero or more outputs per row."""

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from dayloom.errors import SchemaMismatch
from dayloom.operators.columns import explode_with_position

FlatMapFunction = Callable[[Column], Column]


def flat_map(
    df: DataFrame,
    column: str,
    func: FlatMapFunction,
    output_type: DataType,
    name: str = "piece",
) -> DataFrame:
    """Replace `column` with one row per output of `func`, numbered from 1 in `<name>_no`.

    `func` maps the column to an array of `output_type`; use `make_flat_map_udf` to wrap a Python
    generator. Any other element type raises `SchemaMismatch` before execution.
    """
    exploded = explode_with_position(df, func(col(column)), f"{name}_no", name).drop(
        column
    )
    actual = exploded.schema[name].dataType.simpleString()
    declared = output_type.simpleString()
    if actual != declared:
        raise SchemaMismatch(f"the rule yields {actual}, not the declared {declared}")
    return exploded


def make_flat_map_udf(
    func: Callable[[Any], Iterable], output_type: DataType
) -> FlatMapFunction:
    """Wrap a Python function as a `flat_map` UDF, for logic that column expressions can't handle.

    Values are transferred in Arrow batches. A null value produces no output.
    """
    return_type = ArrayType(output_type)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        results = [
            [] if value is None else list(func(value)) for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return apply_to_batch
