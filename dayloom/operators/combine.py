"""Run user-defined mergeable aggregations.

`applyInPandas` and grouped pandas UDFs load an entire group into one task. Here each task
pre-aggregates its rows into one accumulator per key, and only accumulators are shuffled and merged.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from dayloom.schemas import BINARY, BOOLEAN, concat_schemas, optional
from dayloom.sources.tables import create_literal_df

_TASKS_PER_MERGE = 1_000


@dataclass(frozen=True)
class Combiner:
    """A custom aggregation whose result must not depend on input partitioning or order.

    `start()` creates an empty accumulator, `add(accumulator, table)` updates it with an Arrow
    table, `merge(left, right)` merges two accumulators, and `finish(accumulator)` returns a tuple
    with one value per column of the `result` schema. Accumulators must be small and picklable.
    """

    start: Callable[[], Any]
    add: Callable[[Any, pa.Table], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    result: StructType


def combine(df: DataFrame, combiner: Combiner, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate by `keys` and add a grand total row.

    The total row has `is_total` true and null keys. It is present even for empty input, and is the
    only row if `keys` is empty. Accumulators are merged in two stages, so no task gets them all.
    """
    keys = list(keys)
    key_types = {key: df.schema[key].dataType for key in keys}
    schema = concat_schemas(
        optional(**key_types), optional(is_total=BOOLEAN, state=BINARY)
    )
    partials = df.mapInArrow(
        _make_partial_aggregator(combiner, keys, to_arrow_schema(schema)), schema
    )
    empty_total = {"is_total": True, "state": pickle.dumps(combiner.start())}
    partials = partials.unionByName(
        create_literal_df(df.sparkSession, [empty_total], schema)
    )

    block_id = floor(spark_partition_id() / _TASKS_PER_MERGE)
    by_block = partials.withColumn("block", block_id).groupBy(
        *keys, "is_total", "block"
    )
    block_states = by_block.agg(_merged(combiner, pickle.dumps, BINARY).alias("state"))
    result = _merged(combiner, combiner.finish, combiner.result).alias("result")
    return (
        block_states.groupBy(*keys, "is_total")
        .agg(result)
        .select(*keys, "is_total", "result.*")
    )


def _make_partial_aggregator(
    combiner: Combiner, keys: list[str], schema: pa.Schema
) -> Callable:
    """Return a `mapInArrow` function that builds one accumulator per key and one for the total."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for group_key, group_rows in _iter_groups(
                pa.Table.from_batches([batch]), keys
            ):
                state = states[group_key] if group_key in states else combiner.start()
                states[group_key] = combiner.add(state, group_rows)
        partials = [
            dict(zip(schema.names, (*group_key, pickle.dumps(state)), strict=True))
            for group_key, state in states.items()
        ]
        yield pa.RecordBatch.from_pylist(partials, schema)

    return aggregate_partition


def _iter_groups(table: pa.Table, keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    yield (*[None] * len(keys), True), table
    if keys:
        indexed = table.select(keys).append_column("_row", pa.array(range(len(table))))
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        for key, indices in zip(
            groups.select(keys).to_pylist(), groups["_row_list"], strict=True
        ):
            yield (*key.values(), False), table.take(indices.values)


def _merged(combiner: Combiner, convert: Callable, return_type: DataType) -> Column:
    """Return an aggregate expression that merges a group's accumulators and applies `convert`."""
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def merge_batch(groups: pa.Array) -> pa.Array:
        merged = (
            reduce(combiner.merge, map(pickle.loads, group))
            for group in groups.to_pylist()
        )
        return pa.array([convert(state) for state in merged], arrow_type)

    return merge_batch(collect_list("state"))
