"""Shared streaming helpers for query startup, deduplication and exactly-once batch writes."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dayloom.schemas import STRING, required
from dayloom.session import session_settings
from dayloom.sinks.tables import Table
from dayloom.sources.storage import qualify_path

BATCH_SCHEMA = required(batch=STRING)

# Rows can arrive arbitrarily late, so state can't be evicted. RocksDB stores it off-heap, changelog
# checkpointing uploads only each batch's changes, and disabling row counts saves a read per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On mounted storage, Spark's default checkpoint file manager spawns a process per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """A stream's checkpoint location, which must be on shared storage, and trigger interval.

    If `every` is set, e.g. to "1 minute", the stream keeps running. Otherwise it processes the
    available data and stops. Restarting with the same checkpoint resumes where it left off.
    """

    checkpoint: str
    every: str | None = None


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive.

    Unlike the batch version, streaming `dropDuplicates` shuffles every row. Each Arrow batch is
    therefore deduplicated first, so that a hot key doesn't overload a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()


def start_append_stream(
    df: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a dedicated table; the file sink's log ensures exactly-once writes."""
    Table(df.sparkSession, table, df.schema.toNullable()).create_if_absent()
    with _apply_stream_defaults(df.sparkSession, options):
        return _create_stream_writer(df, options).toTable(table, format="parquet")


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_name)` for every micro-batch.

    An interrupted batch is retried under the same name. Batch names are unique, even across
    streams with different checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    with _apply_stream_defaults(df.sparkSession, options):
        return (
            _create_stream_writer(df, options)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


def write_batch_idempotently(table: Table, df: DataFrame, batch_name: str) -> None:
    """Write a micro-batch to a table partitioned by `batch`, overwriting any earlier attempt."""
    table.replace_partitions(df.withColumn("batch", lit(batch_name)))


def _create_stream_writer(df: DataFrame, options: StreamOptions) -> DataStreamWriter:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", options.checkpoint).trigger(
        **trigger
    )


def _apply_stream_defaults(
    spark: SparkSession, options: StreamOptions
) -> AbstractContextManager:
    """Return a context manager that applies defaults for unset settings while a stream starts.

    State partitions are never coalesced at runtime, so the default is one per core.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
    if qualify_path(spark, options.checkpoint).startswith("file:"):
        defaults |= _MOUNTED_CHECKPOINT_SETTINGS
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)
