"""Ingest CSV files as their notifications arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from dayloom.jobs.file_report import FILE_REPORT_SCHEMA, get_file_outcomes
from dayloom.jobs.snapshots import SnapshotPublisher
from dayloom.operators.groups import get_latest_per_key
from dayloom.operators.reuse import cached
from dayloom.plans.notices import INGEST, NOTICE_ORDER, SKIPPED_ROUTES
from dayloom.schemas import concat_schemas
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import fetch_csv_files
from dayloom.streaming.runtime import (
    BATCH_SCHEMA,
    StreamOptions,
    write_batch_idempotently,
    start_foreach_batch,
)
from dayloom.workspace import materialize


def arrival_log(spark: SparkSession, name: str) -> Table:
    """Define the log table that records each file's outcome, partitioned by micro-batch."""
    return Table(
        spark, name, concat_schemas(FILE_REPORT_SCHEMA, BATCH_SCHEMA), ("batch",)
    )


def consume_arrivals(
    arrivals: DataFrame,
    options: StreamOptions,
    store: str,
    charset: str,
    log_table: str,
    load: Callable[[DataFrame, str], None],
    once_per_file: bool = True,
) -> StreamingQuery:
    """Fetch and parse each micro-batch's accepted files, and call `load(parsed, batch_name)`.

    Each file carries the columns of its latest arrival in the batch. Every skipped, missing,
    invalid and loaded file is recorded in the log table, which must be exclusive to this stream.
    With `once_per_file`, the log also deduplicates across batches: paths already read are skipped,
    but previously missing ones can be retried. `load` must be idempotent for a given batch name.
    """
    outcome_log = arrival_log(arrivals.sparkSession, log_table).create_if_absent()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = get_latest_per_key(batch_df, ["file_path", "route"], NOTICE_ORDER)
        if once_per_file and outcome_log.partitions():
            batch_df = _filter_unprocessed_arrivals(
                batch_df, outcome_log.read().filter(col("batch") != batch_name)
            )
        with cached(batch_df):
            # Populating the cache gives Spark size statistics, so it can broadcast a small batch.
            accepted = batch_df.filter(col("route") == INGEST)
            has_accepted_files = accepted.count() > 0
            parsed = materialize(fetch_csv_files(accepted, store, charset))
            if has_accepted_files:
                load(parsed, batch_name)
            write_batch_idempotently(
                outcome_log,
                get_file_outcomes(batch_df, parsed).hint("rebalance"),
                batch_name,
            )

    return start_foreach_batch(arrivals, process_batch, options)


def maintain_snapshots(
    arrivals: DataFrame,
    options: StreamOptions,
    store: str,
    charset: str,
    log_table: str,
    publisher: SnapshotPublisher,
) -> StreamingQuery:
    """Submit each accepted file as a candidate for the snapshot at its `output_path`."""

    def load(parsed: DataFrame, _: str) -> None:
        publisher.publish(parsed)

    return consume_arrivals(
        arrivals, options, store, charset, log_table, load, once_per_file=False
    )


def _filter_unprocessed_arrivals(batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Drop arrivals whose file is already logged as read, or as skipped for the same reason."""
    outcome = col("outcome")
    join_keys = ["file_path", "route"]
    route = when(outcome.isin(SKIPPED_ROUTES), outcome).otherwise(INGEST)
    processed = log_df.filter(outcome != "missing").select(
        "file_path", route.alias("route")
    )
    # Semi-join the log to this batch's paths first, so the log is scanned but not shuffled.
    batch_df = materialize(batch_df)
    return batch_df.join(
        processed.join(batch_df, join_keys, "left_semi"), join_keys, "left_anti"
    )
