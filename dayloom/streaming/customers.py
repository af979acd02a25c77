"""Streaming jobs for Shift_JIS customer files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from dayloom.functions.charsets import SHIFT_JIS
from dayloom.functions.paths import object_path
from dayloom.jobs.snapshots import SNAPSHOT_NAME, SnapshotPublisher
from dayloom.plans.customers import (
    parse_customer_records,
    build_customer_schema,
    indexed_first_columns,
)
from dayloom.plans.notices import get_customer_arrivals
from dayloom.schemas import (
    CUSTOMER_COLUMN_NAMES,
    RECORD_LINEAGE_SCHEMA,
    TIMESTAMP,
    concat_schemas,
    required,
)
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sinks.keyed_table import KeyedTable
from dayloom.sources.csv_files import file_outcomes, parse_files
from dayloom.sources.files import open_store
from dayloom.sources.parts import make_csv_splitter
from dayloom.streaming.arrivals import arrival_log, consume_arrivals, maintain_snapshots
from dayloom.streaming.runtime import (
    StreamOptions,
    write_batch_idempotently,
    start_foreach_batch,
)
from dayloom.workspace import materialize


def extract_first_columns(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    output_folder: str,
    log_table: str,
    columns: int = 3,
    charset: str = SHIFT_JIS,
    every_entry: bool = False,
) -> StreamingQuery:
    """Write a row index followed by the first columns of each incoming file as UTF-8 CSV.

    Each output keeps the path of its source. Only the first entry of a notification is processed,
    unless `every_entry` is set.
    """
    output = CsvFolder(notices.sparkSession, output_folder)

    def load(parsed: DataFrame, _: str) -> None:
        output.write(indexed_first_columns(parsed, columns))

    arrivals = get_customer_arrivals(notices, every_entry)
    return consume_arrivals(arrivals, options, store, charset, log_table, load)


def keep_latest_customers(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    output_folder: str,
    history_table: str,
    columns: int = 3,
    charset: str = SHIFT_JIS,
) -> StreamingQuery:
    """Overwrite `<bucket>/latest.csv` with the first columns of the bucket's latest valid file.

    Each incoming file's outcome is logged to `<history_table>_log`.
    """
    transform = partial(indexed_first_columns, columns=columns)
    publisher = SnapshotPublisher(
        notices.sparkSession, output_folder, history_table, transform
    )
    output_path = object_path(col("bucket"), lit(SNAPSHOT_NAME))
    arrivals = get_customer_arrivals(notices).withColumn("output_path", output_path)
    return maintain_snapshots(
        arrivals, options, store, charset, f"{history_table}_log", publisher
    )


def open_current_customers_table(spark: SparkSession, name: str) -> KeyedTable:
    """Open or create the table that holds the latest record for each customer.

    Records are ranked by file modification time, then path, then record number, all descending.
    """
    customer_schema = build_customer_schema(CUSTOMER_COLUMN_NAMES)
    schema = concat_schemas(
        customer_schema, RECORD_LINEAGE_SCHEMA, required(modified_at=TIMESTAMP)
    )
    version_columns = ["modified_at", "file_path", "record_no"]
    return KeyedTable(spark, name, schema, ["customer_id"], version_columns)


def upsert_customers(
    spark: SparkSession,
    options: StreamOptions,
    store: str,
    table: str,
    log_table: str,
    charset: str = SHIFT_JIS,
) -> StreamingQuery:
    """Upsert customers by ID from files arriving in a directory or packed table.

    Every file's outcome is logged, and invalid files don't block the stream.
    """
    file_store = open_store(spark, store)
    customers = open_current_customers_table(spark, table)
    outcome_log = arrival_log(spark, log_table).create_if_absent()

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        processed = outcome_log.read().filter(col("batch") != batch_name)
        new_files = file_store.read_batch(
            batch_df, processed, make_csv_splitter(charset)
        )
        parsed = materialize(parse_files(new_files, charset))
        customers.upsert(parse_customer_records(parsed, CUSTOMER_COLUMN_NAMES))
        write_batch_idempotently(
            outcome_log, file_outcomes(parsed).hint("rebalance"), batch_name
        )

    return start_foreach_batch(file_store.watch(), upsert_batch, options)
