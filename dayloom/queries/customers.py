"""Jobs and reports for the Shift_JIS customer files and their arrival notifications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField

from dayloom.functions.charsets import SHIFT_JIS
from dayloom.functions.paths import object_path
from dayloom.jobs.customer_history import merge_into_history, read_history
from dayloom.jobs.customers import replace_master, transcode
from dayloom.jobs.snapshots import SNAPSHOT_NAME, publish_latest_customers
from dayloom.plans import csv_reports, notices
from dayloom.queries.folders import (
    BEFORE_RESTART,
    read_snapshot_records,
    unpack_table,
    read_written_records,
)
from dayloom.schemas import INT
from dayloom.sources.csv_files import read_csv_files
from dayloom.sources.files import open_store
from dayloom.sources.tables import read_table, stream_parquet, table_path
from dayloom.streaming.customers import (
    open_current_customers_table,
    extract_first_columns,
    keep_latest_customers,
    upsert_customers,
)
from dayloom.streaming.replay import replay_with_restart
from dayloom.streaming.runtime import StreamOptions
from dayloom.workspace import Workspace

_AGE_FIELD = StructField("年齢", INT)


def customer_first_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a row index and the first three columns of each notified file; return the output."""
    workspace = Workspace(spark)
    output = workspace.path("output")
    extract_first_columns(
        stream_parquet(spark, table_path(data_dir, "customer_notices")),
        StreamOptions(workspace.path("checkpoint")),
        _get_store_path(data_dir),
        output,
        workspace.table("arrival_log"),
    ).awaitTermination()
    return _extract_row_index(read_written_records(spark, output))


def customer_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid file's first columns to a fixed path and return the snapshot."""
    workspace = Workspace(spark)
    notifications = read_table(spark, data_dir, "customer_notices")
    output = workspace.path("output")
    history = workspace.table("published")
    publish_latest_customers(notifications, _get_store_path(data_dir), output, history)
    return _extract_row_index(read_snapshot_records(spark, output, history))


def stream_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each bucket's snapshot as files arrive, across a restart; return all snapshots."""
    workspace = Workspace(spark)
    output = workspace.path("output")
    history = workspace.table("published")
    job = partial(
        keep_latest_customers,
        store=_get_store_path(data_dir),
        output_folder=output,
        history_table=history,
    )
    notifications = read_table(spark, data_dir, "customer_notices")
    replay_with_restart(notifications, expr(BEFORE_RESTART), job)
    bucket = (
        f"left(output_path, length(output_path) - {len(SNAPSHOT_NAME) + 1}) AS bucket"
    )
    return _extract_row_index(read_snapshot_records(spark, output, history, bucket))


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer files into a full history table out of order, newer files first."""
    table = Workspace(spark).table("history")
    newer_filter = "modified_at >= TIMESTAMP_NTZ '2024-03-16'"
    for batch_filter in (newer_filter, f"NOT {newer_filter}"):
        merge_into_history(spark, _get_store_path(data_dir), table, where=batch_filter)
    return read_history(spark, table)


def customer_master_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer table with decoded records from all valid files, renaming columns."""
    folder = unpack_table(spark, data_dir, "customer_files")
    return replace_master(spark, folder, Workspace(spark).table("customers")).read()


def sjis_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's charset and transcode to UTF-8, reporting quarantined files as unknown."""
    workspace = Workspace(spark)
    texts, quarantine = transcode(
        spark,
        _get_store_path(data_dir),
        workspace.table("texts"),
        workspace.table("bytes"),
    )
    unknown = quarantine.read().selectExpr(
        "file_path", "size_bytes", "'unknown' AS charset"
    )
    return texts.read().unionByName(unknown, allowMissingColumns=True)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer files and age values a strict Shift_JIS load would drop, and why."""
    report = csv_reports.validate_files(
        read_csv_files(spark, _get_store_path(data_dir), SHIFT_JIS), _AGE_FIELD
    )
    return report.withColumnRenamed("invalid_values", "invalid_ages")


def customer_notice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode notifications into entries, flagging those missed if only the first is handled."""
    listing = open_store(spark, _get_store_path(data_dir)).listing()
    return notices.audit_customer_entries(
        read_table(spark, data_dir, "customer_notices"), listing
    )


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile files with notifications for the upload and customer stores."""
    uploads = read_table(spark, data_dir, "upload_notices")
    notifications_by_store = {
        "upload": uploads.withColumn(
            "file_path", object_path(col("bucket"), col("name"))
        ),
        "customer": notices.explode_customer_entries(
            read_table(spark, data_dir, "customer_notices")
        ),
    }

    def reconcile(store: str) -> DataFrame:
        listing = open_store(spark, table_path(data_dir, f"{store}_files")).listing()
        reconciled = notices.reconcile_store(notifications_by_store[store], listing)
        return reconciled.select(lit(store).alias("store"), "*")

    return reconcile("upload").unionByName(reconcile("customer"))


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer files and upsert the latest record for each ID into a table."""
    workspace = Workspace(spark)
    table = workspace.table("customers")
    log_table = workspace.table("arrival_log")
    options = StreamOptions(workspace.path("checkpoint"))
    upsert_customers(
        spark, options, _get_store_path(data_dir), table, log_table
    ).awaitTermination()
    return open_current_customers_table(spark, table).read()


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "customer_files")


def _extract_row_index(records: DataFrame) -> DataFrame:
    """Move the leading row index field of each output record into its own column."""
    return records.selectExpr(
        *records.columns[:-3],
        "bigint(fields[0]) AS row_index",
        "slice(header, 2, size(header)) AS header",
        "slice(fields, 2, size(fields)) AS fields",
    )
