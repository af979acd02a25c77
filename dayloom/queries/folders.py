"""Helpers to unpack input files for file-based jobs and read their output."""

from pyspark.sql import DataFrame, SparkSession

from dayloom.jobs.file_stores import unpack_files
from dayloom.jobs.snapshots import get_published_notifications
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sources.csv_files import fetch_csv_files, parse_text_records
from dayloom.sources.tables import table_path
from dayloom.workspace import Workspace

# Selects the notifications that a replayed stream processes before it is restarted.
BEFORE_RESTART = "notified_at < TIMESTAMP_NTZ '2024-03-16 00:00:00'"

_RECORD_COLUMNS = ("file_path", "record_no", "header", "fields")


def unpack_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a table's files into a new folder, preserving their paths, and return the folder."""
    folder = Workspace(spark).path(table)
    unpack_files(spark, table_path(data_dir, table), folder)
    return folder


def read_written_records(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read a `CsvFolder`, returning `extra_columns`, file_path, record_no, header and fields."""
    return parse_text_records(CsvFolder(spark, folder).read()).select(
        *extra_columns, *_RECORD_COLUMNS
    )


def read_snapshot_records(
    spark: SparkSession, folder: str, history_table: str, *extra_exprs: str
) -> DataFrame:
    """Read snapshot files like `read_written_records`, with source paths from `history_table`."""
    outputs = get_published_notifications(spark, history_table).withColumnRenamed(
        "file_path", "source"
    )
    parsed = fetch_csv_files(
        outputs.selectExpr("*", "output_path AS file_path"), folder
    )
    records = (
        parse_text_records(parsed)
        .drop("file_path")
        .withColumnRenamed("source", "file_path")
    )
    return records.selectExpr(*extra_exprs, *_RECORD_COLUMNS)
