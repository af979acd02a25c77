"""Inspect files before ingestion. Each function returns a report without loading any tables.

The input can be a file, a folder or a packed table of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

from dayloom.functions.charsets import UTF_8
from dayloom.plans import csv_reports, log_checks, transfer_checks
from dayloom.plans.transfers import Transfer
from dayloom.sources.csv_files import file_outcomes, read_csv_files
from dayloom.sources.event_log import read_log
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_lines


def check_log(
    spark: SparkSession,
    root: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Report whether each log file in a date range would pass a strict load."""
    lines = read_log(spark, root, first_date, last_date)
    folder = replace(col("dt").cast("string"), lit("-"))
    return log_checks.validate_files(lines.withColumn("folder", folder))


def find_broken_csv(
    spark: SparkSession, input_path: str, charset: str = UTF_8
) -> DataFrame:
    """List the CSV files that a load would reject, with the reason for each."""
    return file_outcomes(read_csv_files(spark, input_path, charset)).filter(
        "outcome != 'loaded'"
    )


def preview_csv(
    spark: SparkSession, input_path: str, charset: str = UTF_8, records: int = 5
) -> DataFrame:
    """Return the first records of each valid CSV file."""
    return csv_reports.preview_records(
        read_csv_files(spark, input_path, charset), records
    )


def infer_csv_types(
    spark: SparkSession, input_path: str, charset: str = UTF_8
) -> DataFrame:
    """Infer the column types of each valid CSV file from all its values."""
    return csv_reports.infer_types(read_csv_files(spark, input_path, charset))


def profile_csv(
    spark: SparkSession, input_path: str, charset: str = UTF_8
) -> DataFrame:
    """Profile columns by name across all valid CSV files."""
    return csv_reports.profile_columns(read_csv_files(spark, input_path, charset))


def compare_headers(
    spark: SparkSession, input_path: str, schema: StructType, charset: str = UTF_8
) -> DataFrame:
    """List the distinct headers of valid CSV files and how each differs from `schema`."""
    return csv_reports.detect_header_drift(
        read_csv_files(spark, input_path, charset), schema.names
    )


def find_value_losses(
    spark: SparkSession, input_path: str, schema: StructType, charset: str = UTF_8
) -> DataFrame:
    """Count the values that would be lost when loading the valid CSV files with `schema`."""
    return csv_reports.count_lost_values(
        read_csv_files(spark, input_path, charset), schema
    )


def check_coverage(
    spark: SparkSession, root: str, transfers: Sequence[Transfer]
) -> DataFrame:
    """Report which transfers match each file, revealing unmatched files and overlaps."""
    return transfer_checks.audit_transfer_coverage(
        open_store(spark, root).listing(), transfers
    )


def check_skip_rows(
    spark: SparkSession, root: str, transfers: Sequence[Transfer]
) -> DataFrame:
    """Report per transfer and file whether `skip_rows` matches the header or drops data rows."""
    return transfer_checks.audit_skip_rows(
        open_store(spark, root).read(cut_lines), transfers
    )
