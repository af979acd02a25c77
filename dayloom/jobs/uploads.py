"""Batch load CSV uploads from one watched folder, based on file notifications.

`store` is the folder or packed table that holds the files under `bucket/name`.
"""

from pyspark.sql import DataFrame

from dayloom.jobs.file_report import get_file_outcomes, write_file_report
from dayloom.plans.notices import get_accepted_files, route_uploads
from dayloom.plans.uploads import (
    DEFAULT_TAG,
    Tag,
    tag_files,
    tag_records,
    build_tagged_request_schema,
    tag_requests,
)
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import fetch_csv_files
from dayloom.workspace import materialize


def load_into_new_table(
    notices: DataFrame,
    store: str,
    watched_folder: str,
    output_folder: str,
    table: str,
    tag: Tag = DEFAULT_TAG,
    table_format: str = "parquet",
) -> Table:
    """Tag the accepted uploads, write each as CSV, and create a table of their service requests.

    Skipped, missing and malformed files are listed in `<table>_report`. If the table exists, it
    is left unchanged and `TableExists` is raised, but the CSV output is still written.
    """
    spark = notices.sparkSession
    destination = Table(
        spark, table, build_tagged_request_schema(tag), file_format=table_format
    )
    parsed = _fetch_and_report(notices, store, watched_folder, table)
    CsvFolder(spark, output_folder).write(tag_files(parsed, tag))
    destination.create(tag_requests(parsed, tag))
    return destination


def load_any_schema(
    notices: DataFrame,
    store: str,
    watched_folder: str,
    table: str,
    table_format: str = "parquet",
    tag: Tag = DEFAULT_TAG,
    max_columns: int | None = None,
) -> Table:
    """Create a table from the accepted uploads, inferring its schema from the files.

    See `tag_records` for the columns. Skipped, missing and malformed files are listed in
    `<table>_report`. If the table exists, it is left unchanged and `TableExists` is raised.
    """
    parsed = _fetch_and_report(notices, store, watched_folder, table)
    records = tag_records(parsed, tag, max_columns)
    destination = Table(
        notices.sparkSession, table, records.schema, file_format=table_format
    )
    destination.create(records)
    return destination


def _fetch_and_report(
    notices: DataFrame, store: str, watched_folder: str, table: str
) -> DataFrame:
    arrivals = route_uploads(notices, watched_folder)
    parsed = materialize(
        fetch_csv_files(materialize(get_accepted_files(arrivals)), store)
    )
    write_file_report(get_file_outcomes(arrivals, parsed), f"{table}_report")
    return parsed
