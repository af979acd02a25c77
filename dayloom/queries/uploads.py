"""Jobs and reports for uploaded service request files and their upload notices."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from dayloom.errors import TableExists
from dayloom.functions.names import identifier
from dayloom.jobs.snapshots import publish_latest_upload
from dayloom.jobs.uploads import load_any_schema, load_into_new_table
from dayloom.plans import csv_reports
from dayloom.plans.notices import get_accepted_files, route_uploads, get_upload_outcomes
from dayloom.plans.uploads import HEADER_NAME
from dayloom.queries.folders import (
    BEFORE_RESTART,
    read_snapshot_records,
    read_written_records,
)
from dayloom.schemas import SERVICE_REQUEST_SCHEMA
from dayloom.sources.csv_files import fetch_csv_files, read_csv_files
from dayloom.sources.tables import read_table, stream_parquet, table_path
from dayloom.streaming import uploads
from dayloom.streaming.replay import replay_with_restart
from dayloom.streaming.runtime import StreamOptions
from dayloom.workspace import Workspace

WATCHED_FOLDER = "inbox1"

# The sample store has one version of each path. To simulate re-uploads, files in the same folder
# whose names have the same digits, ignoring the last, are treated as versions of one object.
_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_UNVERSIONED_PATH_EXPR = f"""concat(
    left(file_path, length(file_path) - length({_FILE_NAME_EXPR})),
    regexp_replace(regexp_replace({_FILE_NAME_EXPR}, '[^0-9]', ''), '.$', ''))"""
_CELL_TYPES = ("bigint", "double", "boolean", "string")


def upload_tag_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the watched folder's CSV uploads as their notices arrive; return the written records."""
    workspace = Workspace(spark)
    output_path = workspace.path("output")
    uploads.tag_to_csv(
        stream_parquet(spark, table_path(data_dir, "upload_notices")),
        StreamOptions(workspace.path("checkpoint")),
        _get_store_path(data_dir),
        WATCHED_FOLDER,
        output_path,
        workspace.table("arrival_log"),
    ).awaitTermination()
    return read_written_records(spark, output_path)


def upload_tag_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tagged uploads into a new table; a second run is rejected and changes nothing."""
    workspace = Workspace(spark)
    notices = read_table(spark, data_dir, "upload_notices")
    job_args = (
        _get_store_path(data_dir),
        WATCHED_FOLDER,
        workspace.path("output"),
        workspace.table("requests"),
    )
    table = load_into_new_table(notices, *job_args)
    try:
        load_into_new_table(notices, *job_args)
    except TableExists as exc:
        logging.getLogger(__name__).info("the second run was refused: %s", exc)
    return table.read()


def upload_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid upload to a fixed location and return the snapshot's records."""
    workspace = Workspace(spark)
    notices = read_table(spark, data_dir, "upload_notices")
    output_path = workspace.path("output")
    history_table = workspace.table("published_uploads")
    publish_latest_upload(
        notices, _get_store_path(data_dir), WATCHED_FOLDER, output_path, history_table
    )
    return read_snapshot_records(spark, output_path, history_table)


def upload_any_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into a table with an inferred schema; return one row per non-null cell."""
    notices = read_table(spark, data_dir, "upload_notices")
    table_name = Workspace(spark).table("uploads")
    table = load_any_schema(
        notices, _get_store_path(data_dir), WATCHED_FOLDER, table_name
    )

    def build_cell_struct(field: StructField) -> Column:
        column_type = field.dataType.simpleString()
        column = identifier(field.name)
        value_exprs = (
            f"{dtype}({column if dtype == column_type else 'NULL'}) {dtype}_value"
            for dtype in _CELL_TYPES
        )
        header = lit(field.metadata[HEADER_NAME]).alias("column_name")
        return struct(
            header, lit(column_type).alias("column_type"), *map(expr, value_exprs)
        )

    cells = inline(array(*map(build_cell_struct, table.schema[2:])))
    unpivoted = table.read().select("file_path", "record_no", cells)
    return unpivoted.dropna(
        how="all", subset=[f"{dtype}_value" for dtype in _CELL_TYPES]
    )


def upload_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each notice whether its file was skipped, failed or loaded, and why."""
    routed = route_uploads(
        read_table(spark, data_dir, "upload_notices"), WATCHED_FOLDER
    )
    return get_upload_outcomes(
        routed, fetch_csv_files(get_accepted_files(routed), _get_store_path(data_dir))
    )


def upload_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would be lost by loading the accepted uploads as service requests."""
    routed = route_uploads(
        read_table(spark, data_dir, "upload_notices"), WATCHED_FOLDER
    )
    parsed = fetch_csv_files(get_accepted_files(routed), _get_store_path(data_dir))
    return csv_reports.count_lost_values(parsed, SERVICE_REQUEST_SCHEMA)


def csv_head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each valid CSV upload."""
    return csv_reports.preview_records(_read_csv_uploads(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each valid CSV upload from all its values."""
    return csv_reports.infer_types(_read_csv_uploads(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads' header layouts and how each differs from the service request schema."""
    return csv_reports.detect_header_drift(
        _read_csv_uploads(spark, data_dir), SERVICE_REQUEST_SCHEMA.names
    )


def stream_notice_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the notices into a work queue with one entry per notice, across a restart."""
    table_name = Workspace(spark).table("work_queue")
    job = partial(
        uploads.queue_notices, watched_folder=WATCHED_FOLDER, table=table_name
    )
    replay_with_restart(
        read_table(spark, data_dir, "upload_notices"), expr(BEFORE_RESTART), job
    )
    return spark.table(table_name)


def stream_upload_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each accepted upload exactly once, across a restart, and return the table."""
    workspace = Workspace(spark)
    table = uploads.get_appended_requests_table(spark, workspace.table("requests"))
    _replay_uploads(
        spark,
        data_dir,
        uploads.append_to_table,
        table.name,
        workspace.table("arrival_log"),
    )
    return table.create_if_absent().read().drop("batch")


def stream_upload_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a snapshot file with each newer upload, across a restart; return its records."""
    workspace = Workspace(spark)
    output_path = workspace.path("output")
    history_table = workspace.table("published_uploads")
    _replay_uploads(
        spark, data_dir, uploads.keep_latest_upload, output_path, history_table
    )
    return read_snapshot_records(spark, output_path, history_table)


def stream_reupload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an upload's records with each newer version, across a restart; return the result."""
    workspace = Workspace(spark)
    job = partial(uploads.replace_on_reupload, object_path=_UNVERSIONED_PATH_EXPR)
    _replay_uploads(
        spark, data_dir, job, workspace.path("output"), workspace.table("arrival_log")
    )
    return read_written_records(spark, workspace.path("output"), "object_path")


def _replay_uploads(
    spark: SparkSession, data_dir: str, job: Callable, *outputs: str
) -> None:
    def start_query(notices: DataFrame, options: StreamOptions) -> StreamingQuery:
        return job(
            notices, options, _get_store_path(data_dir), WATCHED_FOLDER, *outputs
        )

    upload_notices = read_table(spark, data_dir, "upload_notices")
    replay_with_restart(upload_notices, expr(BEFORE_RESTART), start_query)


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "upload_files")


def _read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_files(
        spark, _get_store_path(data_dir), where="endswith(file_path, '.csv')"
    )
