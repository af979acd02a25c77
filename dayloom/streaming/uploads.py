"""Streaming jobs driven by upload notifications.

`store` is the directory or packed table that holds the files under `bucket/name`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from dayloom.functions.charsets import UTF_8
from dayloom.jobs.snapshots import SNAPSHOT_NAME, SnapshotPublisher
from dayloom.operators.groups import get_latest_per_key
from dayloom.plans.notices import route_uploads
from dayloom.plans.uploads import (
    DEFAULT_TAG,
    Tag,
    tag_files,
    build_tagged_request_schema,
    tag_requests,
)
from dayloom.schemas import concat_schemas
from dayloom.sinks.csv_folder import CsvFolder
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import filter_valid_files
from dayloom.streaming.arrivals import consume_arrivals, maintain_snapshots
from dayloom.streaming.runtime import (
    BATCH_SCHEMA,
    StreamOptions,
    write_batch_idempotently,
    deduplicate_stream,
    start_append_stream,
)
from dayloom.workspace import materialize


def queue_notices(
    notices: DataFrame, options: StreamOptions, watched_folder: str, table: str
) -> StreamingQuery:
    """Deduplicate notifications and append each one, with its route, to a work queue."""
    routed = route_uploads(deduplicate_stream(notices), watched_folder)
    entries = routed.select(
        "notice_id", "notified_at", "bucket", "name", "top_folder", "route"
    )
    return start_append_stream(entries, table, options)


def tag_to_csv(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    watched_folder: str,
    output_folder: str,
    log_table: str,
    tag: Tag = DEFAULT_TAG,
) -> StreamingQuery:
    """Write each accepted upload, with the tag column, under its source path in `output_folder`."""
    output = CsvFolder(notices.sparkSession, output_folder)

    def load(parsed: DataFrame, _: str) -> None:
        output.write(tag_files(parsed, tag))

    arrivals = route_uploads(notices, watched_folder)
    return consume_arrivals(arrivals, options, store, UTF_8, log_table, load)


def replace_on_reupload(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    watched_folder: str,
    output_folder: str,
    log_table: str,
    tag: Tag = DEFAULT_TAG,
    object_path: str = "file_path",
) -> StreamingQuery:
    """Process every notification, overwriting an upload's output with each newer valid version.

    For stores that keep object versions under separate names, `object_path` is the SQL expression
    that maps a file_path to its object. The version with the latest modified_at is kept, with ties
    broken by the greater path. Missing, invalid or older versions leave the output unchanged.
    """
    output = CsvFolder(notices.sparkSession, output_folder)
    version_columns = ["modified_at", "file_path"]

    def load(parsed: DataFrame, _: str) -> None:
        valid_files = filter_valid_files(parsed)
        incoming = valid_files.select(
            expr(object_path).alias("object_path"), *version_columns
        )
        existing = (
            output.parts()
            .select(incoming.columns)
            .join(incoming, "object_path", "left_semi")
        )
        latest = materialize(
            get_latest_per_key(
                incoming.union(existing), ["object_path"], version_columns
            )
        )
        output.write(
            tag_files(valid_files.join(latest, version_columns, "left_semi"), tag),
            expr(object_path),
        )

    arrivals = route_uploads(notices, watched_folder)
    return consume_arrivals(
        arrivals, options, store, UTF_8, log_table, load, once_per_file=False
    )


def keep_latest_upload(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    watched_folder: str,
    output_folder: str,
    history_table: str,
    tag: Tag = DEFAULT_TAG,
) -> StreamingQuery:
    """Overwrite `latest.csv` with each newer valid upload; log outcomes to `<history_table>_log`."""
    transform = partial(tag_files, tag=tag)
    publisher = SnapshotPublisher(
        notices.sparkSession, output_folder, history_table, transform
    )
    routed = route_uploads(notices, watched_folder)
    arrivals = routed.withColumn("output_path", lit(SNAPSHOT_NAME))
    return maintain_snapshots(
        arrivals, options, store, UTF_8, f"{history_table}_log", publisher
    )


def get_appended_requests_table(
    spark: SparkSession, name: str, tag: Tag = DEFAULT_TAG
) -> Table:
    """Define the table that `append_to_table` writes to."""
    return Table(
        spark,
        name,
        concat_schemas(build_tagged_request_schema(tag), BATCH_SCHEMA),
        ("batch",),
    )


def append_to_table(
    notices: DataFrame,
    options: StreamOptions,
    store: str,
    watched_folder: str,
    table: str,
    log_table: str,
    tag: Tag = DEFAULT_TAG,
) -> StreamingQuery:
    """Append the requests from each accepted upload to a table, creating it on first arrival."""
    requests = get_appended_requests_table(notices.sparkSession, table, tag)

    def load(parsed: DataFrame, batch_name: str) -> None:
        write_batch_idempotently(
            requests.create_if_absent(), tag_requests(parsed, tag), batch_name
        )

    arrivals = route_uploads(notices, watched_folder)
    return consume_arrivals(arrivals, options, store, UTF_8, log_table, load)
