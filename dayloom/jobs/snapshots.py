"""Publish snapshots: fixed output paths that each hold the latest valid file from notifications.

Files are ordered by notification time, with ties broken by the highest notice_id. A history table
tracks what was published, so an older notification arriving in a later run overwrites nothing.
Each job returns the source path of the current snapshot, or None if none was ever published.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct

from dayloom.functions.charsets import SHIFT_JIS, UTF_8
from dayloom.operators.groups import get_latest_per_key
from dayloom.plans.customers import indexed_first_columns
from dayloom.plans.notices import (
    INGEST,
    NOTICE_ORDER,
    get_customer_arrivals,
    route_uploads,
)
from dayloom.plans.uploads import DEFAULT_TAG, Tag, tag_files
from dayloom.schemas import BIGINT, STRING, TIMESTAMP, required
from dayloom.sinks.files import write_whole_csv
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import fetch_csv_files, filter_valid_files
from dayloom.sources.tables import create_literal_df
from dayloom.workspace import materialize, materialize_and_count

SNAPSHOT_NAME = "latest.csv"
PUBLISHED_NOTIFICATION_SCHEMA = required(
    notified_at=TIMESTAMP, notice_id=BIGINT, file_path=STRING, output_path=STRING
)

# One of the latest few files is almost always valid, which avoids parsing the rest.
INITIAL_CANDIDATE_LIMIT = 32


def get_published_notifications(spark: SparkSession, history_table: str) -> DataFrame:
    """Return the latest published notification for each output_path."""
    history = Table(
        spark, history_table, PUBLISHED_NOTIFICATION_SCHEMA
    ).create_if_absent()
    return get_latest_per_key(history.read(), ["output_path"], NOTICE_ORDER)


class SnapshotPublisher:
    """Publishes snapshots to one folder. `transform` converts parsed files to output content."""

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        history_table: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._folder = output_folder
        self._rewrite = transform
        self._history = Table(
            spark, history_table, PUBLISHED_NOTIFICATION_SCHEMA
        ).create_if_absent()

    def current(self) -> DataFrame:
        """Return the result of `get_published_notifications` for this publisher's history table."""
        return get_published_notifications(self._history.spark, self._history.name)

    def newer(self, arrivals: DataFrame) -> DataFrame:
        """Keep arrivals newer than the notification last published to their output_path, if any."""
        sort_key = struct(*NOTICE_ORDER)
        published = self.current().select("output_path", sort_key.alias("standing"))
        joined = arrivals.select(PUBLISHED_NOTIFICATION_SCHEMA.names).join(
            published, "output_path", "left"
        )
        return joined.filter(isnull("standing") | (sort_key > col("standing"))).drop(
            "standing"
        )

    def publish(self, parsed: DataFrame) -> int:
        """Publish each output's latest valid file if it is newer, and return the number updated."""
        valid_files = filter_valid_files(parsed)
        latest = get_latest_per_key(
            valid_files.select(PUBLISHED_NOTIFICATION_SCHEMA.names),
            ["output_path"],
            NOTICE_ORDER,
        )
        updates, update_count = materialize_and_count(self.newer(latest))
        if update_count:
            parts = valid_files.join(updates, "file_path", "left_semi")
            write_whole_csv(self._rewrite(parts), self._folder)
            self._history.append(updates)
        return update_count


def publish_latest_upload(
    notices: DataFrame,
    store: str,
    watched_folder: str,
    output_folder: str,
    history_table: str,
    tag: Tag = DEFAULT_TAG,
) -> str | None:
    """Tag the latest valid upload and publish it as `latest.csv` in the output folder."""
    transform = partial(tag_files, tag=tag)
    publisher = SnapshotPublisher(
        notices.sparkSession, output_folder, history_table, transform
    )
    return _publish_snapshot(
        publisher, route_uploads(notices, watched_folder), store, UTF_8
    )


def publish_latest_customers(
    notices: DataFrame,
    store: str,
    output_folder: str,
    history_table: str,
    columns: int = 3,
    charset: str = SHIFT_JIS,
) -> str | None:
    """Publish a row index and the first columns of the latest customer file as `latest.csv`."""
    transform = partial(indexed_first_columns, columns=columns)
    publisher = SnapshotPublisher(
        notices.sparkSession, output_folder, history_table, transform
    )
    return _publish_snapshot(publisher, get_customer_arrivals(notices), store, charset)


def _publish_snapshot(
    publisher: SnapshotPublisher, arrivals: DataFrame, store: str, charset: str
) -> str | None:
    def publish_candidates(notices: list[Row]) -> int:
        requested = create_literal_df(
            arrivals.sparkSession,
            map(Row.asDict, notices),
            PUBLISHED_NOTIFICATION_SCHEMA,
        )
        return publisher.publish(
            materialize(fetch_csv_files(requested, store, charset))
        )

    def take_latest(notices: DataFrame, limit: int) -> list[Row]:
        ordered = notices.select(PUBLISHED_NOTIFICATION_SCHEMA.names).orderBy(
            *map(desc, NOTICE_ORDER)
        )
        return ordered.take(limit)

    accepted = arrivals.filter(col("route") == INGEST)
    newer_arrivals = publisher.newer(
        accepted.withColumn("output_path", lit(SNAPSHOT_NAME))
    )
    candidates = get_latest_per_key(newer_arrivals, ["file_path"], NOTICE_ORDER)
    initial_batch = take_latest(candidates, INITIAL_CANDIDATE_LIMIT)
    if (
        not publish_candidates(initial_batch)
        and len(initial_batch) == INITIAL_CANDIDATE_LIMIT
    ):
        publish_candidates(
            take_latest(
                filter_valid_files(fetch_csv_files(candidates, store, charset)), 1
            )
        )
    published = publisher.current().first()
    return published and published.file_path
