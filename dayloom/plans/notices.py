"""Process file arrival notices, which may be delivered more than once.

An upload notice identifies one file by bucket and name. A customer notice has a list of entries,
one per file. Both are normalized to *arrivals*: notices with a single `file_path` and its `route`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    posexplode_outer,
    when,
)

from dayloom.functions.paths import object_path, top_folder
from dayloom.workspace import materialize

INGEST = "ingest"
SKIPPED_ROUTES = ["wrong_folder", "not_csv"]
NOTICE_ORDER = ("notified_at", "notice_id")


def route_uploads(notices: DataFrame, watched_folder: str) -> DataFrame:
    """Add file_path, top_folder and route to upload notices.

    The route is "wrong_folder" outside the watched top-level folder, "not_csv" unless the content
    type contains "csv", and otherwise "ingest". The file extension is ignored.
    """
    folder = top_folder(col("name"))
    route = (
        when(folder != watched_folder, "wrong_folder")
        .when(col("content_type").contains("csv"), INGEST)
        .otherwise("not_csv")
    )
    path = object_path(col("bucket"), col("name"))
    return notices.withColumns(
        {"file_path": path, "top_folder": folder, "route": route}
    )


def get_accepted_files(arrivals: DataFrame) -> DataFrame:
    """Return the distinct file_path values of arrivals routed for ingestion."""
    return arrivals.filter(col("route") == INGEST).select("file_path").distinct()


def explode_customer_entries(notices: DataFrame) -> DataFrame:
    """Return one row per entry of each customer notice, with a 1-based `entry_no`.

    A notice without entries yields one row, numbered 0. file_path is null unless the entry has
    both a bucket and a key.
    """
    entries = notices.select("notice_id", "notified_at", posexplode_outer("records"))
    bucket = col("col.s3.bucket.name")
    key = col("col.s3.object.key")
    return entries.select(
        "notice_id",
        expr("bigint(coalesce(pos + 1, 0)) AS entry_no"),
        "notified_at",
        bucket.alias("bucket"),
        key.alias("object_key"),
        object_path(bucket, key).alias("file_path"),
    )


def get_customer_arrivals(notices: DataFrame, all_entries: bool = False) -> DataFrame:
    """Return arrivals from the first entry of each customer notice, or optionally from all."""
    entries = explode_customer_entries(notices).filter(col("file_path").isNotNull())
    if not all_entries:
        entries = entries.filter("entry_no = 1")
    return entries.select(
        *NOTICE_ORDER, "bucket", "file_path", lit(INGEST).alias("route")
    )


def audit_customer_entries(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """Report whether each entry's file exists, and flag entries after the first as `overlooked`."""
    stored_files = listing.select("file_path", lit(True).alias("file_found"))
    entries = (
        explode_customer_entries(notices)
        .distinct()
        .join(stored_files, "file_path", "left")
    )
    audit = entries.fillna({"file_found": False}).drop("file_path")
    return audit.withColumn("overlooked", col("entry_no") > 1)


def get_upload_outcomes(routed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Report whether the file of each distinct routed notice was skipped, failed or loaded.

    `parsed` holds the accepted files, including missing ones. Only file statuses are joined to the
    notices, never contents. They are materialized first because AQE can split a skewed key (a file
    with very many notices) only if the join isn't fed directly by an aggregation.
    """
    notices = routed.groupBy("notice_id", "file_path", "route").agg(
        expr("count(*) deliveries")
    )
    statuses = parsed.groupBy("file_path", "fault").agg(
        expr("sum(array_size(records)) records")
    )
    is_accepted = col("route") == INGEST
    outcome = when(is_accepted, coalesce("fault", lit("loaded"))).otherwise(
        col("route")
    )
    return notices.join(materialize(statuses), "file_path", "left").select(
        "notice_id",
        "deliveries",
        "file_path",
        outcome.alias("outcome"),
        when(is_accepted, col("records")).alias("records"),
    )


def reconcile_store(notices: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile an object store listing with the notices that reference its files.

    `notices` has notice_id, notified_at and file_path. A path's state is "unannounced" if it has
    no notice, "missing" if it has no file, and otherwise "matched".
    """
    notice_stats = (
        notices.filter(col("file_path").isNotNull())
        .groupBy("file_path")
        .agg(
            count_distinct("notice_id").alias("notices"),
            F.max("notified_at").alias("last_notified_at"),
        )
    )
    state = (
        when(col("notices").isNull(), "unannounced")
        .when(col("size_bytes").isNull(), "missing")
        .otherwise("matched")
    )
    paths = notice_stats.join(
        listing.select("file_path", "size_bytes"), "file_path", "full"
    )
    return paths.withColumn("state", state).fillna({"notices": 0})
